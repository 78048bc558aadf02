"""Warehouse build orchestration: seed, dimension, fact and data quality result tables."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import union_all
from meterhouse.plans.quality.suites import run_fact_tests, run_source_tests
from meterhouse.plans.warehouse.codes import CODE_LISTS, create_code_views
from meterhouse.plans.warehouse.facts import get_fact_table, refresh_fact
from meterhouse.plans.warehouse.incremental import load_new_trips
from meterhouse.plans.warehouse.places import zone_dimension
from meterhouse.plans.warehouse.star import (
    BUILD_METADATA_KEY,
    DerivedStarSchema,
    StoredStarSchema,
)
from meterhouse.services import SERVICES, Service
from meterhouse.session import run_concurrently
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import get_input_path, read_raw_tables
from meterhouse.sources.table import store

log = logging.getLogger(__name__)

_INPUTS = ("yellow_trips", "green_trips", "zone_lookup", "boroughs", "geo_triples")
_BUILT_BY_METADATA_KEY = "built_by"


def build_warehouse(
    data_dir: str, warehouse: Folder, as_of: datetime, full_refresh: bool = True
) -> None:
    """Build every table from the raw tables in `data_dir`. Test failures are recorded but don't fail the build.

    If `full_refresh` is false, existing fact tables are loaded incrementally, using the latest pickup time as
    the high-water mark.

    Each completed table is tagged with the build ID. An interrupted build resumes if its inputs and arguments
    are unchanged, skipping tables already tagged with its ID.
    """
    spark = warehouse.spark
    build = _begin_or_resume(
        data_dir, warehouse, as_of=as_of.isoformat(), full_refresh=full_refresh
    )
    derived_star = DerivedStarSchema(spark, data_dir, as_of)
    stored_star = StoredStarSchema(warehouse)
    raw_tables = read_raw_tables(spark, data_dir)

    def make_task(name: str, write: Callable) -> Callable:
        return partial(_build_once, warehouse / name, write, build["id"])

    def make_table_task(name: str, build_df: Callable[[], DataFrame]) -> Callable:
        return make_task(name, lambda: store(build_df(), warehouse / name))

    def make_fact_task(service: Service) -> Callable:
        target = get_fact_table(warehouse, service)
        needs_rebuild = full_refresh or not target.exists()
        write = (
            partial(refresh_fact, warehouse)
            if needs_rebuild
            else partial(load_new_trips, target)
        )
        return make_task(
            f"fct_{service.name}", partial(write, raw_tables[service], service, as_of)
        )

    def validate_fact(service: Service) -> DataFrame:
        return run_fact_tests(
            get_fact_table(warehouse, service).read(),
            service,
            stored_star.zones(),
            as_of,
        )

    upstream_tasks = [
        *map(make_fact_task, SERVICES),
        make_table_task("zone_lookup", derived_star.zones),
        make_table_task("dim_borough", derived_star.borough_dimension),
        make_table_task("tests_raw_sources", lambda: run_source_tests(raw_tables)),
    ]
    downstream_tasks = [
        *[
            make_table_task(
                f"tests_fct_{service.name}", partial(validate_fact, service)
            )
            for service in SERVICES
        ],
        make_table_task(
            "dim_zone_lookup",
            lambda: zone_dimension(stored_star.zones(), stored_star.boroughs()),
        ),
    ]

    create_code_views(spark)
    run_concurrently(spark, upstream_tasks)
    run_concurrently(spark, downstream_tasks)
    warehouse.write_note(BUILD_METADATA_KEY, {**build, "finished": True})


def describe_warehouse(warehouse: Folder) -> DataFrame:
    """Return row, distinct key, test and failed test counts for each dimension and fact in the stored warehouse."""
    views = create_code_views(warehouse.spark)
    star = StoredStarSchema(warehouse)
    key_dfs = {
        codes.view: views[codes.view].select(codes.code_column) for codes in CODE_LISTS
    }
    key_dfs["dim_borough"] = star.borough_dimension().select("borough_id")
    key_dfs["dim_zone_lookup"] = star.zone_dimension().select("location_id")
    test_results = []
    for service in SERVICES:
        name = f"fct_{service.name}"
        key_dfs[name] = (
            get_fact_table(warehouse, service).read().select(service.id_column)
        )
        test_results.append(
            star.read(f"tests_{name}").withColumn("relation_name", F.lit(name))
        )

    agg_exprs = [
        F.count("*").cast("int").alias("tests"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_tests"),
    ]
    test_counts = union_all(test_results).groupBy("relation_name").agg(*agg_exprs)
    return (
        union_all(_count_rows_and_keys(name, df) for name, df in key_dfs.items())
        .join(test_counts, "relation_name", "left")
        .fillna(0)
    )


def _count_rows_and_keys(name: str, key_df: DataFrame) -> DataFrame:
    return key_df.toDF("key").selectExpr(
        f"'{name}' AS relation_name",
        "count(*) AS row_count",
        "count(DISTINCT key) AS distinct_keys",
    )


def _begin_or_resume(data_dir: str, warehouse: Folder, **build_args: object) -> dict:
    fingerprints = {
        name: Folder(warehouse.spark, get_input_path(data_dir, name)).fingerprint()
        for name in _INPUTS
    }
    request = {"data_dir": data_dir, "inputs": fingerprints, **build_args}
    previous_build = warehouse.read_note(BUILD_METADATA_KEY)
    if (
        previous_build
        and not previous_build["finished"]
        and previous_build["request"] == request
    ):
        return previous_build
    build = {"id": uuid.uuid4().hex, "request": request, "finished": False}
    warehouse.write_note(BUILD_METADATA_KEY, build)
    return build


def _build_once(folder: Folder, write: Callable, build_id: str) -> None:
    if folder.read_note(_BUILT_BY_METADATA_KEY) == build_id:
        log.info("Keeping %s, which was built before the stop", folder.path)
        return
    write()
    folder.write_note(_BUILT_BY_METADATA_KEY, build_id)
    log.info("Built %s", folder.path)
