"""Incremental warehouse update from a folder of monthly files: seed, dimensions, facts and data quality tests."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.operators.frames import literal_table, union_all
from meterhouse.operators.lineage import temporary_checkpoints
from meterhouse.plans.landing import raw_load, seed
from meterhouse.plans.landing.to_facts import (
    extend_fact_from_raw,
    get_raw_quarantine_table,
)
from meterhouse.plans.quality.suites import run_fact_tests
from meterhouse.plans.quality.violations import find_trips_with_failures
from meterhouse.plans.reports.measures import summarise
from meterhouse.plans.warehouse.codes import create_code_views
from meterhouse.plans.warehouse.places import with_zone, zone_dimension
from meterhouse.plans.warehouse.star import (
    BUILD_METADATA_KEY,
    DerivedStarSchema,
    StoredStarSchema,
)
from meterhouse.services import SERVICES, Service
from meterhouse.session import run_concurrently
from meterhouse.sources.folders import Folder
from meterhouse.sources.table import Table, store

_UPDATED_METADATA_KEY = "updated"
_UNREADABLE_FILE_COLUMNS = {
    "path": "string",
    "size_bytes": "bigint",
    "reason": "string",
}
_SUMMARY_COLUMNS = """
    as_of timestamp_ntz, service string, files bigint, unreadable_files bigint, records bigint, quarantined bigint,
    trips bigint, revenue double, last_pickup timestamp_ntz, no_borough bigint, failed_tests int, failing_trips bigint
"""


def update_warehouse(
    files: Folder,
    warehouse: Folder,
    source_star: DerivedStarSchema,
    zone_csv: str | None = None,
    accept_lower_case: bool = False,
) -> None:
    """Update the warehouse to the as-of time of `source_star`, which supplies the seed, boroughs and graph.

    Only files not loaded by an earlier update are read. Test results, failing trips and a summary are written under
    `updates` for each as-of time. Every step is idempotent, so the next update completes an interrupted one.
    """
    spark = warehouse.spark
    star = StoredStarSchema(warehouse)
    build_metadata = {
        "request": {"files": files.path, "as_of": source_star.as_of.isoformat()}
    }
    warehouse.write_note(BUILD_METADATA_KEY, {**build_metadata, "finished": False})

    def update_fact(service: Service) -> None:
        raw_load.load_new_files(files, service, raw_load.raw_table(warehouse, service))
        extend_fact_from_raw(warehouse, service, source_star.as_of, accept_lower_case)

    def build_location_dimensions() -> None:
        if source_star.zones_table:
            zones = source_star.zones()
        else:
            zones = seed.deduplicate_seed_zones(
                seed.load_seed(warehouse, source_star.data_dir, zone_csv)
            )
        store(zones, warehouse / "zone_lookup")
        store(source_star.borough_dimension(), warehouse / "dim_borough")
        store(
            zone_dimension(star.zones(), star.boroughs()), warehouse / "dim_zone_lookup"
        )

    code_table_writes = [
        partial(store, df, warehouse / view)
        for view, df in create_code_views(spark).items()
    ]
    with temporary_checkpoints(spark):
        run_concurrently(
            spark,
            [
                *(partial(update_fact, service) for service in SERVICES),
                build_location_dimensions,
                *code_table_writes,
            ],
        )
        run_concurrently(
            spark,
            [
                partial(_run_tests_and_summarise, star, service, source_star.as_of)
                for service in SERVICES
            ],
        )
    warehouse.write_note(BUILD_METADATA_KEY, {**build_metadata, "finished": True})
    warehouse.write_note(_UPDATED_METADATA_KEY, source_star.as_of.isoformat())


def is_updated(warehouse: Folder, as_of: datetime) -> bool:
    """Return whether the as-of time of the last completed update is at or after `as_of`."""
    last_as_of = warehouse.read_note(_UPDATED_METADATA_KEY)
    return last_as_of is not None and datetime.fromisoformat(last_as_of) >= as_of


def read_update_summaries(warehouse: Folder) -> DataFrame:
    """Return one row per update and service, with cumulative metrics as of that update."""
    tables = [
        _get_history_table(warehouse, f"summary_{service.name}", _SUMMARY_COLUMNS)
        for service in SERVICES
    ]
    return union_all(table.read().drop(table.partition_by) for table in tables)


def _run_tests_and_summarise(
    star: StoredStarSchema, service: Service, as_of: datetime
) -> None:
    warehouse, fact = star.folder, star.fact(service)
    raw_table = raw_load.raw_table(warehouse, service)
    loaded_files, unreadable_files = raw_load.merge_load_results(
        raw_load.get_completed_runs(raw_table)
    )

    def write_history(name: str, df: DataFrame) -> DataFrame:
        table = _get_history_table(
            warehouse, f"{name}_{service.name}", df.schema.toDDL()
        )
        update_id = f"{as_of:%Y%m%d%H%M%S}"
        table.write_partition(df, update_id)
        return table.read([update_id]).drop(table.partition_by)

    file_errors = [(path, *error) for path, error in unreadable_files.items()]
    quality_reports = {
        "test_results": run_fact_tests(fact, service, star.zones(), as_of),
        "unreadable_files": literal_table(
            warehouse.spark, file_errors, _UNREADABLE_FILE_COLUMNS
        ),
    }
    test_results, _ = run_concurrently(
        warehouse.spark,
        [partial(write_history, *report) for report in quality_reports.items()],
    )
    passed_tests = {
        tuple(test)
        for test in test_results.filter("passed")
        .select("column_name", "test")
        .collect()
    }
    failing_trips = write_history(
        "failing_trips",
        find_trips_with_failures(fact, service, star.zones(), as_of, passed_tests),
    )

    zone_metrics = summarise(
        fact, ["pulocationid"], "trips", "revenue", last_pickup="max(pickup_datetime)"
    )
    metrics = union_all(
        [
            with_zone(
                zone_metrics,
                "pulocationid",
                star.zone_boroughs(),
                borough_id="borough_id",
            ),
            raw_load.read_loaded_records(raw_table).selectExpr("count(*) AS records"),
            get_raw_quarantine_table(warehouse, service)
            .read()
            .selectExpr("count(*) AS quarantined"),
            test_results.selectExpr("count_if(NOT passed) AS failed_tests"),
            failing_trips.selectExpr("count(*) AS failing_trips"),
        ]
    )
    summary = metrics.selectExpr(
        f"{timestamp_ntz_literal(as_of)} AS as_of",
        f"'{service.name}' AS service",
        f"{len(loaded_files)}L AS files",
        f"{len(unreadable_files)}L AS unreadable_files",
        "sum(records) AS records",
        "sum(quarantined) AS quarantined",
        "coalesce(sum(trips), 0) AS trips",
        "coalesce(double(sum(revenue)), 0) AS revenue",
        "max(last_pickup) AS last_pickup",
        "coalesce(sum(trips) FILTER (WHERE borough_id IS NULL), 0) AS no_borough",
        "int(sum(failed_tests)) AS failed_tests",
        "sum(failing_trips) AS failing_trips",
    )
    write_history("summary", summary)


def _get_history_table(warehouse: Folder, name: str, columns: str) -> Table:
    """Return a history table partitioned by `update_id`, the update's as-of time as yyyyMMddHHmmss."""
    return Table(
        warehouse / "updates" / name,
        StructType.fromDDL(f"{columns}, update_id bigint"),
        "update_id",
    )
