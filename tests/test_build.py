"""End-to-end tests for building and querying the warehouse."""

from datetime import datetime
from pathlib import Path

import pytest

from meterhouse.cli import discover_jobs
from meterhouse.plans.warehouse import build, jobs
from meterhouse.plans.warehouse.star import open_star_schema
from meterhouse.services import GREEN, YELLOW
from meterhouse.settings import AS_OF
from meterhouse.sources.folders import Folder
from tests.builders import NOON, stopped_at, make_trip, write_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    query_trips,
    collect_sorted_rows,
)

COUNT_BY_VENDOR_SQL = "SELECT vendor_id, count(*) FROM {0}fct_green JOIN {0}dim_vendor ON vendorid = vendor_id GROUP BY ALL"
EXPECTED_COUNT_BY_VENDOR_SQL = """SELECT vendorid, count(*) FROM trips
                        WHERE service = 'green' AND vendorid IN (1, 2, 6, 7) GROUP BY ALL"""


@pytest.fixture(scope="module")
def warehouse_dir(spark, data_dir, tmp_path_factory):
    warehouse = Folder(spark, str(tmp_path_factory.mktemp("built")))
    build.build_warehouse(data_dir, warehouse, AS_OF)
    return warehouse.path


@pytest.fixture
def stopped_build(folder, tmp_path):
    """Interrupt a build between writing and testing its fact tables, and return its input directory."""
    data_dir = write_tables(
        tmp_path / "raw",
        yellow_trips=[make_trip(YELLOW)],
        green_trips=[make_trip(GREEN)],
    )
    with stopped_at(build, "run_fact_tests"):
        build.build_warehouse(data_dir, folder, AS_OF)
    return data_dir


@pytest.mark.parametrize(
    "name", ["report_fare_components", "report_borough_flows", "dq_zone_match_audit"]
)
def test_reports_from_warehouse_match_reports_from_raw_tables(
    spark, data_dir, warehouse_dir, name
):
    assert_matches_sql(discover_jobs()[name](spark, warehouse_dir), data_dir, name)


def test_star_schema_supports_sql_queries(spark, data_dir, warehouse_dir):
    expected = query_trips(data_dir, EXPECTED_COUNT_BY_VENDOR_SQL)
    for source_dir in (data_dir, warehouse_dir):
        assert_same_rows(
            jobs.warehouse_query(
                spark, source_dir, COUNT_BY_VENDOR_SQL.format("")
            ).collect(),
            expected,
        )


def test_registered_tables_are_readable_through_catalog(spark, data_dir, warehouse_dir):
    for _ in range(2):
        assert jobs.warehouse_register(spark, warehouse_dir, "taxis").count() == 8
    assert_same_rows(
        spark.sql(COUNT_BY_VENDOR_SQL.format("taxis.")).collect(),
        query_trips(data_dir, EXPECTED_COUNT_BY_VENDOR_SQL),
    )


def test_interrupted_build_is_rejected_by_readers_and_resumed_on_next_run(
    spark, folder, stopped_build
):
    with pytest.raises(RuntimeError, match="hasn't finished"):
        open_star_schema(spark, folder.path, AS_OF)

    files_before = set(Path(folder.path).glob("fct_*/*/*.parquet"))
    relations = {
        row.relation_name: row
        for row in jobs.warehouse_build(spark, stopped_build, folder.path).collect()
    }
    assert (relations["fct_yellow"].row_count, relations["fct_yellow"].tests) == (1, 35)
    assert (relations["fct_green"].row_count, relations["fct_green"].tests) == (1, 37)
    assert set(Path(folder.path).glob("fct_*/*/*.parquet")) == files_before


def test_interrupted_build_restarts_when_as_of_changes(spark, folder, stopped_build):
    build.build_warehouse(stopped_build, folder, datetime(2022, 1, 1))
    assert open_star_schema(spark, folder.path, AS_OF).trips().isEmpty()


def test_incremental_build_keeps_existing_trips_and_appends_newer_trips(
    spark, folder, stopped_build, tmp_path
):
    late_pickup = datetime(2022, 1, 1)
    new_pickup = datetime(2025, 1, 1)
    data_dir = write_tables(
        tmp_path / "next",
        yellow_trips=[make_trip(YELLOW, late_pickup), make_trip(YELLOW, new_pickup)],
    )
    build.build_warehouse(data_dir, folder, AS_OF, full_refresh=False)
    trips = collect_sorted_rows(
        open_star_schema(spark, folder.path, AS_OF).trips(),
        "service",
        "pickup_datetime",
    )
    assert trips == [("green", NOON), ("yellow", NOON), ("yellow", new_pickup)]
