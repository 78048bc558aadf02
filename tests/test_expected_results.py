"""Tests that compare each job's output with DuckDB results on the same tables, for edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterhouse.cli import discover_jobs
from meterhouse.expected import has_expected_sql
from meterhouse.services import GREEN, YELLOW
from tests.builders import write_tables
from tests.compare import (
    assert_fact_matches_sql,
    assert_matches_sql,
    assert_same_rows,
    query_trips,
)

JOBS = discover_jobs()

# Jobs that return fact rows, mapped to their reference SQL (which omits the ID columns) and service.
FACT_JOBS = {
    "stream_fct_yellow_late_safe": ("trips", YELLOW),
    "stream_fct_green": ("trips_loaded_year_by_year", GREEN),
    "fct_yellow": ("trips", YELLOW),
    "fct_green": ("trips", GREEN),
    "fct_yellow_incremental": ("incrementally_loaded_trips", YELLOW),
    "fct_green_incremental": ("incrementally_loaded_trips", GREEN),
    "fct_yellow_merge_reissues": ("trips_with_reissues", YELLOW),
    "backfill_late_trips": ("late_trips", GREEN),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data_dir, tmp_path_factory):
    """Yield a future for each selected comparison. They run concurrently because one small job uses few cores."""
    data_dirs = {
        "odd": odd_data_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_comparison(name, tables):
        result_df = JOBS[name](spark, data_dirs[tables])
        if name in FACT_JOBS:
            assert_fact_matches_sql(result_df, data_dirs[tables], *FACT_JOBS[name])
        else:
            assert_matches_sql(result_df, data_dirs[tables], name)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", [*FACT_JOBS, *filter(has_expected_sql, JOBS)])
def test_job_output_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_combined_fact_contains_trips_from_both_services(spark, odd_data_dir):
    trips_df = JOBS["trips_all_services"](spark, odd_data_dir)
    rows = trips_df.collect()
    columns = [column for column in trips_df.columns if column != "trip_id"]
    assert len({(row.service, row.trip_id) for row in rows}) == len(rows)
    expected = query_trips(odd_data_dir, f"SELECT {', '.join(columns)} FROM trips")
    assert_same_rows(((row.service, *row[2:]) for row in rows), expected)
