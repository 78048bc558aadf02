"""Tests for incremental loads and for backfilling the trips they skip."""

from datetime import datetime, timedelta
from functools import partial

import pytest

from meterhouse.operators.merge import upsert_changes
from meterhouse.plans.warehouse import incremental, jobs
from meterhouse.plans.warehouse.facts import fact_rows, get_fact_table
from meterhouse.services import YELLOW
from meterhouse.settings import AS_OF
from meterhouse.sources.table import FILE_COLUMN, Table
from tests.builders import make_input_df, stopped_at, make_trip, write_tables
from tests.compare import collect_sorted_rows, collect_sorted_values

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 15) for month in (1, 2, 3))


@pytest.fixture
def fact(folder):
    return get_fact_table(folder, YELLOW)


def make_trips_df(spark, *pickup_times, **overrides):
    return make_input_df(
        spark,
        YELLOW.raw_table,
        [make_trip(YELLOW, time, **overrides) for time in pickup_times],
    )


def test_loads_only_pickups_strictly_after_high_watermark(spark, fact):
    assert incremental.high_water_mark(fact) == incremental.INITIAL_WATERMARK
    incremental.load_new_trips(fact, make_trips_df(spark, FEBRUARY), YELLOW, AS_OF)
    incremental.load_new_trips(
        fact, make_trips_df(spark, JANUARY, FEBRUARY, MARCH, vendorid=2), YELLOW, AS_OF
    )
    assert collect_sorted_rows(fact.read(), "pickup_datetime", "vendorid") == [
        (FEBRUARY, 1),
        (MARCH, 2),
    ]
    assert incremental.high_water_mark(fact) == MARCH


@pytest.mark.parametrize("keep_stored", [False, True])
def test_retry_completes_load_that_wrote_only_latest_trips(spark, fact, keep_stored):
    all_trips_df = make_trips_df(spark, JANUARY, FEBRUARY, MARCH)
    incremental.load_new_trips(
        fact, make_trips_df(spark, JANUARY), YELLOW, AS_OF, keep_stored
    )
    with stopped_at(Table, "append"):
        incremental.load_new_trips(fact, all_trips_df, YELLOW, AS_OF, keep_stored)
    fact.append(fact_rows(make_trips_df(spark, MARCH), YELLOW, AS_OF))

    incremental.load_new_trips(fact, all_trips_df, YELLOW, AS_OF, keep_stored)
    assert collect_sorted_values(fact.read(), "pickup_datetime") == [
        JANUARY,
        FEBRUARY,
        MARCH,
    ]


def test_detects_drift_and_backfills_late_trips_idempotently(spark, fact):
    all_trips_df = make_trips_df(spark, JANUARY, FEBRUARY, FEBRUARY, MARCH)
    incremental.load_new_trips(
        fact, make_trips_df(spark, FEBRUARY, MARCH), YELLOW, AS_OF
    )
    drift_df = incremental.find_incremental_drift(
        fact.read(), fact_rows(all_trips_df, YELLOW, AS_OF)
    )
    assert collect_sorted_rows(drift_df, "pickup_datetime", "drift") == [
        (JANUARY, "lost"),
        (FEBRUARY, "extra"),
    ]

    assert collect_sorted_values(
        incremental.backfill(fact, all_trips_df, YELLOW, AS_OF), "pickup_datetime"
    ) == [JANUARY]
    assert incremental.backfill(fact, all_trips_df, YELLOW, AS_OF).isEmpty()
    assert collect_sorted_values(fact.read(), "pickup_datetime") == [
        JANUARY,
        FEBRUARY,
        MARCH,
    ]


def test_toll_correction_updates_trip_and_tip_correction_inserts_new_trip(
    spark, folder, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        yellow_trips=[make_trip(YELLOW, time) for time in (JANUARY, FEBRUARY, MARCH)],
        yellow_reissues=[
            make_trip(YELLOW, JANUARY, tolls_amount=6.0),
            make_trip(YELLOW, FEBRUARY, tip_amount=2.0),
        ],
    )
    expected = [
        (JANUARY.date(), 1, 1, 16, 6),
        (FEBRUARY.date(), 1, 2, 22, 0),
        (MARCH.date(), 1, 1, 10, 0),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                jobs.summary_incremental_refresh(spark, data_dir, folder.path)
            )
            == expected
        )


def test_month_is_range_partitioned_by_day_and_toll_correction_rewrites_one_file(
    spark, fact, request
):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    request.addfinalizer(partial(spark.conf.unset, conf_key))
    spark.conf.set(conf_key, False)
    hours = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(31 * 24)]
    fact.overwrite(fact_rows(make_trips_df(spark, *hours), YELLOW, AS_OF))
    file_days_df = fact.read(with_file=True).select(FILE_COLUMN, "dateid").distinct()
    files_before = set(fact.files("2024-01-01"))
    assert len(files_before) >= 4 and file_days_df.count() < 31 + len(files_before)

    upsert_changes(
        fact,
        fact_rows(make_trips_df(spark, JANUARY, tolls_amount=6.0), YELLOW, AS_OF),
        [YELLOW.id_column],
    )
    assert len(files_before - set(fact.files("2024-01-01"))) == 1
    assert collect_sorted_rows(fact.read(), "pickup_datetime", "tolls_amount") == [
        (hour, 6 * (hour == JANUARY)) for hour in hours
    ]
