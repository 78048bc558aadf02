"""Tests for the declarative data tests and the feed volume and freshness monitors."""

import time
from datetime import date, timedelta
from math import nan

import pytest

from meterhouse.operators.data_tests import (
    AcceptedValues,
    Between,
    ExpressionIsTrue,
    NotNull,
    Relationship,
    get_failing_rows,
    get_failures_by_row,
    primary_key_tests,
    run_tests,
    id_range_tests,
)
from meterhouse.plans.quality.jobs import dq_failing_trips
from meterhouse.plans.quality.monitors import (
    MAX_LAG,
    check_freshness,
    detect_volume_anomalies,
)
from meterhouse.services import GREEN, YELLOW
from meterhouse.settings import AS_OF
from tests.builders import make_df, make_trip, write_tables
from tests.compare import collect_sorted_rows, collect_sorted_values

SUITE = [
    *primary_key_tests("id"),
    AcceptedValues("id", (1, 2)),
    Relationship("id", "parent", "code"),
    Between("amount", 0, 10),
    ExpressionIsTrue("amount", "amount > id"),
]
ROWS = [(1, 0.0), (7, 10.0), (7, 11.0), (7, nan), (None, -1.0), (2, None)]


def test_counts_failures_for_each_test_type(spark):
    parent_dfs = {"parent": make_df(spark, "code int", [(1,)])}
    results_df = run_tests(
        make_df(spark, "id int, amount double", ROWS), SUITE, parent_dfs
    )
    assert dict(collect_sorted_rows(results_df, "test", "failures")) == {
        "unique": 1,
        "not_null": 1,
        "accepted_values": 1,
        "relationships": 4,
        "between": 3,
        "expression_is_true": 1,
    }


def test_failing_rows_are_listed_once_with_all_failures(spark):
    parent_dfs = {"parent": make_df(spark, "code int", [(1,), (1,), (2,), (None,)])}
    failing_rows = (
        get_failures_by_row(
            make_df(spark, "id int, amount double", ROWS), SUITE, parent_dfs
        )
        .sort("amount")
        .collect()
    )
    id_failures = ["unique", "accepted_values", "relationships"]
    assert [[failure.test for failure in row.failures] for row in failing_rows] == [
        ["not_null", "between"],
        ["expression_is_true"],
        id_failures,
        *[[*id_failures, "between"]] * 2,
    ]


def test_lists_all_failing_trips_within_time_limit(spark, tmp_path):
    yellow_trips = [
        make_trip(YELLOW),
        make_trip(YELLOW, vendorid=None, tip_amount=-1.0),
        make_trip(YELLOW, vendorid=6),
    ]
    green_trips = [make_trip(GREEN, dolocationid=9)]
    data_dir = write_tables(
        tmp_path,
        yellow_trips=yellow_trips,
        green_trips=green_trips,
        zone_lookup=[(1,), (2,)],
    )
    start_time = time.monotonic()
    assert collect_sorted_rows(
        dq_failing_trips(spark, data_dir),
        "service",
        "column_name",
        "test",
        "out_of_range",
    ) == [
        ("green", "dolocationid", "relationships", None),
        ("yellow", "tip_amount", "between", -1),
        ("yellow", "vendorid", "accepted_values", None),
        ("yellow", "vendorid", "not_null", None),
    ]
    assert time.monotonic() - start_time < 120


def test_empty_table_passes_all_tests(spark):
    results_df = run_tests(
        make_df(spark, "id int, amount double", []),
        SUITE,
        {"parent": make_df(spark, "code int", [])},
    )
    assert collect_sorted_rows(results_df, "failures", "passed") == [(0, True)] * len(
        SUITE
    )


def test_between_supports_strict_one_sided_and_conditional_ranges(spark):
    tests = {
        "strict": Between("amount", 0, 10, strict=True),
        "some": Between("amount", high=10, where="id = 7"),
    }
    failing_df = get_failing_rows(
        make_df(spark, "id int, amount double", ROWS[:3]), tests
    )
    assert collect_sorted_rows(failing_df, "test", "amount") == [
        ("some", 11),
        ("strict", 0),
        ("strict", 10),
        ("strict", 11),
    ]


@pytest.mark.parametrize(("lookup", "expected"), [((2, 4), [1, 5]), ((), [])])
def test_id_range_accepts_ids_in_lookup_gaps(spark, lookup, expected):
    (range_test,) = id_range_tests(
        ["id"], make_df(spark, "code int", zip(lookup)), "code"
    )
    assert (
        collect_sorted_values(
            get_failing_rows(spark.range(1, 6), {"range": range_test}), "id"
        )
        == expected
    )


def test_rejects_duplicate_test_definitions(spark):
    with pytest.raises(ValueError, match="one test of each kind"):
        run_tests(spark.range(1), [NotNull("id"), NotNull("id")])


def test_volume_exactly_at_threshold_is_normal(spark):
    last_day_counts = {"on the limit": 13, "above": 14, "below": 6}
    trips = [
        (service, date(2024, 1, 1) + timedelta(day))
        for service, last_day_count in last_day_counts.items()
        for day, count in enumerate([9, 11] * 14 + [last_day_count])
        for _ in range(count)
    ]
    volume_df = detect_volume_anomalies(
        make_df(spark, "service string, dateid date", trips)
    )
    assert dict(collect_sorted_rows(volume_df, "service", "status")) == {
        "on the limit": "normal",
        "above": "high",
        "below": "low",
    }


def test_service_is_stale_only_if_all_vendors_are_stale(spark):
    stale_pickup = AS_OF - MAX_LAG - timedelta(microseconds=1)
    trips = [
        ("a", None, stale_pickup),
        ("a", 1, AS_OF - MAX_LAG),
        ("b", 1, stale_pickup),
    ]
    freshness_df = check_freshness(
        make_df(
            spark, "service string, vendorid int, pickup_datetime timestamp_ntz", trips
        ),
        AS_OF,
    )
    assert collect_sorted_rows(
        freshness_df, "service", "vendorid", "stale", "service_stale"
    ) == [
        ("a", None, True, False),
        ("a", 1, False, False),
        ("b", 1, True, True),
    ]
