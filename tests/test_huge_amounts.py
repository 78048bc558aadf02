"""Amounts that no validation rule bounds are counted in full. The extreme values here are synthetic."""

from datetime import timedelta
from fractions import Fraction

from meterhouse.operators.wide_sums import sum_cents
from meterhouse.plans.reports import jobs
from meterhouse.services import YELLOW
from tests.builders import NOON, make_df, make_trip, write_tables
from tests.compare import collect_sorted_rows

AMOUNTS = [
    [None],
    [1.005, -0.004, None],
    [-1.005],
    [1e300, 0.01],
    [1e300],
    [1e300, -1e300, 2.5],
    [1.1e40, -1e40, -1e39],
    [-1e300, 1e299],
    [1.7e308, 1.7e308],
    [9e16, 2e15],
    [9e16, 3e15],
    [-9e16, -2e15],
    [-9e16, -3e15],
    [1234567890123.455],
]


def plain_cents(amount):
    exact_cents = Fraction(repr(amount or 0)) * 100
    return int(exact_cents + Fraction(1 if exact_cents > 0 else -1, 2))


def test_sum_cents_is_exact_and_sorts_numerically(spark):
    df = make_df(
        spark,
        "id int, dollars double",
        [(key, amount) for key, amounts in enumerate(AMOUNTS) for amount in amounts],
    )
    actual = (
        sum_cents(df, "id", "dollars")
        .sort("size_order", "id")
        .select("cents", "id")
        .collect()
    )
    totals = sorted(
        (sum(map(plain_cents, amounts)), key) for key, amounts in enumerate(AMOUNTS)
    )
    assert list(map(tuple, actual)) == [
        (total if -(2**63) <= total < 2**63 else None, key) for total, key in totals
    ]


def test_toll_overflowing_bigint_ranks_first_and_huge_fare_gets_own_bin(
    spark, tmp_path
):
    tolls = enumerate([5.0, 1e30, 1e20], 1)
    trips = [
        make_trip(YELLOW, pulocationid=zone, tolls_amount=toll) for zone, toll in tolls
    ]
    fares = enumerate([2.0**60, 1e19], 1)
    trips += [
        make_trip(YELLOW, NOON + timedelta(days), trip_distance=0.0, fare_amount=fare)
        for days, fare in fares
    ]
    data_dir = write_tables(tmp_path, yellow_trips=trips)
    ranking = collect_sorted_rows(
        jobs.report_top_tolls(spark, data_dir),
        "toll_rank",
        "pulocationid",
        "toll_cents",
    )
    assert ranking == [(1, 2, None), (2, 3, None), (3, 1, 500)]
    bins = collect_sorted_rows(
        jobs.report_fare_histogram(spark, data_dir), "cumulative_share", "from_fare"
    )
    assert bins == [(0.6, 10), (0.8, 2**60 // 5 * 5), (1, None)]
