"""Tests for the cleansing rules that turn raw records into fact rows, using individual trips with known outcomes."""

from datetime import datetime, timedelta
from math import nan

import pytest

from meterhouse.plans.warehouse.cleansing import flag_invalid_trips, filter_valid_trips
from meterhouse.plans.warehouse.facts import clean_trips, fact_rows
from meterhouse.services import GREEN, SERVICES, YELLOW
from meterhouse.settings import AS_OF
from tests.builders import NOON, make_input_df, make_trip
from tests.compare import collect_sorted_values

LONG_TRIP = {"minutes": 120, "fare_amount": 300.0}

# Each case is (overrides to a valid trip, first failed rule for yellow, first failed rule for green).
VALIDATION_CASES = {
    "sound": ({}, None, None),
    "no dropoff time": ({"dropoff_datetime": None}, "times_present", "times_present"),
    "no pickup zone": ({"pulocationid": None}, "zones_present", "zones_present"),
    "no vendor": ({"vendorid": None}, None, None),
    "no trip type": ({"trip_type": None}, None, "trip_type_present"),
    "first instant of history": ({"at": datetime(2021, 1, 1)}, None, None),
    "before history": (
        {"at": datetime(2020, 12, 31, 23, 59)},
        "from_2021",
        "from_2021",
    ),
    "negative before rounding": (
        {"trip_distance": -0.004},
        "non_negative",
        "non_negative",
    ),
    "no fare": ({"fare_amount": None}, "non_negative", "non_negative"),
    "eight passengers": ({"passenger_count": 8}, None, None),
    "nine passengers": ({"passenger_count": 9}, "passengers", "passengers"),
    "ends as it starts": ({"minutes": 0}, "time_order", "time_order"),
    "ends right now": (
        {"at": AS_OF - timedelta(minutes=10)},
        "not_future",
        "not_future",
    ),
    "too far before rounding": (
        {**LONG_TRIP, "trip_distance": 100.004},
        "max_distance",
        None,
    ),
    "distance is no number": ({"trip_distance": nan}, "max_distance", "max_distance"),
    "tip beyond fixed point": ({"tip_amount": 1e8}, None, "max_distance"),
    "eight hours": ({"minutes": 480, "trip_distance": 8.0}, None, None),
    "under a minute": ({"minutes": 0.99}, "duration", "duration"),
    "too fast": ({"minutes": 1}, "speed", "speed"),
    "no distance, so no speed": ({"trip_distance": 0.0}, None, None),
    "distance rounds to none": ({"trip_distance": 0.004}, "speed", None),
    "too dear": ({"fare_amount": 40.5}, "fare_per_mile", "fare_per_mile"),
    "a cent off": ({"total_amount": 10.01}, None, "total_matches"),
    "two cents off": ({"total_amount": 10.02}, "total_matches", "total_matches"),
    "only the first failure counts": (
        {"passenger_count": 0, "total_amount": 99.0},
        "passengers",
        "passengers",
    ),
}


def collect_fact_rows(spark, service, *records):
    return fact_rows(
        make_input_df(spark, service.raw_table, records), service, AS_OF
    ).collect()


@pytest.mark.parametrize("service", SERVICES, ids=str)
def test_validation_flags_and_filters_invalid_trips(spark, service):
    records = [
        make_trip(service, source_file=name, **overrides)
        for name, (overrides, *_) in VALIDATION_CASES.items()
    ]
    raw_dfs = {service: make_input_df(spark, service.raw_table, records)}
    expected = {
        name: yellow if service is YELLOW else green
        for name, (_, yellow, green) in VALIDATION_CASES.items()
    }

    assert (
        dict(flag_invalid_trips(raw_dfs, AS_OF).select("source_file", "gate").collect())
        == expected
    )
    valid_cases = sorted(
        name for name, failed_rule in expected.items() if failed_rule is None
    )
    assert (
        collect_sorted_values(filter_valid_trips(raw_dfs, AS_OF), "source_file")
        == valid_cases
    )


@pytest.mark.parametrize(
    ("service", "missing_amount"), [(YELLOW, None), (GREEN, 0)], ids=str
)
def test_fills_nulls_with_service_defaults(spark, service, missing_amount):
    null_fields = dict.fromkeys(
        (
            "ratecodeid",
            "payment_type",
            "store_and_fwd_flag",
            "tip_amount",
            "tolls_amount",
        )
    )
    (row,) = collect_fact_rows(spark, service, make_trip(service, **null_fields))
    assert (row.ratecodeid, row.payment_type_id, row.store_and_fwd_flag) == (99, 5, "N")
    assert row.tip_amount == row.tolls_amount == missing_amount


def test_duration_counts_second_boundaries_crossed(spark):
    pickup = NOON + timedelta(seconds=0.9)
    dropoff = NOON + timedelta(seconds=60.1)
    (row,) = collect_fact_rows(
        spark,
        YELLOW,
        make_trip(YELLOW, pickup, dropoff_datetime=dropoff, trip_distance=0.5),
    )
    assert (row.trip_minutes, row.mph, row.fare_per_mile, row.pickup_datetime) == (
        1,
        30,
        20,
        pickup,
    )


def test_drops_all_rows_with_duplicate_key(spark):
    duplicates = [
        make_trip(YELLOW, vendorid=None, tolls_amount=toll) for toll in (0.0, 6.0)
    ]
    assert [
        row.vendorid
        for row in collect_fact_rows(
            spark, YELLOW, *duplicates, make_trip(YELLOW, vendorid=2)
        )
    ] == [2]


def test_does_not_deduplicate_across_services(spark):
    raw_dfs = {
        service: make_input_df(spark, service.raw_table, [make_trip(service)])
        for service in SERVICES
    }
    assert collect_sorted_values(clean_trips(raw_dfs, AS_OF), "service") == [
        "green",
        "yellow",
    ]


def test_invalid_trip_does_not_count_as_duplicate(spark):
    assert (
        len(
            collect_fact_rows(
                spark, YELLOW, make_trip(YELLOW), make_trip(YELLOW, total_amount=50.0)
            )
        )
        == 1
    )


@pytest.mark.parametrize(("service", "kept"), [(YELLOW, 2), (GREEN, 0)], ids=str)
def test_null_and_zero_tips_are_duplicates_only_when_tip_has_default(
    spark, service, kept
):
    assert (
        len(
            collect_fact_rows(
                spark,
                service,
                make_trip(service, tip_amount=None),
                make_trip(service, tip_amount=0.0),
            )
        )
        == kept
    )


def test_surrogate_key_depends_only_on_key_columns(spark):
    (baseline,) = collect_fact_rows(spark, YELLOW, make_trip(YELLOW))
    (with_toll,) = collect_fact_rows(
        spark,
        YELLOW,
        make_trip(YELLOW, tolls_amount=6.0, ratecodeid=2, tip_amount=-0.0),
    )
    (with_tip,) = collect_fact_rows(spark, YELLOW, make_trip(YELLOW, tip_amount=1.0))
    assert baseline.yellow_id == with_toll.yellow_id != with_tip.yellow_id
