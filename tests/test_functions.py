"""Tests that compare column expressions with plain Python equivalents."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from math import inf, nextafter

from meterhouse.functions.clock import (
    from_epoch_micros,
    seconds_between,
    start_of_hour,
    to_epoch_micros,
)
from meterhouse.functions.keys import surrogate_key
from meterhouse.functions.numbers import lag_calendar_months, round_half_up
from meterhouse.functions.text import extract_latitude, extract_longitude
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.odd_rows import DST_AMBIGUOUS_TIME, DST_GAP_TIME


def test_round_half_up_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    ties = [
        float(f"{rng.randrange(10 ** rng.randint(1, 10))}5e-3") for _ in range(3000)
    ]
    boundary_values = [
        value
        for tie in ties
        for value in (tie, -tie, nextafter(tie, 0), nextafter(tie, inf))
    ]
    df = make_df(spark, "value double", zip([*boundary_values, 0.0, 1.005, 2.675]))
    for value, rounded in df.selectExpr("value", round_half_up("value", 2)).collect():
        assert rounded == float(
            Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_epoch_micros_round_trip_in_any_time_zone(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        DST_GAP_TIME,
        DST_AMBIGUOUS_TIME,
        datetime.max,
    ]
    micros_df = make_df(spark, "time timestamp_ntz", zip(timestamps)).selectExpr(
        "time", f"{to_epoch_micros('time')} AS micros"
    )
    expected = [
        (ts, (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1), ts)
        for ts in timestamps
    ]
    assert (
        collect_sorted_rows(micros_df.selectExpr("*", from_epoch_micros("micros")))
        == expected
    )


def test_timestamp_arithmetic_ignores_dst(spark):
    df = make_df(
        spark,
        "early timestamp_ntz, late timestamp_ntz",
        [(DST_GAP_TIME, DST_GAP_TIME + timedelta(hours=1))],
    )
    result = df.selectExpr(
        seconds_between("early", "late"), start_of_hour("early")
    ).first()
    assert result == (3600, DST_GAP_TIME.replace(minute=0))


def test_surrogate_keys_distinguish_nulls_and_column_positions(spark):
    df = make_df(spark, "a int, b int, c int", product((None, 0, 1), repeat=3))
    keys = {key for (key,) in df.selectExpr(surrogate_key("a", "b", "c")).collect()}
    assert len(keys) == 27 and all(re.fullmatch("[0-9a-f]{32}", key) for key in keys)


def test_lag_calendar_months_handles_missing_months(spark):
    rows = [
        (date(2023, 1, 1), 1),
        (date(2023, 3, 1), 3),
        (date(2024, 2, 1), 20),
        (date(2024, 3, 1), 30),
    ]
    monthly_df = make_df(
        spark, "name string, month date, value int", [("only", *row) for row in rows]
    )
    lagged_df = monthly_df.withColumn(
        "prior", lag_calendar_months("value", 12, "month", "name")
    )
    assert collect_sorted_rows(lagged_df, "value", "prior") == [
        (1, None),
        (3, None),
        (20, None),
        (30, 3),
    ]


def test_parses_only_well_formed_point_literals(spark):
    expected = {
        "Point(-73.5 40)": (-73.5, 40),
        "POINT(1 -2)": (1, -2),
        **dict.fromkeys(
            (
                "Point(1  2)",
                "Point(1 2) ",
                "Point(1e3 2)",
                "Point(1. 2)",
                "Point(1",
                "",
            ),
            (None, None),
        ),
    }
    parsed_df = make_df(spark, "text string", zip(expected)).select(
        "text", extract_longitude("text"), extract_latitude("text")
    )
    assert {text: (lon, lat) for text, lon, lat in parsed_df.collect()} == expected
