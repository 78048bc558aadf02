"""Edge-case rows for the input tables. All rows are synthetic test data, including the malformed ones."""

import json
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan

from meterhouse.plans.geo.coordinates import BOROUGH_CLASS
from meterhouse.services import GREEN, YELLOW, Service
from meterhouse.settings import AS_OF
from tests.builders import NOON, make_trip

# Local times that are skipped or repeated by DST transitions in the session time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
DST_AMBIGUOUS_TIME = datetime(2024, 11, 3, 1, 55)


def _make_edge_case_trips(service: Service) -> list[dict]:
    numeric_columns = (
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    )
    overrides = [
        *[
            {column: value}
            for column in numeric_columns
            for value in (nan, inf, -inf, -0.0, -0.004, 1.005)
        ],
        *[
            {column: None}
            for column in (*service.raw_fields, "pickup_datetime", "dropoff_datetime")
        ],
        *[{"trip_type": value} for value in (nan, 1.5, 2.5, -0.4, 1e12)],
        *[{"store_and_fwd_flag": flag} for flag in ("", " Y", "größer als erwartet")],
        {"trip_distance": 0.0, "fare_amount": 1e8},
        {"pulocationid": 2**62, "dolocationid": -(2**62)},
        {"vendorid": 2**31 - 1, "ratecodeid": -(2**31), "payment_type": -1},
        {"pickup_datetime": datetime(1, 1, 1)},
        {"dropoff_datetime": datetime(9999, 12, 31, 23, 59, 59, 999999)},
    ]
    pickup_times = (
        DST_GAP_TIME,
        DST_GAP_TIME - timedelta(minutes=35),
        DST_AMBIGUOUS_TIME,
        datetime(2021, 1, 1),
        datetime(2023, 12, 31, 23, 50),
        datetime(2024, 2, 29, 23, 59, 59, 999999),
    )
    latest_file = f"{service.data_type}_2025-02.parquet"
    return [
        *[
            make_trip(service, NOON + timedelta(seconds=i), **override)
            for i, override in enumerate(overrides)
        ],
        *[make_trip(service, pickup_time) for pickup_time in pickup_times],
        *[
            make_trip(
                service, AS_OF - timedelta(minutes=offset), source_file=latest_file
            )
            for offset in (10, 11)
        ],
        *[
            make_trip(service, NOON - timedelta(hours=1), tolls_amount=i % 7)
            for i in range(5000)
        ],
        *[
            make_trip(service, NOON - timedelta(hours=2), tip_amount=tip)
            for tip in (0.0, -0.0)
        ],
        {"source_file": f"{service.data_type}_2024-06.parquet"},
    ]


def _make_edge_case_payloads() -> list[str | None]:
    values = (
        "1e2",
        '"1e2"',
        "-0.5",
        '"2.5"',
        '" 1"',
        '"+1"',
        '"1."',
        '""',
        "true",
        "[]",
        "{}",
        "null",
        "3000000000",
    )
    keys = (
        "passenger_count",
        "PULocationID",
        "fare_amount",
        "store_and_fwd_flag",
        "tpep_pickup_datetime",
    )
    return [
        *[f'{{"{key}": {value}}}' for key in keys for value in values],
        *[
            json.dumps({"tpep_pickup_datetime": micros})
            for micros in (253402300799999999, 253402300800000000, -1)
        ],
        json.dumps(
            {
                "pickup_datetime": 1700000000000000,
                "PULocationID": "7",
                "nested": {"fare_amount": "n/a"},
            }
        ),
        json.dumps({"": 1, " spaced ": None, "größe": "ß"}),
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[{}]",
            "{}",
            " {} ",
            "{} {}",
            "{},{}",
            '{"extra": 1',
            "{'extra': 1}",
        ),
        '{"fare_amount":1}],"x":[2',
        '{"fare_amount":1}],"closed":true}',
        '],"items":[{"fare_amount":1}',
        ' {"fare_amount": 1, "legs": [{"note": "}]"}]} \n',
    ]


_LANDED_PAYLOADS = product(
    [f"{service}_tripdata_2024-06.parquet" for service in ("yellow", "green", "fhv")],
    _make_edge_case_payloads(),
)
_CHAIN = [f"Q99000000{i}" for i in range(40)]

EDGE_CASE_ROWS = {
    "yellow_trips": _make_edge_case_trips(YELLOW),
    "green_trips": _make_edge_case_trips(GREEN),
    "yellow_reissues": [
        make_trip(YELLOW, DST_GAP_TIME, tolls_amount=3.0),
        make_trip(YELLOW, NOON - timedelta(hours=1)),
    ],
    "landed_records": [
        (2**62 + i, file_name, NOON, payload)
        for i, (file_name, payload) in enumerate(_LANDED_PAYLOADS)
    ],
    "geo_triples": [
        *[
            (subclass, "P279", superclass)
            for subclass, superclass in zip(_CHAIN, [*_CHAIN[1:], BOROUGH_CLASS])
        ],
        (_CHAIN[20], "P279", _CHAIN[5]),
        ("Q9910000001", "P31", _CHAIN[0]),
        ("Q9910000002", "P131", "Q9910000001"),
        *[
            ("Q9910000002", "P625", wkt)
            for wkt in ("POINT(-1 2.5)", "Point(1  2)", "Point(1 2)\n", "Point(.5 2)")
        ],
        *[
            ("Q9910000002", "label", label, "en")
            for label in (" odd corner ", "\U0001f695", "￮")
        ],
    ],
    "zone_lookup": [
        (9001, "%%%%", "Odd Corner", "Airports"),
        (9002, "Qu\\eens", None, None),
    ],
    "zone_csv_lines": [
        (9000 + i, line)
        for i, line in enumerate(
            (
                '"7","","a ""b""",\r',
                "9223372036854775808,a,b,c",
                '8,a"b,c,d',
                "9, a ,\\,#",
            )
        )
    ],
    "operating_costs": [
        (9001, " GREEN ", 2023, None, 31.5, None),
        (9002, "yellow", None, 9.0, 9.0, 0.9),
    ],
    "landed_files": [
        ("fhv_tripdata/odd.parquet", 1000, None, NOON),
        ("fhv_tripdata/Odd.parquet", 999, 999, NOON),
    ],
}
