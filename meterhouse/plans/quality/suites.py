"""Data test suites for the fact and raw tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.operators.data_tests import (
    AcceptedValues,
    Between,
    DataTest,
    ExpressionIsTrue,
    NotNull,
    Relationship,
    count_failing_rows,
    primary_key_tests,
    run_tests,
)
from meterhouse.operators.frames import union_all
from meterhouse.plans.warehouse import cleansing
from meterhouse.plans.warehouse.codes import CODE_LISTS
from meterhouse.services import Service

ZONE_COLUMNS = ("pulocationid", "dolocationid")

REQUIRED_COLUMNS = (
    *ZONE_COLUMNS,
    *(codes.fact_column for codes in CODE_LISTS),
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "total_amount",
    "trip_minutes",
    "trip_hours",
)

RELATIONSHIPS = (
    *(Relationship(column, "zone_lookup", "location_id") for column in ZONE_COLUMNS),
    *(
        Relationship(codes.fact_column, codes.view, codes.code_column)
        for codes in CODE_LISTS
    ),
)

# Intentionally stricter than the dimensions, so newer vendors and flex fares are reported as failures.
ACCEPTED_VALUES = (
    AcceptedValues("vendorid", (1, 2)),
    AcceptedValues("ratecodeid", (1, 2, 3, 4, 5, 6, 99)),
    AcceptedValues("payment_type_id", (1, 2, 3, 4, 5, 6)),
    AcceptedValues("trip_type_id", (1, 2)),
    AcceptedValues("store_and_fwd_flag", ("Y", "N")),
)

FACT_RANGES = (
    Between("passenger_count", *cleansing.PASSENGER_RANGE),
    Between("trip_distance", 0, cleansing.MAX_MILES),
    Between("fare_amount", 0, 5000),
    Between("tip_amount", low=0),
    Between("tolls_amount", low=0),
    Between("airport_fee", 0, 5),
    Between("trip_minutes", *cleansing.DURATION_MINUTES_RANGE),
    Between("trip_hours", 0.016, 8),
    Between("mph", *cleansing.MPH_RANGE),
    Between("fare_per_mile", *cleansing.FARE_PER_MILE_RANGE),
)

RAW_RANGES = {
    "passengers": Between("passenger_count", *cleansing.PASSENGER_RANGE),
    "distance": Between("trip_distance", 0, cleansing.MAX_MILES),
    "fare": Between("fare_amount", 0, 5000),
    "tolls": Between("tolls_amount", low=0),
    "cash_tip": Between("tip_amount", high=0, where="payment_type = 2"),
    "metered_distance": Between(
        "trip_distance", 0, cleansing.MAX_MILES, strict=True, where="ratecodeid = 1"
    ),
}

SOURCE_TESTS = (NotNull("pickup_datetime"), NotNull("dropoff_datetime"))


def build_business_rules(
    service: Service, as_of: datetime
) -> dict[str, ExpressionIsTrue]:
    """Return the business rules for staged and fact rows, keyed by name.

    `total_matches` passes if any charge other than the airport fee is null.
    """
    as_of_sql = timestamp_ntz_literal(as_of)
    total_charges_sql = " + ".join(
        f"coalesce({name}, 0)" if name == "airport_fee" else name
        for name in service.charges
    )
    return {
        "pickup_not_future": ExpressionIsTrue(
            "pickup_datetime", f"pickup_datetime <= {as_of_sql}"
        ),
        "dropoff_not_future": ExpressionIsTrue(
            "dropoff_datetime", f"dropoff_datetime <= {as_of_sql}"
        ),
        "total_matches": ExpressionIsTrue(
            "total_amount", f"abs(total_amount - ({total_charges_sql})) < 0.01"
        ),
    }


def build_fact_tests(service: Service, as_of: datetime) -> list[DataTest]:
    """Return the tests that apply to the columns of a service's fact table."""
    all_tests = (
        *primary_key_tests(service.id_column),
        *map(NotNull, REQUIRED_COLUMNS),
        *RELATIONSHIPS,
        *ACCEPTED_VALUES,
        *build_business_rules(service, as_of).values(),
        *FACT_RANGES,
    )
    return [test for test in all_tests if test.column in service.fact_columns]


def get_parent_tables(zones: DataFrame) -> dict[str, DataFrame]:
    """Return the parent tables referenced by the relationship tests, keyed by name."""
    return {
        "zone_lookup": zones,
        **{codes.view: codes.rows(zones.sparkSession) for codes in CODE_LISTS},
    }


def run_fact_tests(
    fact: DataFrame, service: Service, zones: DataFrame, as_of: datetime
) -> DataFrame:
    """Run the fact table tests and return one row per test with its failure count."""
    return run_tests(fact, build_fact_tests(service, as_of), get_parent_tables(zones))


def run_source_tests(raw_tables: Mapping[Service, DataFrame]) -> DataFrame:
    """Run the source tests and return row and failure counts per raw table and tested column."""
    return union_all(
        count_failing_rows(cleansing.stage_raw(raw, service), SOURCE_TESTS).selectExpr(
            f"'{service.raw_table}' AS source_table",
            "column_name",
            "row_count",
            "failures",
            "failures = 0 AS passed",
        )
        for service, raw in raw_tables.items()
    )
