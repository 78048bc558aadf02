"""Find the values and rows that fail data tests."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.data_tests import (
    Between,
    get_failing_rows,
    get_failures_by_row,
    find_invalid_values,
    id_range_tests,
)
from meterhouse.operators.frames import with_pushdown_barrier
from meterhouse.plans.quality import suites
from meterhouse.plans.reports.zones import unpivot_trip_endpoints
from meterhouse.plans.warehouse.cleansing import stage_raw
from meterhouse.plans.warehouse.facts import TRIP_KEY, to_trip_schema
from meterhouse.services import Service


def find_orphan_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return foreign keys with no matching dimension row, with their trip count and date range per service."""
    date_aggs = F.min("dateid").alias("first_date"), F.max("dateid").alias("last_date")
    return find_invalid_values(
        trips,
        suites.RELATIONSHIPS,
        suites.get_parent_tables(zones),
        *date_aggs,
        by=["service"],
    ).selectExpr(
        "service",
        "column_name",
        "CAST(value AS bigint) AS orphan_id",
        "row_count AS trips",
        "first_date",
        "last_date",
    )


def find_unaccepted_values(trips: DataFrame) -> DataFrame:
    """Return values that fail the accepted-values tests, with their trip count per service."""
    invalid_values = find_invalid_values(
        trips, suites.ACCEPTED_VALUES, {}, by=["service"]
    )
    return invalid_values.selectExpr(
        "service", "column_name", "value AS bad_value", "row_count AS trips"
    )


def find_trips_with_failures(
    fact: DataFrame,
    service: Service,
    zones: DataFrame,
    as_of: datetime,
    passed_tests: Collection[tuple[str, str]] = (),
) -> DataFrame:
    """Return the full fact rows that fail any data test, each with an array of its `failures`.

    `passed_tests` holds the (column, kind) pairs of tests this fact table has already passed, which are skipped.
    """
    return get_failures_by_row(
        fact,
        suites.build_fact_tests(service, as_of),
        suites.get_parent_tables(zones),
        passed_tests,
    )


def failing_trips(
    fact: DataFrame, service: Service, zones: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per fact row and failed test, with the trip key and, for range tests, the `out_of_range` value."""
    range_columns = [
        test.column
        for test in suites.build_fact_tests(service, as_of)
        if isinstance(test, Between)
    ]
    when_clauses = " ".join(
        f"WHEN '{column}' THEN {column}" for column in range_columns
    )
    failing_rows = with_pushdown_barrier(
        to_trip_schema(find_trips_with_failures(fact, service, zones, as_of), service)
    )
    return failing_rows.selectExpr("*", "inline(failures)").selectExpr(
        "service",
        "column_name",
        "test",
        f"IF(test = '{Between.kind}', CASE column_name {when_clauses} END, NULL) AS out_of_range",
        *TRIP_KEY,
    )


def broken_rules(raw: DataFrame, service: Service, as_of: datetime) -> DataFrame:
    """Return one row per raw record and violated business rule."""
    failing_rows = get_failing_rows(
        stage_raw(raw, service), suites.build_business_rules(service, as_of)
    )
    return failing_rows.select(
        "test",
        "source_file",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "total_amount",
    )


def find_out_of_range_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per pickup or dropoff whose zone ID is outside the zone lookup's ID range."""
    tests = {
        test.column: test
        for test in id_range_tests(suites.ZONE_COLUMNS, zones, "location_id")
    }
    invalid_id = F.coalesce(
        *[F.when(F.col("test") == column, F.col(column)) for column in tests]
    )
    return get_failing_rows(trips, tests).select(
        "service",
        F.col("test").alias("column_name"),
        invalid_id.alias("bad_id"),
        "pickup_datetime",
    )


def find_unmatched_or_ambiguous_zones(
    trips: DataFrame, zones: DataFrame, zone_dimension: DataFrame
) -> DataFrame:
    """Return zones matching zero or multiple boroughs, with their pickup and dropoff counts."""
    match_counts = (
        zone_dimension.groupBy("location_id")
        .agg(F.count("borough_id").alias("matches"))
        .filter("matches != 1")
    )
    agg_exprs = [
        F.count_if(F.col("zone_role") == role).alias(f"{role}s")
        for role in ("pickup", "dropoff")
    ]
    trip_counts = unpivot_trip_endpoints(trips).groupBy("location_id").agg(*agg_exprs)
    flagged_zones = zones.join(match_counts, "location_id").selectExpr(
        "location_id",
        "borough",
        "matches",
        "IF(matches = 0, 'unmatched', 'ambiguous') AS problem",
    )
    return flagged_zones.join(trip_counts, "location_id", "left").fillna(0)
