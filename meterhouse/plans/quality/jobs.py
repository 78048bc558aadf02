"""Data quality and monitoring jobs for the raw and fact tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.frames import union_all
from meterhouse.plans.quality import monitors, profiles, rejections, suites, violations
from meterhouse.plans.warehouse.facts import stored_fact
from meterhouse.plans.warehouse.star import open_star_schema
from meterhouse.services import GREEN, SERVICES, YELLOW, Service
from meterhouse.settings import AS_OF
from meterhouse.sources.folders import Folder, resolve_output_folder
from meterhouse.sources.inputs import read_input, read_raw_tables
from meterhouse.sources.table import store


def test_fct_yellow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the data tests on the stored yellow fact table and count failures per test."""
    return _run_fact_tests(
        resolve_output_folder(spark, out_dir), data_dir, YELLOW, as_of
    )


def test_fct_green(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the data tests on the stored green fact table and count failures per test."""
    return _run_fact_tests(
        resolve_output_folder(spark, out_dir), data_dir, GREEN, as_of
    )


def test_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records with a null pickup or dropoff time."""
    return suites.run_source_tests(read_raw_tables(spark, data_dir))


def dq_gate_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the raw trips rejected by each quality gate when building the fact tables."""
    return rejections.gate_funnel(read_raw_tables(spark, data_dir), as_of)


def dq_rejected_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write rejected raw trips with all columns and the gate they failed, and return the main columns."""
    rejected = rejections.rejected_trips(read_raw_tables(spark, data_dir), as_of)
    return store(
        rejected, resolve_output_folder(spark, out_dir) / "rejected_trips"
    ).select(
        "service",
        "source_file",
        "gate",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    )


def dq_duplicate_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the trip keys excluded from the fact tables because they are duplicated."""
    return rejections.repeated_keys(read_raw_tables(spark, data_dir), as_of)


def file_watermarks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the valid but late-arriving trips that an incremental load would skip in each monthly file."""
    return rejections.count_late_rows_per_file(read_raw_tables(spark, data_dir), as_of)


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and null rate of each raw column in each monthly file."""
    return _run_raw_check(spark, data_dir, lambda raw, _: profiles.profile_nulls(raw))


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values below and above their declared range in each monthly file."""
    return _run_raw_check(
        spark, data_dir, lambda raw, _: profiles.profile_ranges(raw, suites.RAW_RANGES)
    )


def dq_expression_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List raw trips with future timestamps or charges that don't sum to the total."""
    return _run_raw_check(
        spark, data_dir, partial(violations.broken_rules, as_of=as_of)
    )


def dq_failing_trips(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the trips that fail fact table tests, including those with unknown zones or codes."""
    star = open_star_schema(spark, data_dir, as_of)
    return union_all(
        violations.failing_trips(star.fact(service), service, star.zones(), as_of)
        for service in SERVICES
    )


def dq_orphan_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List zone IDs and codes in the fact tables that have no matching dimension row."""
    star = open_star_schema(spark, data_dir, as_of)
    return violations.find_orphan_keys(star.trips(), star.zones())


def dq_accepted_values(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List fact table values that are not among their column's accepted values."""
    return violations.find_unaccepted_values(
        open_star_schema(spark, data_dir, as_of).trips()
    )


def dq_id_in_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List trips with a zone ID outside the zone lookup's ID range."""
    star = open_star_schema(spark, data_dir, as_of)
    return violations.find_out_of_range_zone_ids(star.trips(), star.zones())


def dq_zone_match_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List zones matching zero or multiple boroughs, with the trips a borough report could drop or double-count."""
    star = open_star_schema(spark, data_dir, as_of)
    return violations.find_unmatched_or_ambiguous_zones(
        star.trips(), star.zones(), star.zone_dimension()
    )


def dq_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag vendors and services whose latest trip is more than one publishing cycle old."""
    return monitors.check_freshness(
        open_star_schema(spark, data_dir, as_of).trips(), as_of
    )


def dq_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag days with unusually low or high trip counts relative to the preceding four weeks."""
    return monitors.detect_volume_anomalies(
        open_star_schema(spark, data_dir, as_of).trips()
    )


def _run_fact_tests(
    warehouse: Folder, data_dir: str, service: Service, as_of: datetime
) -> DataFrame:
    fact = stored_fact(warehouse, data_dir, service, as_of).read()
    return suites.run_fact_tests(
        fact, service, read_input(warehouse.spark, data_dir, "zone_lookup"), as_of
    )


def _run_raw_check(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Service], DataFrame]
) -> DataFrame:
    """Run `check` on each service's raw table and union the results, with `service` as the first column."""
    return union_all(
        check(raw, service).selectExpr(f"'{service.name}' AS service", "*")
        for service, raw in read_raw_tables(spark, data_dir).items()
    )
