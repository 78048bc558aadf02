"""Trip cleansing: data quality rules, defaults, rounding and derived measures.

Rules run in two stages. Record rules check the raw values. Measure rules check the values after
defaults and rounding, so a green trip of -0.004 miles fails while one of 100.004 miles passes.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import seconds_between, timestamp_ntz_literal
from meterhouse.functions.numbers import round_half_up
from meterhouse.operators.frames import (
    union_all,
    filter_without_pushdown,
    with_expressions,
)
from meterhouse.services import Service, get_charge_columns

# Raw or staged records for one or more services, cleansed together in a single query plan.
RecordsByService = Mapping[Service, DataFrame]

# Validation thresholds for a plausible trip. Ranges are inclusive.
HISTORY_START = datetime(2021, 1, 1)
PASSENGER_RANGE = (1, 8)
MAX_MILES = 100
DURATION_MINUTES_RANGE = (1, 480)
MPH_RANGE = (1, 80)
FARE_PER_MILE_RANGE = (0.5, 20)

TRIP_SECONDS = seconds_between("pickup_datetime", "dropoff_datetime")

# Speed is null for zero-distance trips.
DURATION_AND_SPEED = {
    "trip_minutes": f"{TRIP_SECONDS} / 60D",
    "trip_hours": f"{TRIP_SECONDS} / 3600D",
    "mph": f"IF(trip_distance > 0, try_divide(trip_distance, {TRIP_SECONDS} / 3600D), NULL)",
}

# The smallest absolute value that overflows decimal(10,2) after rounding.
_FIXED_POINT_LIMIT = 99_999_999.995


class QualityRule(NamedTuple):
    """A named SQL condition. A row passes only if it evaluates to true; null counts as a failure."""

    name: str
    condition: str


def build_record_rules(service: Service, as_of: datetime) -> list[QualityRule]:
    """Return the rules for raw values, in order. A rejected row is attributed to the first rule it fails."""
    as_of_literal = timestamp_ntz_literal(as_of)
    return [
        QualityRule(
            "times_present",
            "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL",
        ),
        QualityRule(
            "zones_present", "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
        ),
        QualityRule(
            "trip_type_present",
            "trip_type_id IS NOT NULL" if service.has_trip_type else "true",
        ),
        QualityRule(
            f"from_{HISTORY_START.year}",
            f"pickup_datetime >= {timestamp_ntz_literal(HISTORY_START)}",
        ),
        QualityRule(
            "non_negative",
            "trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0",
        ),
        QualityRule("passengers", _range_condition("passenger_count", PASSENGER_RANGE)),
        QualityRule("time_order", "pickup_datetime < dropoff_datetime"),
        QualityRule(
            "not_future",
            f"pickup_datetime < {as_of_literal} AND dropoff_datetime < {as_of_literal}",
        ),
    ]


def build_measure_rules(services: Iterable[Service]) -> list[QualityRule]:
    """Return the rules for rounded values and derived measures, in the order used to attribute failures."""
    charges_sum = " + ".join(
        f"coalesce({charge}, 0D)" for charge in get_charge_columns(services)
    )
    return [
        QualityRule("max_distance", f"fits_types AND trip_distance <= {MAX_MILES}"),
        QualityRule(
            "duration", _range_condition("trip_minutes", DURATION_MINUTES_RANGE)
        ),
        QualityRule("speed", f"({_range_condition('mph', MPH_RANGE)}) IS NOT FALSE"),
        QualityRule(
            "fare_per_mile",
            f"({_range_condition('fare_per_mile', FARE_PER_MILE_RANGE)}) IS NOT FALSE",
        ),
        QualityRule(
            "total_matches", f"abs(total_amount - ({charges_sum})) < tolerance"
        ),
    ]


def stage_raw(raw_df: DataFrame, service: Service) -> DataFrame:
    """Rename typed raw columns to the staging names shared by both services. No-op if already staged."""
    return raw_df.withColumnsRenamed(service.staged_names)


def filter_valid_trips(records: RecordsByService, as_of: datetime) -> DataFrame:
    """Return the records that pass all quality rules, with defaults, rounding, measures and a `service` column.

    All transformations are row-level, so this needs no shuffle and supports streaming. Extra columns are preserved.
    """
    enriched_df = union_all(
        _with_measures(
            stage_raw(df, service).filter(
                _combine_rules(build_record_rules(service, as_of))
            ),
            service,
        )
        for service, df in records.items()
    )
    return filter_without_pushdown(
        enriched_df, _combine_rules(build_measure_rules(records))
    ).drop("fits_types", "tolerance")


def flag_invalid_trips(records: RecordsByService, as_of: datetime) -> DataFrame:
    """Like `filter_valid_trips`, but keep every row and set `gate` to its first failed rule, or null if valid."""
    enriched_df = union_all(
        _with_measures(
            stage_raw(df, service).withColumn(
                "gate", _first_failed_rule(build_record_rules(service, as_of))
            ),
            service,
        )
        for service, df in records.items()
    )
    failed_rule = F.coalesce("gate", _first_failed_rule(build_measure_rules(records)))
    return enriched_df.withColumn("gate", failed_rule).drop("fits_types", "tolerance")


def _with_measures(staged_df: DataFrame, service: Service) -> DataFrame:
    measures = {
        **DURATION_AND_SPEED,
        "fare_per_mile": "try_divide(fare_amount, trip_distance)",
    }
    return with_expressions(
        _normalise(staged_df, service), {**measures, "service": repr(service.name)}
    )


def _normalise(staged_df: DataFrame, service: Service) -> DataFrame:
    """Apply rounding and defaults.

    Adds `fits_types` (whether the row fits the fact schema's types) and `tolerance` (the allowed error in its total).
    """
    exprs, type_checks = {"tolerance": "0.01D"}, ["true"]
    if service.fixed_point:
        decimal_columns = (*service.charges, "total_amount", "trip_distance")
        # Amounts rounded to cents are equal if they differ by less than half a cent.
        exprs |= {
            "tolerance": "0.005D",
            **{name: round_half_up(name, 2) for name in decimal_columns},
        }
        type_checks.append(
            f"greatest({', '.join(f'abs({name})' for name in decimal_columns)}) < {_FIXED_POINT_LIMIT}D"
        )
    if service.has_trip_type:
        exprs["trip_type_id"] = f"try_cast({round_half_up('trip_type_id')} AS int)"
        type_checks.append(f"{exprs['trip_type_id']} IS NOT NULL")
    exprs |= {
        name: f"coalesce({exprs.get(name, name)}, {default!r})"
        for name, default in service.defaults.items()
    }
    return with_expressions(
        staged_df, {**exprs, "fits_types": " AND ".join(type_checks)}
    )


def _range_condition(column: str, bounds: tuple[float, float]) -> str:
    return f"{column} >= {bounds[0]} AND {column} <= {bounds[1]}"


def _combine_rules(rules: list[QualityRule]) -> str:
    return " AND ".join(f"({rule.condition})" for rule in rules)


def _first_failed_rule(rules: list[QualityRule]) -> Column:
    branches = " ".join(
        f"WHEN ({rule.condition}) IS NOT TRUE THEN '{rule.name}'" for rule in rules
    )
    return F.expr(f"CASE {branches} END")
