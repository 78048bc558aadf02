"""Shared measure definitions that keep names such as `revenue` consistent across reports.

Every report aggregates trips first, so partial aggregation reduces the data before the shuffle regardless of skew.
Shares, ranks and most joins then run on the small aggregated result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = {
    "trips": "count(*)",
    "revenue": "sum(total_amount)",
    "passengers": "sum(passenger_count)",
    "avg_fare": "avg(fare_amount)",
    "avg_tip": "avg(tip_amount)",
    "avg_miles": "avg(trip_distance)",
    "avg_minutes": "avg(trip_minutes)",
    "avg_mph": "avg(mph)",
    "avg_fare_per_mile": "avg(fare_per_mile)",
}

PICKUP_HOUR = "hour(pickup_datetime) AS pickup_hour"
PICKUP_YEAR = "year(dateid) AS pickup_year"
ROUTE = ("pulocationid", "dolocationid")


def measures(*measure_names: str, **custom_measures: str) -> list:
    """Build aggregate columns for the named `MEASURES`, followed by custom measures given as SQL expressions."""
    definitions = {
        **{name: MEASURES[name] for name in measure_names},
        **custom_measures,
    }
    return [
        F.expr(f"{definition} AS {name}") for name, definition in definitions.items()
    ]


def summarise(
    rows: DataFrame, by: Sequence[str], /, *measure_names: str, **custom_measures: str
) -> DataFrame:
    """Group rows by SQL expressions and compute `measures` for each group."""
    return rows.groupBy(*map(F.expr, by)).agg(
        *measures(*measure_names, **custom_measures)
    )
