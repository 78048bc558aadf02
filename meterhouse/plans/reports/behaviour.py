"""Reports on trip characteristics: distance, speed, fare per mile and passenger count."""

from pyspark.sql import DataFrame

from meterhouse.functions.numbers import share_of_group_total
from meterhouse.operators.lineage import stash
from meterhouse.operators.quantiles import exact_percentiles
from meterhouse.plans.reports.measures import PICKUP_HOUR, PICKUP_YEAR, summarise

EFFICIENCY_METRICS = ("mph", "trip_minutes", "fare_per_mile")


def fare_by_distance(trips: DataFrame) -> DataFrame:
    """Return the distance distribution in one-mile bins, with the average fare, duration and fare per mile."""
    averages = ("avg_fare", "avg_minutes", "avg_fare_per_mile")
    bins = summarise(
        trips,
        ["service", "CAST(floor(trip_distance) AS int) AS from_mile"],
        "trips",
        *averages,
    )
    return bins.select(
        "service",
        "from_mile",
        "trips",
        share_of_group_total("trips", "service").alias("trip_share"),
        *averages,
    )


def distance_fare_trend(trips: DataFrame) -> DataFrame:
    """Compute the least-squares regression of fare on distance, and their correlation, per service and year."""
    moments = summarise(
        trips.filter("trip_distance > 0"),
        ["service", PICKUP_YEAR],
        "trips",
        "avg_fare",
        "avg_miles",
        covariance="covar_pop(trip_distance, fare_amount)",
        miles_variance=_variance_or_null("trip_distance"),
        fare_variance=_variance_or_null("fare_amount"),
    )
    return moments.selectExpr(
        "service",
        "pickup_year",
        "trips",
        "try_divide(covariance, miles_variance) AS slope",
        "avg_fare - avg_miles * try_divide(covariance, miles_variance) AS intercept",
        "try_divide(covariance, sqrt(miles_variance * fare_variance)) AS correlation",
    )


def passenger_patterns(trips: DataFrame) -> DataFrame:
    """Aggregate trip volume, distance and spending by service and passenger count."""
    averages = ("avg_miles", "avg_fare", "avg_tip")
    custom_measures = {
        "revenue_per_passenger": "sum(total_amount) / sum(passenger_count)",
        "weekend_trips": "count_if(weekday(dateid) >= 5)",
    }
    passenger_stats = summarise(
        trips, ["service", "passenger_count"], "trips", *averages, **custom_measures
    )
    trip_share = share_of_group_total("trips", "service").alias("trip_share")
    return passenger_stats.select(
        "service", "passenger_count", "trips", trip_share, *averages, *custom_measures
    )


def efficiency_by_hour(trips: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of speed, duration and fare per mile by service and pickup hour."""
    trip_metrics = stash(trips.selectExpr("service", PICKUP_HOUR, *EFFICIENCY_METRICS))
    unpivoted = trip_metrics.unpivot(
        ["service", "pickup_hour"], list(EFFICIENCY_METRICS), "metric", "value"
    )
    stats = exact_percentiles(
        unpivoted,
        ["service", "pickup_hour", "metric"],
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )
    return stats.withColumnsRenamed({"size": "trips", "mean": "mean_value"})


def _variance_or_null(column: str) -> str:
    """Return a SQL expression for the population variance that is null when all values are equal.

    Floating-point error could otherwise give a constant column a tiny nonzero variance.
    """
    return f"IF(min({column}) < max({column}), var_pop({column}), NULL)"
