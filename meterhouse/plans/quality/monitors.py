"""Freshness and volume anomaly checks for the source feeds."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.operators.frames import fill_missing_days

# Files are published monthly, so a feed is only stale once its lag exceeds the longest month.
MAX_LAG = timedelta(days=31)


def check_freshness(
    trips: DataFrame, as_of: datetime, max_lag: timedelta = MAX_LAG
) -> DataFrame:
    """Return the lag since each vendor's latest pickup, with vendor-level and service-level staleness flags."""
    latest_pickups = trips.groupBy("service", "vendorid").agg(
        F.max("pickup_datetime").alias("last_pickup")
    )
    lag_seconds = F.expr(
        f"CAST(CAST({timestamp_ntz_literal(as_of)} - last_pickup AS decimal(19,6)) AS double)"
    )
    return (
        latest_pickups.withColumn("lag_hours", lag_seconds / 3600)
        .withColumn("stale", lag_seconds > max_lag.total_seconds())
        .withColumn(
            "service_stale", F.bool_and("stale").over(Window.partitionBy("service"))
        )
    )


def detect_volume_anomalies(
    trips: DataFrame, window_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Compare each day's trip count with the mean and standard deviation of the preceding `window_days` days.

    Both sides of the comparison are squared and scaled to integers, so rounding errors cannot flag a count
    that is exactly on the threshold.
    """
    daily_counts = trips.groupBy("service", "dateid").agg(F.count("*").alias("trips"))
    series = fill_missing_days(daily_counts, ["service"], "dateid")
    trailing_window = (
        Window.partitionBy("service").orderBy("dateid").rowsBetween(-window_days, -1)
    )
    trip_count = F.col("trips").cast("decimal(15,0)")
    agg_exprs = {
        "seen": F.count("*"),
        "total": F.sum(trip_count),
        "squares": F.sum(trip_count * trip_count),
    }
    rolling_stats = series.withColumns(
        {name: expr.over(trailing_window) for name, expr in agg_exprs.items()}
    ).filter(f"seen = {window_days}")

    scaled_diff = trip_count * window_days - F.col("total")
    scaled_variance = F.col("squares") * window_days - F.col("total") * F.col("total")
    status = (
        F.when(scaled_diff * scaled_diff <= scaled_variance * z_threshold**2, "normal")
        .when(scaled_diff < 0, "low")
        .otherwise("high")
    )
    return rolling_stats.select(
        "service",
        "dateid",
        "trips",
        (F.col("total").cast("double") / window_days).alias("mean_trips"),
        (F.sqrt(scaled_variance) / window_days).alias("sd_trips"),
        status.alias("status"),
    )
