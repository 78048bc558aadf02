"""Travel times and steady-state fleet distribution on the zone-to-zone trip network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.graph import stationary_distribution, shortest_paths
from meterhouse.operators.lineage import checkpoint
from meterhouse.plans.warehouse.cleansing import TRIP_SECONDS


def median_leg_times(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the lower median duration in `seconds` for each pair of distinct zones with at least `min_trips` trips.

    Trips are pre-aggregated by duration in whole seconds. No trip exceeds eight hours, so even the busiest
    route's window partition has fewer than 30,000 rows.
    """
    durations = trips.filter("pulocationid != dolocationid").selectExpr(
        "pulocationid AS from_zone",
        "dolocationid AS to_zone",
        f"{TRIP_SECONDS} AS seconds",
    )
    leg_window = Window.partitionBy("from_zone", "to_zone")
    trip_counts = {
        "so_far": F.sum("count").over(leg_window.orderBy("seconds")),
        "trips": F.sum("count").over(leg_window),
    }
    ranked = (
        durations.groupBy("from_zone", "to_zone", "seconds")
        .count()
        .withColumns(trip_counts)
    )
    upper_half = ranked.filter(f"trips >= {min_trips} AND so_far * 2 >= trips")
    return upper_half.groupBy("from_zone", "to_zone").agg(
        F.min("seconds").alias("seconds")
    )


def fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the fastest path over observed legs for each zone pair, with the direct leg's duration if one exists."""
    legs = checkpoint(median_leg_times(trips, min_trips))
    paths = shortest_paths(legs.toDF("src", "dst", "cost")).toDF(
        "from_zone", "to_zone", "best_seconds", "legs"
    )
    return paths.join(
        legs.withColumnRenamed("seconds", "direct_seconds"),
        ["from_zone", "to_zone"],
        "left",
    )


def steady_state(trips: DataFrame, damping_factor: float = 0.85) -> DataFrame:
    """Return each zone's pickup share and steady-state fleet share, per service.

    With probability `damping_factor`, a taxi takes a trip starting in its current zone. Otherwise it jumps to
    a zone drawn from the service's overall pickup distribution.
    """
    edges = trips.selectExpr(
        "service", "pulocationid AS src", "dolocationid AS dst", "1 AS weight"
    )
    shares = stationary_distribution(edges, "service", damping_factor)
    return shares.toDF("service", "location_id", "pickup_share", "fleet_share")
