"""Cluster zones by their hourly pickup distribution."""

from pyspark.sql import DataFrame

from meterhouse.operators.clustering import cluster_means, refine_clusters
from meterhouse.operators.lineage import checkpoint
from meterhouse.plans.reports.measures import PICKUP_HOUR, summarise


def cluster_zones(trips: DataFrame) -> DataFrame:
    """Assign each pickup zone to one of four clusters, with its `trips`, `peak_hour` and `profile` of 24 hourly shares.

    Clusters are initialised from each zone's busiest six-hour period: night, morning, afternoon or evening.
    """
    hourly_counts = summarise(trips, ["pulocationid", PICKUP_HOUR], pickups="count(*)")
    by_hour = ", ".join(
        f"sum(IF(pickup_hour = {hour}, pickups, 0))" for hour in range(24)
    )
    by_period = ", ".join(
        f"sum(IF(pickup_hour DIV 6 = {period}, pickups, 0))" for period in range(4)
    )
    zone_counts = summarise(
        hourly_counts,
        ["pulocationid"],
        trips="sum(pickups)",
        by_hour=f"array({by_hour})",
        by_quarter=f"array({by_period})",
    )
    profiles = zone_counts.selectExpr(
        "pulocationid",
        "trips",
        "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
        "int(array_position(by_quarter, array_max(by_quarter)) - 1) AS cluster_id",
        "transform(by_hour, pickups -> pickups / trips) AS profile",
    )
    return refine_clusters(checkpoint(profiles), "profile", "cluster_id", k=4)


def compute_mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's mean share of pickups for each hour of the day."""
    return cluster_means(clustered, "profile", "cluster_id").toDF(
        "cluster_id", "pickup_hour", "pickup_share"
    )
