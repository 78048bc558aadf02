"""Route reports. A route is an ordered (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import in_rush_hour
from meterhouse.operators.frames import top_n_per_group
from meterhouse.operators.lineage import checkpoint_and_measure
from meterhouse.plans.reports.measures import PICKUP_HOUR, ROUTE, summarise
from meterhouse.plans.warehouse.places import with_zone

_MONTH = ("service", "pickup_month")

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500

# HyperLogLog sketches with 2**14 registers take about 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def top_routes(trips: DataFrame, zones: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top routes by trip count per service and month."""
    measure_names = ("trips", "avg_fare", "avg_minutes")
    routes = summarise(trips, [*_MONTH, *ROUTE], *measure_names)
    ranked = top_n_per_group(
        routes, _MONTH, [F.desc("trips"), *ROUTE], limit, "route_rank"
    )
    ranked = with_zone(ranked, "pulocationid", zones, pickup_zone="zone_name")
    ranked = with_zone(ranked, "dolocationid", zones, dropoff_zone="zone_name")
    return ranked.select(
        *_MONTH, "route_rank", *ROUTE, "pickup_zone", "dropoff_zone", *measure_names
    )


def rush_hour_delay(trips: DataFrame) -> DataFrame:
    """Compare each route's rush-hour and off-peak speed, computed as total miles divided by total hours."""
    filters = {"rush": "FILTER (WHERE is_rush)", "other": "FILTER (WHERE NOT is_rush)"}
    speeds = summarise(
        trips.filter("trip_distance > 0").withColumn(
            "is_rush", F.expr(in_rush_hour("pickup_datetime"))
        ),
        ROUTE,
        **{f"{name}_trips": f"count(*) {clause}" for name, clause in filters.items()},
        **{
            f"{name}_mph": f"sum(trip_distance) {clause} / sum(trip_hours) {clause}"
            for name, clause in filters.items()
        },
    )
    return speeds.withColumn("slowdown", F.expr("other_mph / rush_mph"))


def route_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate p50 and p95 duration and fare per route using bounded-memory quantile sketches."""
    percentile_exprs = {
        f"{name}_{label}": f"percentile_approx({column}, array(0.5, 0.95), {_PERCENTILE_ACCURACY})[{index}]"
        for name, column in (("minutes", "trip_minutes"), ("fare", "fare_amount"))
        for index, label in enumerate(("p50", "p95"))
    }
    return summarise(trips, ROUTE, "trips", **percentile_exprs)


def monthly_route_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a mergeable HyperLogLog sketch of distinct routes per service and month."""
    return summarise(
        trips,
        _MONTH,
        "trips",
        sketch=f"hll_sketch_agg(xxhash64({', '.join(ROUTE)}), {_SKETCH_BITS})",
    )


def route_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per month and over the trailing 12 months, using only the monthly sketches."""
    month_window = Window.partitionBy("service").orderBy(
        F.expr("year(pickup_month) * 12 + month(pickup_month)")
    )
    trailing_12m_sketch = F.hll_union_agg("sketch").over(
        month_window.rangeBetween(-11, 0)
    )
    return sketches.select(
        *_MONTH,
        "trips",
        F.hll_sketch_estimate("sketch").alias("routes"),
        F.hll_sketch_estimate(trailing_12m_sketch).alias("routes_12m"),
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return the (route, hour) combinations that account for at least `min_share` of all trips.

    Key cardinality is bounded regardless of trip volume, so exact counts cost no more than a sketch would.
    `est_trips` is therefore exact.
    """
    counts = summarise(trips, [*ROUTE, PICKUP_HOUR], est_trips="count(*)")
    counts, total = checkpoint_and_measure(
        counts, F.expr("coalesce(sum(est_trips), 0)")
    )
    return counts.filter(F.col("est_trips") >= min_share * total).withColumn(
        "total_trips", F.lit(total).cast("bigint")
    )
