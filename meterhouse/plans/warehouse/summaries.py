"""Pre-aggregated summary tables that let dashboards avoid scanning the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.functions.numbers import sum_or_zero
from meterhouse.operators.merge import upsert
from meterhouse.plans.warehouse.places import with_zone
from meterhouse.sources.folders import Folder
from meterhouse.sources.table import Table

_DASHBOARD_SUMS = {
    "passengers": "passenger_count",
    "revenue": "total_amount",
    "fares": "fare_amount",
    "tips": "tip_amount",
    "miles": "trip_distance",
    "minutes": "trip_minutes",
}


def compute_dashboard_totals(trips: DataFrame, zone_boroughs: DataFrame) -> DataFrame:
    """Roll up trips by service, month and pickup borough, giving four levels including the grand total.

    Trips are pre-aggregated by zone and month to reduce the input to the join, rollup and distinct count.
    """
    rollup_columns = ("service", "pickup_month", "borough_id")
    zone_totals = trips.groupBy("service", "pickup_month", "pulocationid").agg(
        F.count("*").alias("trips"),
        *[sum_or_zero(column).alias(name) for name, column in _DASHBOARD_SUMS.items()],
    )
    totals = (
        with_zone(zone_totals, "pulocationid", zone_boroughs, borough_id="borough_id")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
            *[F.sum(name).alias(name) for name in ("trips", *_DASHBOARD_SUMS)],
            F.count_distinct("pulocationid").alias("pickup_zones"),
        )
    )
    return totals.select(
        "depth", *rollup_columns, "trips", *_DASHBOARD_SUMS, "pickup_zones"
    )


def get_daily_zone_table(warehouse: Folder, name: str) -> Table:
    """Return the summary table keyed by pickup date and zone. It is small enough to partition by year."""
    schema_ddl = "dateid date, pulocationid bigint, trips bigint, revenue double, tolls double, pickup_year int"
    return Table(
        warehouse / name,
        StructType.fromDDL(schema_ddl),
        "pickup_year",
        sort_by=("dateid", "pulocationid"),
    )


def compute_daily_zone_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and tolls by pickup date and zone."""
    totals = fact_df.groupBy("dateid", "pulocationid").agg(
        F.count("*").alias("trips"),
        sum_or_zero("total_amount").cast("double").alias("revenue"),
        sum_or_zero("tolls_amount").cast("double").alias("tolls"),
    )
    return totals.withColumn("pickup_year", F.year("dateid"))


def refresh_daily_zone_totals(summary: Table, fact: Table, batch: DataFrame) -> None:
    """Refresh the summary for the dates in a batch that has already been merged into the fact table.

    The affected dates are recomputed rather than adjusted by deltas, so the refresh is idempotent.
    """
    affected_dates = batch.agg(F.collect_set("dateid")).first()[0]
    trips = fact.read({day.replace(day=1) for day in affected_dates}).filter(
        F.col("dateid").isin(affected_dates)
    )
    upsert(summary, compute_daily_zone_totals(trips), ["dateid", "pulocationid"])
