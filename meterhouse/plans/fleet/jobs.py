"""Fleet planning jobs. `data_dir` is a built warehouse or a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans.fleet.network import fastest_paths, steady_state
from meterhouse.plans.fleet.rebalancing import build_rebalancing_plan
from meterhouse.plans.warehouse.star import open_star_schema
from meterhouse.settings import AS_OF


def route_fastest_paths(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the fastest direct or multi-hop path between each pair of zones, using observed trip durations."""
    return fastest_paths(open_star_schema(spark, data_dir, as_of).trips())


def fleet_steady_state(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each fleet's steady-state distribution under passenger trips with its pickup distribution."""
    return steady_state(open_star_schema(spark, data_dir, as_of).trips())


def fleet_rebalancing_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Plan hourly minimum-cost moves of empty taxis from surplus zones to deficit zones."""
    star = open_star_schema(spark, data_dir, as_of)
    return build_rebalancing_plan(star.trips(), star.zones())
