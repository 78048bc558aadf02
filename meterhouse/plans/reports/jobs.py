"""Report jobs. `data_dir` is either a built warehouse with fact tables or a directory of raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans.reports import (
    behaviour,
    compliance,
    market,
    profitability,
    revenue,
    routes,
    volume,
    zones,
)
from meterhouse.plans.reports.policy import FEE_START, fee_impact
from meterhouse.plans.reports.profitability import CostModel
from meterhouse.plans.warehouse.star import open_star_schema
from meterhouse.services import GREEN, YELLOW
from meterhouse.settings import AS_OF
from meterhouse.sources.folders import resolve_output_folder
from meterhouse.sources.inputs import read_input, read_optional_input
from meterhouse.sources.table import store


def report_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return trip count, revenue and average fare, tip, trip length and speed, per service and overall."""
    return volume.kpis(open_star_schema(spark, data_dir, as_of).trips())


def report_daily_volume(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return gap-filled daily trips and revenue per service, with a 7-day moving average of trips."""
    return volume.daily_volume(open_star_schema(spark, data_dir, as_of).trips())


def report_monthly_yoy(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return monthly trips and revenue with year-over-year changes."""
    return volume.monthly_year_over_year(
        open_star_schema(spark, data_dir, as_of).trips()
    )


def report_seasonality(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the seasonal index of trip volume per service and month of the year."""
    return volume.seasonality(open_star_schema(spark, data_dir, as_of).trips())


def report_peak_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate demand by weekday and hour, and flag each weekday's peak hour."""
    return volume.peak_hours(open_star_schema(spark, data_dir, as_of).trips())


def report_trips_in_progress(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return peak concurrent trips per day, a lower bound on the fleet size needed that day."""
    return volume.trips_in_progress(open_star_schema(spark, data_dir, as_of).trips())


def report_service_compare(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare yearly volume, trip length and revenue for yellow, street-hail green and dispatched green taxis."""
    return volume.service_comparison(open_star_schema(spark, data_dir, as_of).trips())


def report_fare_components(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down monthly revenue into fares, tips, tolls, taxes and surcharges."""
    return revenue.fare_components(open_star_schema(spark, data_dir, as_of).trips())


def report_fare_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a histogram of base fares in five-dollar bins."""
    return revenue.fare_histogram(open_star_schema(spark, data_dir, as_of).trips())


def report_congestion_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the monthly total and share of trips charged for each of the two congestion charges."""
    return revenue.congestion_trend(open_star_schema(spark, data_dir, as_of).trips())


def report_congestion_fee_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    start: date = FEE_START,
    weeks: int = 8,
) -> DataFrame:
    """Estimate the congestion fee's effect on trips, speed and prices in the centre versus the rest of the city."""
    star = open_star_schema(spark, data_dir, as_of)
    return fee_impact(star.trips(), star.zones(), start, weeks)


def report_tip_patterns(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate tips on card payments by pickup area and hour."""
    star = open_star_schema(spark, data_dir, as_of)
    return revenue.tip_patterns(star.trips(), star.zones())


def report_payment_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each payment method's monthly share of trips and revenue."""
    return revenue.payment_mix(open_star_schema(spark, data_dir, as_of).trips())


def report_vendor_share(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each vendor's monthly share of trips and revenue, and its store-and-forward trip count."""
    return revenue.vendor_share(open_star_schema(spark, data_dir, as_of).trips())


def report_rate_code_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each rate code's monthly share of trips and revenue, and its fare per mile and per minute."""
    return revenue.rate_code_mix(open_star_schema(spark, data_dir, as_of).trips())


def report_vendor_payment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cross-tabulate trips by vendor and payment method."""
    return revenue.vendor_by_payment(open_star_schema(spark, data_dir, as_of).trips())


def report_fare_by_distance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the trip distance distribution, with the fare and fare per mile at each distance."""
    return behaviour.fare_by_distance(open_star_schema(spark, data_dir, as_of).trips())


def report_distance_fare_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a linear regression of fare on distance per service and year."""
    return behaviour.distance_fare_trend(
        open_star_schema(spark, data_dir, as_of).trips()
    )


def report_passengers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate trip volume, distance and spending by passenger count."""
    return behaviour.passenger_patterns(
        open_star_schema(spark, data_dir, as_of).trips()
    )


def report_efficiency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return exact percentiles of speed, duration and fare per mile by hour of day."""
    return behaviour.efficiency_by_hour(
        open_star_schema(spark, data_dir, as_of).trips()
    )


def report_top_zones(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank each service's top ten pickup zones and dropoff zones by trip count."""
    star = open_star_schema(spark, data_dir, as_of)
    return zones.top_zones(star.trips(), star.zones())


def report_zone_concentration(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure the concentration of trips and revenue across pickup zones, per service and year."""
    return zones.zone_concentration(open_star_schema(spark, data_dir, as_of).trips())


def report_top_tolls(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the top ten pickup zones by total tolls."""
    star = open_star_schema(spark, data_dir, as_of)
    return zones.top_tolls(star.trips(), star.zones())


def report_borough_flows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return trips and revenue between boroughs, with coordinates for a flow map."""
    star = open_star_schema(spark, data_dir, as_of)
    return zones.borough_flows(
        star.trips(), star.zone_boroughs(), star.borough_dimension()
    )


def report_airport_service(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate yellow taxi trips to and from each airport by hour."""
    star = open_star_schema(spark, data_dir, as_of)
    return zones.airport_service(star.trips([YELLOW]), star.zones())


def report_zone_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each zone's pickup counts and longest gap in days without a pickup, to identify underserved zones."""
    star = open_star_schema(spark, data_dir, as_of)
    return zones.zone_coverage(star.trips(), star.zones())


def report_zone_imbalance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return net arrivals by zone and hour, to identify taxi surpluses and shortages."""
    return zones.zone_imbalance(open_star_schema(spark, data_dir, as_of).trips())


def report_top_routes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the top ten routes by trip count per service and month."""
    star = open_star_schema(spark, data_dir, as_of)
    return routes.top_routes(star.trips(), star.zones())


def report_route_rush_delay(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each route's slowdown during weekday rush hours."""
    return routes.rush_hour_delay(open_star_schema(spark, data_dir, as_of).trips())


def approx_route_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the median and 95th percentile of duration and fare per route."""
    return routes.route_percentiles(open_star_schema(spark, data_dir, as_of).trips())


def approx_route_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write monthly HyperLogLog sketches and use them to estimate distinct routes per month and trailing year."""
    sketches = routes.monthly_route_sketches(
        open_star_schema(spark, data_dir, as_of).trips()
    )
    return routes.route_coverage(
        store(
            sketches, resolve_output_folder(spark, out_dir) / "monthly_route_sketches"
        )
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the (route, hour) combinations that meet a minimum share of all trips."""
    return routes.frequent_routes(open_star_schema(spark, data_dir, as_of).trips())


def report_green_compliance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count green taxi pickups in the area reserved for yellow taxis, by month and vendor."""
    star = open_star_schema(spark, data_dir, as_of)
    return compliance.green_pickup_violations(star.trips([GREEN]), star.zones())


def report_fare_compliance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count yellow taxi trips whose surcharges differ from the documented amounts, by month and vendor."""
    star = open_star_schema(spark, data_dir, as_of)
    return compliance.surcharge_errors(star.trips([YELLOW]), star.zones())


def report_zone_profitability(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    cost_per_mile: float = CostModel.per_mile,
    cost_per_hour: float = CostModel.per_hour,
    card_fee_rate: float = CostModel.card_fee_rate,
) -> DataFrame:
    """Compare costs and profit for yellow and green taxis, per pickup zone and per trip.

    Rates come from the optional `operating_costs` table in `data_dir`. Missing rates default to the arguments.
    """
    star = open_star_schema(spark, data_dir, as_of)
    default_rates = CostModel(cost_per_mile, cost_per_hour, card_fee_rate)
    costs = read_optional_input(spark, data_dir, "operating_costs")
    return profitability.zone_profitability(
        star.trips(), star.zones(), costs, default_rates
    )


def report_for_hire_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxi share of all pickups, including for-hire, per zone and year. Reads landed records."""
    return market.taxi_share(read_input(spark, data_dir, "landed_records"))
