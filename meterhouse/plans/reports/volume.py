"""Executive overview reports: KPIs and trip volume over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import iso_weekday
from meterhouse.functions.numbers import lag_calendar_months, share_of_group_total
from meterhouse.operators.frames import fill_missing_days, literal_table
from meterhouse.operators.intervals import daily_peak_overlap
from meterhouse.plans.reports.measures import (
    PICKUP_HOUR,
    PICKUP_YEAR,
    measures,
    summarise,
)


def kpis(trips: DataFrame) -> DataFrame:
    """Return KPIs per service, plus a grand total row with service 'all'."""
    agg_exprs = measures(
        "trips",
        "revenue",
        "passengers",
        "avg_fare",
        "avg_tip",
        "avg_miles",
        "avg_minutes",
        "avg_mph",
    )
    totals = trips.rollup("service").agg(*agg_exprs).fillna({"service": "all"})
    # A rollup on empty input produces no grand total row, so make sure one exists.
    grand_total_key = literal_table(
        trips.sparkSession, [("all",)], {"service": "string"}
    )
    return totals.join(grand_total_key, "service", "full").fillna({"trips": 0})


def daily_volume(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily trips and revenue per service, with a trailing 7-day average of trips."""
    daily = fill_missing_days(
        summarise(trips, ["service", "dateid"], "trips", "revenue"),
        ["service"],
        "dateid",
    )
    trailing_7d_window = (
        Window.partitionBy("service").orderBy("dateid").rowsBetween(-6, 0)
    )
    return daily.withColumn("avg_trips_7d", F.avg("trips").over(trailing_7d_window))


def monthly_year_over_year(trips: DataFrame) -> DataFrame:
    """Return monthly trips and revenue with year-over-year changes."""
    monthly = summarise(trips, ["service", "pickup_month"], "trips", "revenue")
    prior = {
        f"prior_{name}": lag_calendar_months(name, 12, "pickup_month", "service")
        for name in ("trips", "revenue")
    }
    return monthly.withColumns(prior).selectExpr(
        "*",
        "trips - prior_trips AS trips_delta",
        "trips / prior_trips - 1 AS trips_growth",
        "try_divide(revenue, prior_revenue) - 1 AS revenue_growth",
    )


def seasonality(trips: DataFrame) -> DataFrame:
    """Return trips per day by month of the year, indexed to the service's average over all months with trips."""
    monthly = summarise(trips, ["service", "pickup_month"], "trips")
    totals = summarise(
        monthly,
        ["service", "month(pickup_month) AS month_of_year"],
        years="count(*)",
        trips="sum(trips)",
        days="sum(day(last_day(pickup_month)))",
    )
    season_index = share_of_group_total("trips", "service") / share_of_group_total(
        "days", "service"
    )
    return totals.withColumns(
        {"trips_per_day": F.expr("trips / days"), "season_index": season_index}
    ).drop("days")


def peak_hours(trips: DataFrame) -> DataFrame:
    """Aggregate demand by weekday and hour, and flag each weekday's peak, breaking ties by earliest hour."""
    hourly = summarise(
        trips,
        ["service", f"{iso_weekday('dateid')} AS weekday", PICKUP_HOUR],
        "trips",
        "revenue",
    )
    rank_window = Window.partitionBy("service", "weekday").orderBy(
        F.desc("trips"), "pickup_hour"
    )
    return hourly.withColumns(
        {
            "trip_share": share_of_group_total("trips", "service"),
            "is_peak": F.row_number().over(rank_window) == 1,
        }
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return peak concurrent trips per day and the time each peak was first reached."""
    peaks = daily_peak_overlap(
        trips, ["service"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed({"day": "service_date", "peak": "peak_trips"})


def service_comparison(trips: DataFrame) -> DataFrame:
    """Compare yellow, street-hail green and dispatched green taxis by year."""
    avg_cols = ("avg_fare", "avg_miles", "avg_minutes")
    revenue_exprs = {
        "revenue_per_hour": "sum(total_amount) / sum(trip_hours)",
        "revenue_per_mile": "try_divide(sum(total_amount), sum(trip_distance))",
    }
    segments = summarise(
        trips,
        ["service", "trip_type_id", PICKUP_YEAR],
        "trips",
        *avg_cols,
        **revenue_exprs,
    )
    market_share = share_of_group_total("trips", "pickup_year").alias("market_share")
    return segments.select(
        "service",
        "trip_type_id",
        "pickup_year",
        "trips",
        market_share,
        *avg_cols,
        *revenue_exprs,
    )
