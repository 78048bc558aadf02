"""Impact of the central business district (CBD) congestion fee on demand, speed and prices."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.plans.reports.measures import ROUTE, summarise
from meterhouse.plans.warehouse.places import CENTRAL_AREA, with_zone

# The first day on which the fee could be charged.
FEE_START = date(2025, 1, 1)

# Use 52 weeks instead of a calendar year so that weekdays align across both periods.
_YEAR = timedelta(weeks=52)

_TOTALS = {
    "trips": "count(*)",
    "miles": "sum(trip_distance)",
    "hours": "sum(trip_hours)",
    "paid": "sum(total_amount)",
}


def fee_impact(
    trips: DataFrame, zones: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Compare the `weeks` weeks from `start` with the same period a year earlier, per service and area.

    Trips that start or end in the centre are the treatment group, and trips `elsewhere` are the control group.
    The `*_change` columns hold the relative change between periods. The `*_effect` columns hold the
    difference-in-differences estimate: the centre's change minus the control group's change.
    """
    duration = timedelta(weeks=weeks)
    if not timedelta(0) < duration <= _YEAR:
        raise ValueError(
            f"A period of {weeks} weeks can't be compared with the year before."
        )
    day = F.col("dateid")
    is_before, is_after = (
        (day >= first_day) & (day < first_day + duration)
        for first_day in (start - _YEAR, start)
    )
    period_trips = trips.filter(is_before | is_after).withColumn("is_after", is_after)
    routes = summarise(period_trips, ["service", *ROUTE, "is_after"], **_TOTALS)
    routes = with_zone(routes, "pulocationid", zones, pickup_area="service_zone")
    routes = with_zone(routes, "dolocationid", zones, dropoff_area="service_zone")

    agg_exprs = {}
    for period, filter_clause in (
        ("before", "FILTER (WHERE NOT is_after)"),
        ("after", "FILTER (WHERE is_after)"),
    ):
        agg_exprs[f"trips_{period}"] = f"coalesce(sum(trips) {filter_clause}, 0)"
        agg_exprs[f"mph_{period}"] = (
            f"sum(miles) {filter_clause} / sum(hours) {filter_clause}"
        )
        agg_exprs[f"price_{period}"] = (
            f"sum(paid) {filter_clause} / sum(trips) {filter_clause}"
        )
    area_expr = f"IF('{CENTRAL_AREA}' IN (pickup_area, dropoff_area), 'centre', 'elsewhere') AS area"
    area_stats = summarise(routes, ["service", area_expr], **agg_exprs)

    changes = {
        name: F.try_divide(f"{name}_after", f"{name}_before") - 1
        for name in ("trips", "mph", "price")
    }
    in_centre = F.col("area") == "centre"
    service_window = Window.partitionBy("service")
    effects = {
        f"{name}_effect": F.when(
            in_centre, change - F.max(F.when(~in_centre, change)).over(service_window)
        )
        for name, change in changes.items()
    }
    return area_stats.withColumns(
        {f"{name}_change": change for name, change in changes.items()} | effects
    )
