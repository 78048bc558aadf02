"""Operating costs and profit by pickup zone."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.plans.reports.measures import PICKUP_YEAR, summarise
from meterhouse.plans.warehouse.codes import CARD_PAYMENT
from meterhouse.plans.warehouse.places import with_zone

_RATES = ("cost_per_mile", "cost_per_hour", "card_fee_rate")


@dataclass(frozen=True)
class CostModel:
    """Default operating costs in dollars, used when no recorded rate applies to a service and year.

    Attributes:
        per_mile: Fuel, maintenance and wear.
        per_hour: Wages, lease and insurance per occupied hour.
        card_fee_rate: Processing fee as a fraction of each card payment.
    """

    per_mile: float = 0.60
    per_hour: float = 25.00
    card_fee_rate: float = 0.03


def zone_profitability(
    trips: DataFrame, zones: DataFrame, costs: DataFrame, default_rates: CostModel
) -> DataFrame:
    """Return revenue, itemised costs and profit per service and pickup zone, with per-trip and per-hour measures.

    `levies` are pass-through taxes and surcharges: the total amount minus fare, extra, tip and tolls.
    `edge_per_trip` is profit per trip minus that of the other service in the same zone, or null if the other
    service has no trips there.

    Each row in `costs` is effective from its `cost_year`. Each rate takes the latest non-null value as of the
    pickup year, with ties broken by highest `cost_id`. Service names in `costs` are trimmed and lowercased.
    """
    non_levy_sum = " + ".join(
        f"coalesce({name}, 0)"
        for name in ("fare_amount", "extra", "tip_amount", "tolls_amount")
    )
    yearly = summarise(
        trips,
        ["service", "pulocationid", PICKUP_YEAR],
        "trips",
        "revenue",
        hours="sum(trip_hours)",
        miles="sum(trip_distance)",
        levies=f"sum(total_amount - ({non_levy_sum}))",
        tolls="coalesce(sum(tolls_amount), 0)",
        by_card=f"sum(IF(payment_type_id = {CARD_PAYMENT}, total_amount, 0))",
    )
    cost_exprs = {
        "levies": "sum(levies)",
        "tolls": "sum(tolls)",
        "distance_cost": "sum(miles * cost_per_mile)",
        "time_cost": "sum(hours * cost_per_hour)",
        "card_fees": "sum(by_card * card_fee_rate)",
    }
    sum_exprs = {name: f"sum({name})" for name in ("trips", "revenue", "hours")}
    totals = summarise(
        _with_rates(yearly, costs, default_rates),
        ["service", "pulocationid"],
        **sum_exprs,
        **cost_exprs,
    )
    totals = totals.withColumn(
        "profit", F.expr(f"revenue - ({' + '.join(cost_exprs)})")
    )

    zone_window = Window.partitionBy("pulocationid")
    other_profit_per_trip = F.try_divide(
        *[F.sum(name).over(zone_window) - F.col(name) for name in ("profit", "trips")]
    )
    return with_zone(
        totals,
        "pulocationid",
        zones,
        zone_name="zone_name",
        service_zone="service_zone",
    ).select(
        "service",
        "pulocationid",
        "zone_name",
        "service_zone",
        "trips",
        "revenue",
        *cost_exprs,
        "profit",
        F.expr("(revenue - profit) / trips AS cost_per_trip"),
        F.expr("profit / trips AS profit_per_trip"),
        F.expr("profit / hours AS profit_per_hour"),
        F.expr("try_divide(profit, revenue) AS margin"),
        (F.expr("profit / trips") - other_profit_per_trip).alias("edge_per_trip"),
    )


def _with_rates(
    yearly: DataFrame, costs: DataFrame, default_rates: CostModel
) -> DataFrame:
    """Join the effective rates, falling back to defaults. Periods don't overlap, so each row matches at most one."""
    over_clause = "OVER (PARTITION BY lower(trim(service)) ORDER BY cost_year, cost_id)"
    rate_periods = costs.filter("cost_year IS NOT NULL").selectExpr(
        "lower(trim(service)) AS costed_service",
        "cost_year",
        f"lead(cost_year) {over_clause} AS next_year",
        *[f"last({rate}, true) {over_clause} AS {rate}" for rate in _RATES],
    )
    join_condition = "service = costed_service AND pickup_year >= cost_year AND (pickup_year < next_year) IS NOT FALSE"
    return yearly.join(rate_periods, F.expr(join_condition), "left").fillna(
        dict(zip(_RATES, astuple(default_rates)))
    )
