"""Revenue and payment reports: fares, surcharges, tips, payment methods and vendors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.numbers import lag_calendar_months, share_of_group_total
from meterhouse.plans.reports.measures import PICKUP_HOUR, summarise
from meterhouse.plans.warehouse.codes import (
    CARD_PAYMENT,
    PAYMENT_TYPES,
    RATE_CODES,
    VENDORS,
    CodeList,
)
from meterhouse.plans.warehouse.places import with_zone
from meterhouse.services import SERVICES, get_charge_columns

_MONTH = ("service", "pickup_month")

# Pivot column name for each payment type code.
_PAYMENT_COLUMNS = {
    0: "flex_fare",
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown_payment",
    6: "voided",
}


def fare_components(trips: DataFrame) -> DataFrame:
    """Break down monthly revenue into the charges that apply to each service."""
    charge_cols = get_charge_columns(SERVICES)
    monthly = summarise(
        trips,
        _MONTH,
        **{charge: f"coalesce(sum({charge}), 0)" for charge in charge_cols},
    )
    components = monthly.unpivot(list(_MONTH), charge_cols, "component", "amount")
    for service in SERVICES:
        components = components.filter(
            (F.col("service") != service.name)
            | F.col("component").isin(*service.charges)
        )
    return components.withColumn(
        "revenue_share", share_of_group_total("amount", *_MONTH)
    )


def fare_histogram(trips: DataFrame, bin_width: int = 5) -> DataFrame:
    """Return a histogram of base fares in bins of `bin_width` dollars."""
    bin_expr = (
        f"try_cast(fare_amount AS bigint) DIV {bin_width} * {bin_width} AS from_fare"
    )
    bins = summarise(trips, ["service", bin_expr], "trips")
    window = Window.partitionBy("service")
    # Fares that overflow bigint fall into a null bin, which sorts last.
    running_total = F.sum("trips").over(window.orderBy(F.asc_nulls_last("from_fare")))
    return bins.withColumns(
        {
            "trip_share": share_of_group_total("trips", "service"),
            "cumulative_share": running_total / F.sum("trips").over(window),
        }
    )


def congestion_trend(trips: DataFrame) -> DataFrame:
    """Return the monthly total and share of trips charged for the congestion surcharge and the CBD fee."""
    monthly = summarise(
        trips,
        _MONTH,
        "trips",
        surcharge_total="coalesce(sum(congestion_surcharge), 0)",
        cbd_total="coalesce(sum(cbd_congestion_fee), 0)",
        surcharge_share="count_if(congestion_surcharge > 0) / count(*)",
        cbd_share="count_if(cbd_congestion_fee > 0) / count(*)",
    )
    prior_month_total = lag_calendar_months(
        "surcharge_total", 1, "pickup_month", "service"
    )
    return monthly.withColumn(
        "surcharge_ratio", F.try_divide("surcharge_total", prior_month_total)
    )


def tip_patterns(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate tips by pickup area and hour. Includes card payments only, since cash tips aren't recorded."""
    zone_totals = summarise(
        trips.filter(f"payment_type_id = {CARD_PAYMENT} AND fare_amount > 0"),
        ["service", "pulocationid", PICKUP_HOUR],
        paid="count(*)",
        tipped="count_if(tip_amount > 0)",
        tips="coalesce(sum(tip_amount), 0)",
        fares="sum(fare_amount)",
    )
    return summarise(
        with_zone(zone_totals, "pulocationid", zones, service_zone="service_zone"),
        ["service", "service_zone", "pickup_hour"],
        trips="sum(paid)",
        tipped_trips="sum(tipped)",
        avg_tip="sum(tips) / sum(paid)",
        tip_rate="sum(tips) / sum(fares)",
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Return each payment method's monthly share of trips and revenue."""
    return _monthly_shares(trips, PAYMENT_TYPES)


def vendor_share(trips: DataFrame) -> DataFrame:
    """Return each vendor's monthly share of trips and revenue, and its store-and-forward trip count."""
    return _monthly_shares(
        trips, VENDORS, stored_trips="count_if(store_and_fwd_flag = 'Y')"
    )


def rate_code_mix(trips: DataFrame) -> DataFrame:
    """Return each rate code's monthly share of trips and revenue, and its fare per mile and per minute."""
    unit_fare_exprs = {
        "fare_per_mile": "sum(fare_amount) FILTER (WHERE trip_distance > 0) / nullif(sum(trip_distance), 0)",
        "fare_per_minute": "sum(fare_amount) / sum(trip_minutes)",
    }
    return _monthly_shares(trips, RATE_CODES, **unit_fare_exprs)


def vendor_by_payment(trips: DataFrame) -> DataFrame:
    """Pivot each vendor's trip counts by payment method, including columns for methods with no trips."""
    return summarise(
        trips,
        ["service", "vendorid"],
        **{
            name: f"count_if(payment_type_id = {code})"
            for code, name in _PAYMENT_COLUMNS.items()
        },
        other_payment=f"count_if(payment_type_id NOT IN {tuple(_PAYMENT_COLUMNS)})",
        trips="count(*)",
        avg_card_tip=f"avg(tip_amount) FILTER (WHERE payment_type_id = {CARD_PAYMENT})",
    )


def _monthly_shares(
    trips: DataFrame, codes: CodeList, **custom_measures: str
) -> DataFrame:
    return summarise(
        trips, [*_MONTH, codes.fact_column], "trips", "revenue", **custom_measures
    ).select(
        *_MONTH,
        codes.fact_column,
        codes.describe(),
        "trips",
        "revenue",
        share_of_group_total("trips", *_MONTH).alias("trip_share"),
        share_of_group_total("revenue", *_MONTH).alias("revenue_share"),
        *custom_measures,
    )
