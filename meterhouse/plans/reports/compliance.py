"""Compliance reports on pickup zone restrictions and surcharges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import is_overnight, in_rush_hour
from meterhouse.plans.reports.measures import summarise
from meterhouse.plans.warehouse.codes import STREET_HAIL
from meterhouse.plans.warehouse.places import AIRPORT_AREA, CENTRAL_AREA, with_zone

# The documented surcharges, in dollars.
NIGHT_EXTRA = 0.50
RUSH_HOUR_EXTRA = 1.00
MTA_TAX = 0.50
IMPROVEMENT_SURCHARGE = 0.30
AIRPORT_FEE = 1.25
CONGESTION_SURCHARGE = 2.50

CHARGE_TOLERANCE = 0.005


def green_pickup_violations(green_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count green taxi pickups in the central area, which is reserved for yellow taxis, by month and vendor."""
    is_central_pickup = f"pickup_area = '{CENTRAL_AREA}'"
    return summarise(
        with_zone(green_trips, "pulocationid", zones, pickup_area="service_zone"),
        ["pickup_month", "vendorid"],
        "trips",
        violations=f"count_if({is_central_pickup})",
        street_hail_violations=f"count_if({is_central_pickup} AND trip_type_id = {STREET_HAIL})",
        unknown_zone="count_if(pickup_area IS NULL)",
        violation_share=f"count_if({is_central_pickup}) / count(*)",
    )


def surcharge_errors(yellow_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count undercharged and overcharged trips by month, vendor and surcharge."""
    trips = with_zone(yellow_trips, "pulocationid", zones, pickup_area="service_zone")
    trips = with_zone(trips, "dolocationid", zones, dropoff_area="service_zone")
    is_night = F.expr(is_overnight("pickup_datetime"))
    is_rush_hour = F.expr(in_rush_hour("pickup_datetime"))
    has_central_endpoint = F.expr(f"'{CENTRAL_AREA}' IN (pickup_area, dropoff_area)")
    expected_charges = {
        "extra": F.when(is_night, NIGHT_EXTRA)
        .when(is_rush_hour, RUSH_HOUR_EXTRA)
        .otherwise(0.0),
        "mta_tax": F.lit(MTA_TAX),
        "improvement_surcharge": F.lit(IMPROVEMENT_SURCHARGE),
        "airport_fee": F.when(
            F.col("pickup_area") == AIRPORT_AREA, AIRPORT_FEE
        ).otherwise(0.0),
        # Trips that start and end outside the central area may still have crossed it, so they aren't checked.
        "congestion_surcharge": F.when(has_central_endpoint, CONGESTION_SURCHARGE),
    }
    charge_diffs = trips.withColumns(
        {
            charge: F.coalesce(charge, F.lit(0.0)) - amount
            for charge, amount in expected_charges.items()
        }
    )
    counts_sql = ", ".join(
        f"""struct('{charge}' AS charge, count({charge}) AS checked,
                   count_if({charge} < -{CHARGE_TOLERANCE}) AS undercharged,
                   count_if({charge} > {CHARGE_TOLERANCE}) AS overcharged)"""
        for charge in expected_charges
    )
    monthly_counts = summarise(
        charge_diffs, ["pickup_month", "vendorid"], tallies=f"array({counts_sql})"
    )
    return monthly_counts.selectExpr(
        "pickup_month", "vendorid", "inline(tallies)"
    ).filter("checked > 0")
