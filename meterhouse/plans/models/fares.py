"""Estimate the metered tariff with linear regression to detect overcharged trips."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.lineage import stash
from meterhouse.operators.regression import fit_linear
from meterhouse.plans.warehouse.codes import STANDARD_RATE
from meterhouse.plans.warehouse.facts import TRIP_KEY

# A fare above this multiple of the expected fare is flagged as an overcharge.
OVERCHARGE_FACTOR = 1.5

_MIN_FARE = 0.01


def flag_overcharges(trips: DataFrame, start: date) -> DataFrame:
    """Return metered trips from `start` onward with their expected fare and an overcharge flag.

    The tariff is modelled as a base fare plus per-mile and per-minute rates, and fitted on the preceding year.
    Historical overcharges would bias the coefficients upward, so the model is refitted without outliers.
    `baseline_fare` is the median fare in the training data.
    """
    recent_trips = trips.filter(F.col("dateid") >= F.add_months(F.lit(start), -12))
    columns = (
        "service",
        *TRIP_KEY,
        "dateid",
        "trip_distance",
        "trip_minutes",
        "fare_amount",
    )
    metered_trips = stash(
        recent_trips.filter(
            f"ratecodeid = {STANDARD_RATE} AND trip_distance > 0"
        ).select(*columns)
    )
    train_df = metered_trips.filter(F.col("dateid") < start)

    median_fare = train_df.selectExpr("percentile_approx(fare_amount, 0.5)").first()[0]
    expected = baseline = F.lit(median_fare).cast("double")
    if median_fare is not None:
        expected = _fit_tariff(train_df)
        inliers = train_df.filter(
            (F.col("fare_amount") / expected).between(
                1 / OVERCHARGE_FACTOR, OVERCHARGE_FACTOR
            )
        )
        if not inliers.isEmpty():
            expected = _fit_tariff(inliers)

    return metered_trips.filter(F.col("dateid") >= start).select(
        "service",
        *TRIP_KEY,
        "fare_amount",
        expected.alias("expected_fare"),
        (F.col("fare_amount") > OVERCHARGE_FACTOR * expected).alias("overcharged"),
        baseline.alias("baseline_fare"),
    )


def _fit_tariff(trips: DataFrame) -> Column:
    fare = fit_linear(
        LinearRegression(regParam=1e-6),
        trips,
        ["trip_distance", "trip_minutes"],
        "fare_amount",
    )
    return F.greatest(fare, F.lit(_MIN_FARE))
