"""Jobs that train models on trip data. `data_dir` is a built warehouse or a directory of raw tables.

Predictions and their error metrics are written to `out_dir`, or to a new temporary directory by default.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans.models import demand, duration, fares, rhythms
from meterhouse.plans.models.scoring import evaluate_predictions
from meterhouse.plans.warehouse.star import open_star_schema
from meterhouse.settings import AS_OF
from meterhouse.sources.folders import Folder, resolve_output_folder
from meterhouse.sources.table import store

log = logging.getLogger(__name__)

_FORECAST_COLUMNS = ("actual_trips", "forecast_trips", "baseline_trips")


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    start: date = date(2025, 2, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily pickups per zone for `days` days from `start`, training on earlier trips."""
    forecasts = demand.zone_demand(
        open_star_schema(spark, data_dir, as_of).trips(), start, days
    )
    return _write_and_evaluate(
        forecasts,
        resolve_output_folder(spark, out_dir),
        "zone_demand_forecast",
        *_FORECAST_COLUMNS,
    )


def forecast_seasonal_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    start: date = date(2024, 1, 1),
    days: int = 364,
) -> DataFrame:
    """Forecast daily trips per service for `days` days from `start`, training on earlier trips."""
    forecasts = demand.seasonal_volume(
        open_star_schema(spark, data_dir, as_of).trips(), start, days
    )
    return _write_and_evaluate(
        forecasts,
        resolve_output_folder(spark, out_dir),
        "volume_forecast",
        *_FORECAST_COLUMNS,
    )


def model_trip_duration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    start: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict the duration of each trip from `start` onward using its zones, distance and pickup time."""
    predictions = duration.predict_durations(
        open_star_schema(spark, data_dir, as_of).trips(), start
    )
    eval_columns = ("trip_minutes", "predicted_minutes", "baseline_minutes")
    return _write_and_evaluate(
        predictions,
        resolve_output_folder(spark, out_dir),
        "predicted_durations",
        *eval_columns,
    ).drop(eval_columns[-1])


def model_fare_overcharges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    start: date = date(2025, 1, 1),
) -> DataFrame:
    """Flag overcharged metered trips from `start` onward, using a tariff fitted on the preceding year."""
    flagged = fares.flag_overcharges(
        open_star_schema(spark, data_dir, as_of).trips(), start
    )
    eval_columns = ("fare_amount", "expected_fare", "baseline_fare")
    return _write_and_evaluate(
        flagged, resolve_output_folder(spark, out_dir), "expected_fares", *eval_columns
    ).drop(eval_columns[-1])


def cluster_zone_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Group zones into four clusters by hourly pickup distribution and write each cluster's mean profile."""
    clustered = rhythms.cluster_zones(open_star_schema(spark, data_dir, as_of).trips())
    store(
        rhythms.compute_mean_profiles(clustered),
        resolve_output_folder(spark, out_dir) / "cluster_profiles",
    )
    return clustered.drop("profile")


def _write_and_evaluate(
    rows: DataFrame,
    folder: Folder,
    name: str,
    actual_col: str,
    prediction_col: str,
    baseline_col: str,
) -> DataFrame:
    predictions = store(rows, folder / name)
    for metrics in store(
        evaluate_predictions(predictions, actual_col, prediction_col, baseline_col),
        folder / f"{name}_errors",
    ).collect():
        log.info("Errors of %s: %s", name, metrics.asDict())
    return predictions
