"""Tests that evaluate the models on held-out trips."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.operators.lineage import checkpoint
from meterhouse.plans.models import demand, duration, jobs
from meterhouse.plans.warehouse.star import open_star_schema
from meterhouse.services import YELLOW
from meterhouse.settings import AS_OF
from tests.builders import NOON, make_df, make_trip, write_tables
from tests.compare import (
    assert_same_rows,
    query_trips,
    collect_sorted_rows,
    collect_sorted_values,
)

METERED_FILTER = "ratecodeid = 1 AND trip_distance > 0"
COLUMNS_KNOWN_AT_PICKUP = (
    "service",
    "dateid",
    "pickup_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
)


@pytest.fixture(scope="module")
def trips(spark, data_dir):
    return checkpoint(open_star_schema(spark, data_dir, AS_OF).trips())


def compute_errors(rows, predicted_col, actual_col):
    errors = np.array([row[predicted_col] - row[actual_col] for row in rows])
    assert len(errors) and np.isfinite(errors).all()
    return errors


@pytest.mark.parametrize(
    ("job", "model", "series", "start", "days", "season"),
    [
        (
            jobs.forecast_zone_demand,
            demand.zone_demand,
            "pulocationid",
            date(2025, 2, 1),
            28,
            7,
        ),
        (
            jobs.forecast_seasonal_volume,
            demand.seasonal_volume,
            "service",
            date(2024, 1, 1),
            364,
            364,
        ),
    ],
    ids=["zones", "services"],
)
def test_forecast_beats_baseline_without_data_leakage(
    spark, data_dir, folder, trips, job, model, series, start, days, season
):
    rows = job(spark, data_dir, folder.path).collect()
    counts = query_trips(
        data_dir, f"SELECT {series}, dateid, count(*) FROM trips GROUP BY ALL"
    )
    daily_counts = {(series_key, day): count for series_key, day, count in counts}
    date_pairs = [
        (start + timedelta(offset), start + timedelta(offset % season - season))
        for offset in range(days)
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (
                series_key,
                day,
                daily_counts.get((series_key, day), 0),
                daily_counts.get((series_key, baseline_day), 0),
            )
            for series_key in {
                series_key for series_key, day in daily_counts if day < start
            }
            for day, baseline_day in date_pairs
        ],
    )

    sse = {
        predictor: np.square(compute_errors(rows, column, "actual_trips")).sum()
        for predictor, column in (
            ("model", "forecast_trips"),
            ("baseline", "baseline_trips"),
        )
    }
    assert (
        sse["model"] < sse["baseline"] and min(row.forecast_trips for row in rows) >= 0
    )
    errors_df = spark.read.parquet((folder / "*_errors").path)
    assert dict(
        collect_sorted_rows(errors_df, "predictor", "sum_of_squared_errors")
    ) == pytest.approx(sse)

    history_only_forecast_df = model(trips.filter(F.col("dateid") < start), start, days)
    assert_same_rows(
        collect_sorted_rows(
            history_only_forecast_df, series, "dateid", "forecast_trips"
        ),
        [(*row[:2], row[4]) for row in rows],
    )


def test_zone_forecast_captures_yearly_seasonality_and_ignores_recent_outage(spark):
    start = date(2025, 2, 1)
    days = [start - timedelta(days_ago) for days_ago in range(1, 450) if days_ago != 3]
    pickups = [(1, day) for day in days for _ in range(20 if day.month == 2 else 10)]
    forecast_df = demand.zone_demand(
        make_df(spark, "pulocationid bigint, dateid date", pickups), start, 28
    )
    assert collect_sorted_values(forecast_df, "forecast_trips") == pytest.approx(
        [10 * 2**demand.SEASON_DAMPING] * 28, rel=0.03
    )


@pytest.mark.parametrize(
    ("job", "actual", "predicted", "counted", "first_year", "most"),
    [
        (
            jobs.model_trip_duration,
            "trip_minutes",
            "predicted_minutes",
            "true",
            2021,
            0.55,
        ),
        (
            jobs.model_fare_overcharges,
            "fare_amount",
            "expected_fare",
            METERED_FILTER,
            2024,
            0.5,
        ),
    ],
    ids=["duration", "fare"],
)
def test_prediction_beats_median_baseline(
    spark, odd_data_dir, job, actual, predicted, counted, first_year, most
):
    median_sql = f"SELECT median({actual}) FROM trips WHERE {counted} AND year(dateid) BETWEEN {first_year} AND 2024"
    baseline_sql = f"SELECT count(*), avg(abs({actual} - ({median_sql}))) FROM trips WHERE {counted} AND year(dateid) > 2024"
    ((expected_count, baseline_mae),) = query_trips(odd_data_dir, baseline_sql)
    rows = job(spark, odd_data_dir).collect()
    assert len(rows) == expected_count and min(row[predicted] for row in rows) > 0
    assert np.abs(compute_errors(rows, predicted, actual)).mean() <= most * baseline_mae


def test_duration_predictions_use_only_columns_known_at_pickup(trips):
    start = date(2025, 1, 1)
    is_holdout = F.col("dateid") >= start
    unseen_zone_df = trips.withColumn(
        "dolocationid", F.when(is_holdout, -1).otherwise(F.col("dolocationid"))
    )
    post_pickup_cols = [
        name for name in trips.columns if name not in COLUMNS_KNOWN_AT_PICKUP
    ]
    masked_df = unseen_zone_df.withColumns(
        {name: F.when(~is_holdout, F.col(name)) for name in post_pickup_cols}
    )
    predictions = [
        collect_sorted_values(
            duration.predict_durations(df, start), "predicted_minutes"
        )
        for df in (unseen_zone_df, masked_df)
    ]
    assert predictions[0] == pytest.approx(predictions[1]) and min(predictions[0]) > 0


def test_fare_model_learns_tariff_despite_overcharges_in_training_data(spark, tmp_path):
    def make_metered_trip(pickup_time, miles, minutes, factor=1.0):
        return make_trip(
            YELLOW,
            pickup_time,
            minutes,
            trip_distance=miles,
            fare_amount=factor * (3 + 2.5 * miles + 0.25 * minutes),
        )

    training_trips = [
        make_metered_trip(
            NOON + timedelta(hours=n), 1 + n % 7, 10 + n % 11, 1 if n % 20 else 2
        )
        for n in range(300)
    ]
    holdout_trips = [
        make_metered_trip(datetime(2025, 1, day), 4, 12, factor)
        for day, factor in ((1, 1), (2, 1.49), (3, 1.51))
    ]
    scored_df = jobs.model_fare_overcharges(
        spark, write_tables(tmp_path, yellow_trips=training_trips + holdout_trips)
    )
    rows = scored_df.sort("pickup_datetime").collect()
    assert [row.overcharged for row in rows] == [False, False, True]
    assert [row.expected_fare for row in rows] == pytest.approx([16] * 3, rel=1e-3)


def test_cluster_inertia_is_no_worse_than_grouping_by_peak_quarter_of_day(
    spark, odd_data_dir, folder
):
    rows = sorted(jobs.cluster_zone_demand(spark, odd_data_dir, folder.path).collect())
    hourly_counts_sql = ", ".join(
        f"count(*) FILTER (hour(pickup_datetime) = {hour})" for hour in range(24)
    )
    zones = np.array(
        sorted(
            query_trips(
                odd_data_dir,
                f"SELECT pulocationid, {hourly_counts_sql} FROM trips GROUP BY 1",
            )
        )
    )
    counts = zones[:, 1:]
    assert [row[:3] for row in rows] == list(
        zip(zones[:, 0], counts.sum(axis=1), counts.argmax(axis=1))
    )

    profiles = counts / counts.sum(axis=1, keepdims=True)
    cluster_ids = np.array([row.cluster_id for row in rows])
    peak_quarters = counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    centroids = np.array(
        [profiles[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )

    def compute_inertia(labels):
        return sum(
            (labels == label).sum() * profiles[labels == label].var(axis=0).sum()
            for label in set(labels)
        )

    assert compute_inertia(cluster_ids) <= compute_inertia(peak_quarters)
    assert (
        np.square(profiles[:, None] - centroids).sum(axis=2).argmin(axis=1)
        == cluster_ids
    ).all()
    stored_profiles = collect_sorted_rows(
        spark.read.parquet((folder / "cluster_profiles").path)
    )
    assert [share for *_, share in stored_profiles] == pytest.approx(centroids.ravel())
