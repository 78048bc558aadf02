"""Predict trip duration from features known at pickup."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.lineage import prepare_lookup, checkpoint, stash
from meterhouse.operators.regression import fit_linear
from meterhouse.plans.reports.measures import ROUTE, summarise
from meterhouse.plans.warehouse.cleansing import DURATION_MINUTES_RANGE
from meterhouse.plans.warehouse.facts import TRIP_KEY

# Grouping keys for the effects on duration that distance doesn't explain, from coarsest to finest.
_EFFECTS = (("time_slot",), ("pulocationid",), ("dolocationid",), ROUTE)

# Shrinkage prior: an effect estimated from this many trips is shrunk by half.
PRIOR_TRIPS = 20


def predict_durations(trips: DataFrame, start: date) -> DataFrame:
    """Return the trips from `start` on with `predicted_minutes`, and the earlier trips' median as `baseline_minutes`.

    Log duration is modelled as linear in log distance, plus effects for the hour (weekday or weekend), pickup
    zone, dropoff zone and route. Each effect is the shrunken mean residual of the preceding terms, and is zero
    for unseen keys. Missing distances are imputed with the route's mean log distance.
    """
    time_slot = F.expr("hour(pickup_datetime) + IF(weekday(dateid) < 5, 0, 24)")
    trips = trips.withColumns(
        {"time_slot": time_slot, "log_miles": F.log("trip_distance")}
    )
    train_df = stash(
        trips.filter(F.col("dateid") < start).select(
            *ROUTE, "time_slot", "log_miles", "trip_minutes"
        )
    )
    test_df = trips.filter(F.col("dateid") >= start)
    output_cols = ("service", *TRIP_KEY, "trip_minutes")

    median_minutes, mean_log_miles = train_df.selectExpr(
        "percentile_approx(trip_minutes, 0.5)", "avg(log_miles)"
    ).first()
    baseline = F.lit(median_minutes).cast("double")
    if mean_log_miles is None:
        return test_df.select(
            *output_cols,
            baseline.alias("predicted_minutes"),
            baseline.alias("baseline_minutes"),
        )

    # Pre-aggregate to one row per route and time slot so that later passes don't rescan the trips.
    mean_exprs = {"log_miles": "avg(log_miles)", "log_minutes": "avg(ln(trip_minutes))"}
    route_slots_df = checkpoint(
        summarise(
            train_df.filter("log_miles IS NOT NULL"),
            [*ROUTE, "time_slot"],
            "trips",
            **mean_exprs,
        )
    )
    linear_prediction = fit_linear(
        LinearRegression(regParam=1e-6),
        route_slots_df,
        ["log_miles"],
        "log_minutes",
        weight="trips",
    )
    route_distances_df = prepare_lookup(
        summarise(
            route_slots_df, ROUTE, route_log_miles="sum(trips * log_miles) / sum(trips)"
        )
    )
    imputed_log_miles = F.coalesce(
        "log_miles", "route_log_miles", F.lit(mean_log_miles)
    )
    test_df = (
        test_df.join(route_distances_df, list(ROUTE), "left")
        .withColumn("log_miles", imputed_log_miles)
        .withColumn("estimate", linear_prediction)
    )

    route_slots_df = route_slots_df.withColumn("estimate", linear_prediction)
    for group_keys in _EFFECTS:
        shrunken_mean = (
            f"sum(trips * (log_minutes - estimate)) / (sum(trips) + {PRIOR_TRIPS})"
        )
        effects_df = prepare_lookup(
            summarise(route_slots_df, group_keys, effect=shrunken_mean)
        )
        route_slots_df = _add_effect(route_slots_df, effects_df, group_keys)
        test_df = _add_effect(test_df, effects_df, group_keys)

    clipped_minutes = F.least(
        F.greatest(F.exp("estimate"), F.lit(DURATION_MINUTES_RANGE[0])),
        F.lit(DURATION_MINUTES_RANGE[1]),
    )
    return test_df.select(
        *output_cols,
        clipped_minutes.alias("predicted_minutes"),
        baseline.alias("baseline_minutes"),
    )


def _add_effect(
    df: DataFrame, effects_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    joined_df = df.join(effects_df, list(join_keys), "left")
    return joined_df.withColumn(
        "estimate", F.expr("estimate + coalesce(effect, 0)")
    ).drop("effect")
