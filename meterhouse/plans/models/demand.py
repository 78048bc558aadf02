"""Daily pickup forecasts, trained only on the days before `start`.

Each forecast includes the day's actual pickups and a seasonal naive baseline for evaluation.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.frames import fill_missing_days
from meterhouse.operators.lineage import checkpoint, checkpoint_and_measure
from meterhouse.operators.regression import fit_linear
from meterhouse.plans.reports.measures import summarise
from meterhouse.services import SERVICES

# Exactly 52 weeks, so weekdays align across years.
YEAR_DAYS = 364

# Zone forecast parameters: the lookback window for the citywide level, the damping of the seasonal factor from
# earlier years, the decay half-life of a zone's history, and the number of trips that a zone needs on a weekday
# for its own weekly pattern to carry the same weight as the city's.
LEVEL_WEEKS = 6
SEASON_DAMPING = 0.75
SHARE_HALF_LIFE_DAYS = 90
WEEKDAY_PRIOR_TRIPS = 100

# Seasonal forecast parameters: the half-life of the sample weights, the number of yearly trend segments,
# and the damping applied when extrapolating the latest trend.
SEASON_HALF_LIFE_YEARS = 1
TREND_YEARS = 4
TREND_DAMPING = 0.8


def zone_demand(trips: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast each zone's pickups as the city's recent level for the weekday times the zone's share of it.

    The level is a trimmed mean that drops each weekday's highest and lowest week (possible events or outages),
    scaled by a seasonal factor from earlier years. Most zones have few trips a day, so their shares are estimated
    from a much longer history. The baseline repeats the last week.
    """
    daily_df = checkpoint(summarise(trips, ["pulocationid", "dateid"], "trips"))
    history_df = daily_df.filter(F.col("dateid") < start).withColumns(
        {"weekday": F.weekday("dateid"), "age": F.datediff(F.lit(start), "dateid")}
    )
    decayed_sum = f"sum(trips * pow(0.5, age / {SHARE_HALF_LIFE_DAYS}))"

    city_daily_df = summarise(history_df, ["weekday", "age"], trips="sum(trips)")
    recent_trips = f"IF(age <= {7 * LEVEL_WEEKS}, trips, NULL)"
    min_trips = f"IF(count({recent_trips}) < {LEVEL_WEEKS}, 0, min({recent_trips}))"
    trimmed_mean = f"coalesce((sum({recent_trips}) - max({recent_trips}) - {min_trips}) / {LEVEL_WEEKS - 2}, 0)"
    seasonal_factor = _estimate_seasonal_factor(city_daily_df, days) ** SEASON_DAMPING
    city_df = summarise(
        city_daily_df,
        ["weekday"],
        level=f"{trimmed_mean} * {seasonal_factor!r}D",
        city_on_weekday=decayed_sum,
    )
    city_df = city_df.withColumn("city_overall", F.expr("sum(city_on_weekday) OVER ()"))

    zones_df = _with_horizon(
        summarise(history_df, ["pulocationid"], zone_overall=decayed_sum), start, days
    )
    zone_weekdays_df = summarise(
        history_df, ["pulocationid", "weekday"], zone_on_weekday=decayed_sum
    )
    share = F.expr("zone_overall / city_overall")
    expected = share * F.col("city_on_weekday")
    lift = (F.expr("coalesce(zone_on_weekday, 0)") + WEEKDAY_PRIOR_TRIPS) / (
        expected + WEEKDAY_PRIOR_TRIPS
    )
    forecasts_df = (
        zones_df.withColumn("weekday", F.weekday("dateid"))
        .join(city_df, "weekday", "left")
        .join(zone_weekdays_df, ["pulocationid", "weekday"], "left")
        .withColumn(
            "forecast_trips", F.coalesce(F.col("level") * share * lift, F.lit(0.0))
        )
    )
    return _with_actuals_and_baseline(
        forecasts_df, daily_df, "pulocationid", start, season_days=7
    )


def seasonal_volume(trips: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast each service's pickups with a Poisson regression on trend, weekday and month of the year.

    Missing months are excluded, and the model is refitted without the outlier days (outages or events)
    identified by the initial fit. The baseline repeats the last 52 weeks.
    """
    daily_df = checkpoint(summarise(trips, ["service", "dateid"], "trips"))
    history_df = fill_missing_days(
        daily_df.filter(F.col("dateid") < start), ["service"], "dateid"
    )
    month_trips = F.sum("trips").over(
        Window.partitionBy("service", F.trunc("dateid", "MM"))
    )
    years = F.datediff("dateid", F.lit(start)) / 365.25
    history_df = history_df.withColumns(
        {"month_trips": month_trips, "years": years}
    ).filter("month_trips > 0")
    # One row per service and day. A fixed row order makes the fit's floating-point sums deterministic.
    sorted_df = history_df.repartition(len(SERVICES), "service").sortWithinPartitions(
        "service", "dateid"
    )
    weight = f"pow(0.5, -years / {SEASON_HALF_LIFE_YEARS})"
    history_df, weighted_trip_count = checkpoint_and_measure(
        sorted_df, F.expr(f"sum(trips * {weight})")
    )

    def fit_poisson(train_df: DataFrame) -> Column:
        estimator = GeneralizedLinearRegression(
            family="poisson", regParam=1 / weighted_trip_count, tol=1e-3
        )
        return F.exp(
            fit_linear(estimator, train_df, _seasonal_features(), "trips", weight)
        )

    prediction = F.lit(0.0)
    if weighted_trip_count:
        initial_fit_df = history_df.withColumn("expected", fit_poisson(history_df))
        inliers_df = initial_fit_df.filter(
            "abs(trips - expected) <= greatest(0.5 * expected, 4 * sqrt(expected) + 1)"
        )
        prediction = fit_poisson(history_df if inliers_df.isEmpty() else inliers_df)
    horizon_df = _with_horizon(history_df.select("service").distinct(), start, days)
    forecasts_df = horizon_df.withColumn("years", years * TREND_DAMPING).withColumn(
        "forecast_trips", prediction
    )
    return _with_actuals_and_baseline(
        forecasts_df, daily_df, "service", start, season_days=YEAR_DAYS
    )


def _estimate_seasonal_factor(city_daily_df: DataFrame, days: int) -> float:
    """Return earlier years' ratio of demand in the forecast window to the preceding weeks, or 1 without such history."""
    aligned_df = city_daily_df.selectExpr(
        "*", f"(age + {YEAR_DAYS - 7 * LEVEL_WEEKS - 1}) DIV {YEAR_DAYS} AS years_back"
    )
    day_offset = f"years_back * {YEAR_DAYS} - age"
    medians_df = summarise(
        aligned_df.filter(f"{day_offset} < {days}"),
        ["years_back", "weekday"],
        before=f"median(trips) FILTER (WHERE {day_offset} < 0)",
        during=f"median(trips) FILTER (WHERE {day_offset} >= 0)",
    )
    return (
        medians_df.dropna()
        .selectExpr("coalesce(sum(during) / sum(before), 1)")
        .first()[0]
    )


def _seasonal_features() -> list[str]:
    """Build feature expressions, scaled by expected effect size so that one regularisation penalty suits them all.

    The services share weekly and yearly seasonality. Each has its own intercept and a piecewise linear trend
    with yearly changepoints, so a recovery long ago doesn't determine the forecast slope.
    """
    features = [f"IF(weekday(dateid) = {weekday}, 0.2D, 0D)" for weekday in range(7)]
    features += [f"IF(month(dateid) = {month}, 0.1D, 0D)" for month in range(1, 13)]
    intercept, slope = "10", "0.1 * years"
    changepoint_terms = [
        f"{0.02 * years_back**3} * least(years + {years_back}, 0)"
        for years_back in range(1, TREND_YEARS)
    ]
    for service in SERVICES:
        features += [
            f"IF(service = '{service.name}', {term}, 0)"
            for term in (intercept, slope, *changepoint_terms)
        ]
    return features


def _with_horizon(df: DataFrame, start: date, days: int) -> DataFrame:
    return df.withColumn(
        "dateid",
        F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1))),
    )


def _with_actuals_and_baseline(
    forecasts_df: DataFrame,
    daily_df: DataFrame,
    series_col: str,
    start: date,
    season_days: int,
) -> DataFrame:
    """Add each day's actual trips and, as the baseline, those of the matching day in the last season before `start`."""
    day_in_season = F.datediff("dateid", F.lit(start)) % season_days
    actuals_df = daily_df.selectExpr(series_col, "dateid", "trips AS actual_trips")
    baseline_df = daily_df.selectExpr(
        series_col, "dateid AS baseline_date", "trips AS baseline_trips"
    )
    return (
        forecasts_df.withColumn(
            "baseline_date", F.date_add(F.lit(start), day_in_season - season_days)
        )
        .join(actuals_df, [series_col, "dateid"], "left")
        .join(baseline_df, [series_col, "baseline_date"], "left")
        .select(
            series_col, "dateid", "actual_trips", "baseline_trips", "forecast_trips"
        )
        .fillna(0, ["actual_trips", "baseline_trips"])
    )
