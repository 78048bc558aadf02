"""Evaluate predictions against actual values."""

from pyspark.sql import DataFrame


def evaluate_predictions(
    predictions: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Return error metrics against `actual_col`, with one row for the model and one for the baseline."""
    metrics_sql = ", ".join(
        f"""struct('{name}' AS predictor, count(*) AS row_count, avg(abs({column} - {actual_col})) AS mean_absolute_error,
                   sum(pow({column} - {actual_col}, 2)) AS sum_of_squared_errors)"""
        for name, column in (("model", prediction_col), ("baseline", baseline_col))
    )
    return predictions.selectExpr(f"array({metrics_sql}) AS scores").selectExpr(
        "inline(scores)"
    )
