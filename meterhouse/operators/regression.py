"""Fit linear models with MLlib and apply them as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    estimator: LinearRegression | GeneralizedLinearRegression,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
) -> Column:
    """Fit a model to SQL expressions over a non-empty DataFrame, and return its linear predictor.

    Unlike the model's own `transform`, the predictor allocates no vectors and stays within codegen.
    """
    training_data = df.select(
        array_to_vector(
            F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")
        ).alias("features"),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )
    model = estimator.setWeightCol("weight").fit(training_data)
    terms = [
        f"{coef!r}D * double({feature})"
        for coef, feature in zip(model.coefficients.toArray().tolist(), features)
    ]
    return F.expr(" + ".join([f"{model.intercept!r}D", *terms]))
