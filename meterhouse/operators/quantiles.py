"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.lineage import prepare_lookup

# Log-scale buckets about 1% wide, so the range from 1 to 1000 spans roughly 600 buckets.
_BUCKET_SQL = "floor(signum(value) * log1p(abs(value)) * 100)"


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the `size`, `mean` and named interpolated percentiles of each group's finite `value`s.

    Spark's `percentile` collects a group's values in one task. Here, a first pass builds a fine-grained
    histogram to find the few buckets containing the target positions, and a second pass ranks the distinct
    values in those buckets only. The input is read twice, and its group columns must not be null.
    """
    bucketed = df.filter("value IS NOT NULL").selectExpr(
        *group_cols, "value", f"{_BUCKET_SQL} AS bucket"
    )
    positions = {
        name: f"({fraction}D * (size - 1))" for name, fraction in fractions.items()
    }

    group_window = Window.partitionBy(*group_cols)
    histogram = bucketed.groupBy(*group_cols, "bucket").agg(
        F.count("*").alias("count"), F.sum("value").alias("total")
    )
    bucket_stats = histogram.withColumns(
        {
            "size": F.sum("count").over(group_window),
            "mean": F.sum("total").over(group_window)
            / F.sum("count").over(group_window),
            "below": F.sum("count").over(group_window.orderBy("bucket"))
            - F.col("count"),
        }
    )
    is_target = " OR ".join(
        f"{_covers_position(f'floor({pos})')} OR {_covers_position(f'ceil({pos})')}"
        for pos in positions.values()
    )
    target_buckets = prepare_lookup(
        bucket_stats.filter(is_target).drop("count", "total")
    )

    value_counts = (
        bucketed.join(target_buckets, [*group_cols, "bucket"])
        .groupBy(*target_buckets.columns, "value")
        .count()
    )
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy(*group_cols, "bucket").orderBy("value")
    ) - F.col("count")
    ranked = value_counts.withColumn("below", F.col("below") + offset_in_bucket)
    percentiles = [
        F.expr(_interpolate(pos)).alias(name) for name, pos in positions.items()
    ]
    return ranked.groupBy(*group_cols, "size", "mean").agg(*percentiles)


def _covers_position(position: str) -> str:
    """Build a SQL predicate for whether a zero-based position is in the range [`below`, `below` + `count`)."""
    return f"(below <= {position} AND {position} < below + count)"


def _interpolate(position: str) -> str:
    lower = f"max(IF({_covers_position(f'floor({position})')}, value, NULL))"
    upper = f"max(IF({_covers_position(f'ceil({position})')}, value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
