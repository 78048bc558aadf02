"""Peak concurrency of overlapping time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peak_overlap(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the `peak` number of concurrent intervals per group and `day`, and when it is first reached (`peak_at`).

    Intervals are half-open: [start, end). A sweep line avoids a self-join: starts and ends become +1 and -1
    events whose running sum is the overlap. The sum is computed within ten-minute buckets and then across
    each day's buckets, so no window partition holds more than one bucket's distinct timestamps.
    """
    days_sql = (
        f"explode(sequence(CAST({start_col} AS date), CAST({end_col} AS date))) AS day"
    )
    segment_start = F.expr(f"greatest({start_col}, CAST(day AS timestamp_ntz))")
    segments = intervals.filter(f"{start_col} < {end_col}").selectExpr(
        *group_cols, start_col, end_col, days_sql
    )
    segments = segments.withColumn("opens", segment_start).filter(f"opens < {end_col}")
    events_sql = f"inline(array(struct(opens AS instant, 1 AS step), struct({end_col} AS instant, -1 AS step)))"
    events = segments.selectExpr(*group_cols, "day", events_sql).filter(
        "CAST(instant AS date) = day"
    )
    changes = events.groupBy(*group_cols, "day", "instant").agg(
        F.sum("step").alias("change")
    )

    instants = changes.selectExpr(
        "*", "change AS peak", "hour(instant) * 6 + minute(instant) DIV 10 AS slot"
    )
    buckets = _merge_spans(instants, ["slot", "day", *group_cols])
    return _merge_spans(buckets, [*group_cols, "day"]).selectExpr(
        *group_cols, "day", "peak", "instant AS peak_at"
    )


def _merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge consecutive time spans per group. Each span has a net `change` and a `peak` first reached at `instant`."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peaks = spans.withColumn(
        "peak", F.col("peak") + F.sum("change").over(window) - F.col("change")
    )
    earliest_peak = F.expr("min(struct(-peak AS depth, instant)) AS top")
    merged = peaks.groupBy(*group_cols).agg(
        F.sum("change").alias("change"), earliest_peak
    )
    return merged.selectExpr(*group_cols, "change", "-top.depth AS peak", "top.instant")
