"""Deduplication and duplicate counts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_with_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, with its row count in `copies` and the maximum of each other column.

    Uses an aggregation rather than a window to handle skew. Partial aggregation runs before the shuffle, so a key
    with billions of duplicates shuffles one row per input partition, and no task ever holds the whole group.
    """
    non_key_aggs = [
        F.expr(f"max({name}) AS {name}") for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(F.count("*").alias("copies"), *non_key_aggs)


def single_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once, sorted by key within each partition.

    Input already partitioned by a subset of the key needs no further shuffle. All rows with the same key go to
    one task, so filter out hot keys first.
    """
    return (
        rows.withColumn("_copies", F.count("*").over(Window.partitionBy(*key)))
        .filter("_copies = 1")
        .drop("_copies")
    )
