"""Utilities for combining and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame of numbers and strings. Unlike with `createDataFrame`, the planner knows its size."""
    schema = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in columns.items())}>>"
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    return spark.sql(
        f"SELECT inline(from_json(:text, '{schema}'))", {"text": rows_json}
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with a matching key in `right`, treating nulls as equal."""
    return _null_safe_join(left, right, join_keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`, treating nulls as equal."""
    return _null_safe_join(left, right, join_keys, "left_anti")


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, but takes SQL strings, which need far fewer JVM calls. Replaced columns move to the end."""
    replaced = [name for name in df.columns if name in expressions]
    unchanged_sql = f"* EXCEPT ({', '.join(replaced)})" if replaced else "*"
    return df.selectExpr(
        unchanged_sql,
        *[f"{expression} AS {name}" for name, expression in expressions.items()],
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on computed columns without predicate pushdown, so that each is evaluated only once.

    A plain `where` is pushed below the projection, inlining a column's expression at every reference in
    the condition. With many such columns, the generated method exceeds the JVM's JIT compilation limit
    and runs ten times slower. Exploding zero or one elements filters the same rows and isn't pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pack and unpack each row so that downstream filters can't be pushed down and inline its column expressions."""
    return df.selectExpr("inline(array(struct(*)))")


def explode_cases(
    df: DataFrame, label_col: str, cases: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Repeat each row once per case, adding the case's columns and its name in `label_col`."""
    structs = [
        F.struct(
            F.lit(case).alias(label_col),
            *[value.alias(name) for name, value in columns.items()],
        )
        for case, columns in cases.items()
    ]
    return df.select("*", F.inline(F.array(*structs)))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per group, numbered in `rank_col`. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def fill_missing_days(
    df: DataFrame, group_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Fill gaps in each group's daily time series with rows whose measures are 0."""
    measures = [name for name in df.columns if name not in (*group_cols, date_col)]
    next_date = F.lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    return (
        df.withColumn("covered_until", F.coalesce(F.date_sub(next_date, 1), date_col))
        .withColumn("covered_day", F.explode(F.sequence(date_col, "covered_until")))
        .selectExpr(
            *group_cols,
            f"covered_day AS {date_col}",
            *[
                f"IF(covered_day = {date_col}, {name}, 0) AS {name}"
                for name in measures
            ],
        )
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*[f"{name} AS other_{name}" for name in join_keys])
    return left.join(
        right_keys,
        F.expr(" AND ".join(f"{name} <=> other_{name}" for name in join_keys)),
        how,
    )
