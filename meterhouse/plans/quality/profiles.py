"""Per-file profiling of raw records. Each profile runs a single aggregation and unpivots only the result."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.data_tests import Between


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Return the null count and null rate of each column in each source file."""
    columns = [name for name in raw.columns if name != "source_file"]
    struct_exprs = [
        f"struct('{name}' AS column_name, count(*) AS row_count, count({name}) AS filled)"
        for name in columns
    ]
    return _aggregate_per_file(raw, struct_exprs).selectExpr(
        "source_file",
        "column_name",
        "row_count",
        "row_count - filled AS null_rows",
        "(row_count - filled) / row_count AS null_share",
    )


def profile_ranges(raw: DataFrame, ranges: Mapping[str, Between]) -> DataFrame:
    """Count the rows checked against each named range, and those below and above it, per source file."""
    struct_exprs = [
        f"""struct('{name}' AS test, count_if({bounds.checked}) AS checked,
                   count_if({bounds.too_low}) AS too_low, count_if({bounds.too_high}) AS too_high)"""
        for name, bounds in ranges.items()
    ]
    return _aggregate_per_file(raw, struct_exprs)


def _aggregate_per_file(raw: DataFrame, struct_exprs: list[str]) -> DataFrame:
    aggregated = raw.groupBy("source_file").agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS cells")
    )
    return aggregated.selectExpr("source_file", "inline_outer(cells)")
