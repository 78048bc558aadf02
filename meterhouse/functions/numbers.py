"""Numeric expressions for rounding, sums and ratios."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def round_half_up(column: str, digits: int = 0) -> str:
    """Round a double by its decimal representation, with ties away from zero: 1.005 rounds to 1.01.

    Spark's `round` does this by formatting and parsing the value, so it is skipped for already rounded values.
    """
    is_rounded = f"rint({column} * {10**digits}D) / {10**digits}D = {column}"
    # Adding zero normalizes -0.0 to 0.0.
    return f"IF({is_rounded}, {column} + 0D, round({column}, {digits}))"


def sum_or_zero(column: str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.expr(f"coalesce(sum({column}), 0)")


def share_of_group_total(column: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total, or null if the total is 0. Uses a window, so aggregate first."""
    return F.try_divide(column, F.sum(column).over(Window.partitionBy(*group_cols)))


def lag_calendar_months(
    column: str, months: int, month_col: str, *group_cols: str
) -> Column:
    """Return the value from `months` calendar months earlier. Unlike `lag`, returns null if that month is missing."""
    month_window = Window.partitionBy(*group_cols).orderBy(
        F.expr(f"year({month_col}) * 12 + month({month_col})")
    )
    return F.max(column).over(month_window.rangeBetween(-months, -months))
