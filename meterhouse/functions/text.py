"""String expressions for names, file names and WKT points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"
_POINT_PATTERN = rf"(?i)\APoint\(({NUMBER_PATTERN}) ({NUMBER_PATTERN})\)\z"


def normalize_name(column: str) -> Column:
    """Trim and uppercase a name."""
    return F.upper(F.trim(column))


def extract_longitude(point_col: str) -> Column:
    """Extract X from a `Point(X Y)` string, or null if the string doesn't match."""
    return F.regexp_extract(point_col, _POINT_PATTERN, 1).try_cast("double")


def extract_latitude(point_col: str) -> Column:
    """Extract Y from a `Point(X Y)` string, or null if the string doesn't match."""
    return F.regexp_extract(point_col, _POINT_PATTERN, 2).try_cast("double")


def monthly_file_name(data_type_col: str, month_col: str) -> Column:
    """Build the published file name for a data type and month: `<data type>_YYYY-MM.parquet`."""
    return F.format_string(
        "%s_%04d-%02d.parquet", data_type_col, F.year(month_col), F.month(month_col)
    )


def extract_file_year(file_name_col: str) -> Column:
    """Extract the year from a monthly file name."""
    return F.substring(file_name_col, -len("YYYY-MM.parquet"), len("YYYY")).try_cast(
        "int"
    )


def file_month(file_name_col: str) -> Column:
    """Extract the month from a monthly file name, as the first day of that month."""
    return F.substring(file_name_col, -len("YYYY-MM.parquet"), len("YYYY-MM")).try_cast(
        "date"
    )
