"""Ingest monthly files as typed Parquet, with one table per service partitioned by file month.

The tables use the same names as a data folder's raw tables, so a warehouse can be built directly from them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.functions.text import file_month
from meterhouse.plans.landing.files import list_expected_files
from meterhouse.services import Service
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import INPUT_COLUMNS, get_input_path, get_input_schema
from meterhouse.sources.table import Table


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from the input or has the wrong type."""


def check_schema(raw_df: DataFrame, service: Service) -> None:
    """Raise `SchemaMismatch` unless the input has all of the service's columns with their declared types."""
    actual_types = {name.lower(): dtype for name, dtype in raw_df.dtypes}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')} but should be {dtype}"
        for name, dtype in INPUT_COLUMNS[service.raw_table].items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(
            f"The {service.name} records can't be ingested: {'; '.join(mismatches)}."
        )


def get_ingested_table(folder: Folder, service: Service) -> Table:
    """Return a service's ingested table, partitioned by `file_month`."""
    schema = StructType.fromDDL(
        f"{get_input_schema(service.raw_table)}, file_month date"
    )
    return Table(
        Folder(folder.spark, get_input_path(folder.path, service.raw_table)),
        schema,
        "file_month",
    )


def ingest_months(
    raw_df: DataFrame,
    folder: Folder,
    service: Service,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Overwrite the service's partitions in the month range and return a validation report on the stored rows.

    A row's month is derived from its file name. A month with no input rows is cleared and reported as 'missing'.
    """
    check_schema(raw_df, service)
    expected_df = list_expected_files(
        raw_df.sparkSession, [service.data_type], first_month, last_month
    )
    month_by_file = {row.file_name: row.file_month for row in expected_df.collect()}
    table = get_ingested_table(folder, service)
    in_range_df = raw_df.filter(F.col("source_file").isin(*month_by_file)).withColumn(
        "file_month", file_month("source_file")
    )
    table.overwrite_partitions(in_range_df, month_by_file.values())

    pickup_col = f"{service.time_prefix}_pickup_datetime"
    stored_by_month = table.read(month_by_file.values()).groupBy("file_month")
    stats_df = stored_by_month.agg(
        F.count("*").alias("row_count"),
        F.expr(
            f"count_if(trunc(CAST({pickup_col} AS date), 'MM') != file_month) AS out_of_month"
        ),
        F.min(pickup_col).alias("first_pickup"),
        F.max(pickup_col).alias("last_pickup"),
    )
    report_df = expected_df.select(
        F.lit(service.name).alias("service"), "file_month"
    ).join(stats_df, "file_month", "left")
    return report_df.fillna(0).selectExpr(
        "service", *stats_df.columns, "IF(row_count = 0, 'missing', 'ok') AS status"
    )
