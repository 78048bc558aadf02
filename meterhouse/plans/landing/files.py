"""Compare the monthly files in the download folder with the expected files and the loaded rows.

A listing has one row per file: `file_path` as `<data type>/<name>`, `size_bytes` and `remote_bytes`.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.text import monthly_file_name
from meterhouse.operators.frames import union_all
from meterhouse.services import SERVICES

# The types of monthly file that are published.
DATA_TYPES = ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")

# Lower bound on the size of a Parquet file that contains trips.
MIN_VALID_FILE_BYTES = 1000


def list_expected_files(
    spark: SparkSession, data_types: Sequence[str], first_month: date, last_month: date
) -> DataFrame:
    """Return `data_type`, `file_month` and `file_name` for every file from `first_month` to `last_month`, inclusive."""
    if first_month.replace(day=1) > last_month:
        raise ValueError(
            f"The first month, {first_month:%Y-%m}, is after the last, {last_month:%Y-%m}."
        )
    months = F.sequence(
        F.lit(first_month.replace(day=1)), F.lit(last_month), F.expr("INTERVAL 1 MONTH")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(data_types))).alias("data_type"))
        .withColumn("file_month", F.explode(months))
        .withColumn("file_name", monthly_file_name("data_type", "file_month"))
    )


def build_sync_plan(
    listing_df: DataFrame, data_types: Sequence[str], years_back: int, today: date
) -> DataFrame:
    """Classify each expected file as 'missing', 'present' (non-empty and matching the remote size) or 'refetch'."""
    expected_df = list_expected_files(
        listing_df.sparkSession,
        data_types,
        today - timedelta(days=365 * years_back),
        today,
    )
    status = (
        F.when(F.col("file_path").isNull(), "missing")
        .when(F.expr("size_bytes > 0 AND size_bytes = remote_bytes"), "present")
        .otherwise("refetch")
    )
    joined_df = expected_df.join(
        _with_name_parts(listing_df), ["data_type", "file_name"], "left"
    )
    return joined_df.select(
        "data_type", "file_month", "file_name", "size_bytes", status.alias("status")
    )


def build_file_inventory(listing_df: DataFrame) -> DataFrame:
    """Summarise Parquet files per data type: count, total size, first and last file, and files too small to be valid."""
    files_df = _with_name_parts(listing_df).filter(F.col("data_type").isin(*DATA_TYPES))
    is_parquet = F.col("file_name").endswith(".parquet")
    parquet_name = F.when(is_parquet, F.col("file_name"))
    total_bytes = F.sum(F.when(is_parquet, F.col("size_bytes")).otherwise(0))
    return files_df.groupBy("data_type").agg(
        F.count(parquet_name).alias("files"),
        total_bytes.alias("total_bytes"),
        (total_bytes / 2**30).alias("total_gb"),
        F.min(parquet_name).alias("first_file"),
        F.max(parquet_name).alias("last_file"),
        F.sort_array(
            F.collect_list(
                F.when(F.col("size_bytes") < MIN_VALID_FILE_BYTES, parquet_name)
            )
        ).alias("suspect_files"),
    )


def reconcile_loads(
    listing_df: DataFrame, raw_dfs: Iterable[DataFrame], fact_df: DataFrame
) -> DataFrame:
    """Return the status and raw and fact row counts of each downloaded or loaded taxi file, matched on `source_file`."""
    downloaded_df = _with_name_parts(listing_df).filter(
        F.col("data_type").isin([service.data_type for service in SERVICES])
        & F.expr("startswith(file_name, data_type) AND endswith(file_name, '.parquet')")
    )
    combined_df = union_all(
        [
            downloaded_df.select("file_name", "size_bytes"),
            *[
                raw_df.selectExpr("source_file AS file_name", "true AS is_raw")
                for raw_df in raw_dfs
            ],
            fact_df.selectExpr("source_file AS file_name", "true AS is_kept"),
        ]
    )
    files_df = combined_df.groupBy("file_name").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.count("is_raw").alias("raw_rows"),
        F.count("is_kept").alias("fact_rows"),
    )
    status = "CASE WHEN raw_rows = 0 THEN 'not_loaded' WHEN size_bytes IS NULL THEN 'file_gone' ELSE 'loaded' END"
    return files_df.withColumn("status", F.expr(status))


def _with_name_parts(listing_df: DataFrame) -> DataFrame:
    return listing_df.withColumns(
        {
            "data_type": F.substring_index("file_path", "/", 1),
            "file_name": F.substring_index("file_path", "/", -1),
        }
    )
