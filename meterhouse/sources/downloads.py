"""Build input tables from file listings and text files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import INPUT_COLUMNS, get_input_schema


def list_downloads(
    downloads: Folder, remote_sizes: DataFrame | None = None
) -> DataFrame:
    """Build the `landed_files` table from a download folder with one subfolder per data type. Timestamps are in UTC.

    `remote_sizes` provides `remote_bytes` for each `file_path`, where known. The folder is listed directly
    because it gains only a few files a month and Spark's file sources skip empty files.
    """
    files = [
        (
            f"{subfolder.name}/{file.name}",
            file.size_bytes,
            None,
            _epoch_millis_to_datetime(file.modified_millis),
        )
        for subfolder in downloads.entries()
        if subfolder.is_folder
        for file in (downloads / subfolder.name).entries()
        if not file.is_folder
    ]
    listing = downloads.spark.createDataFrame(files, get_input_schema("landed_files"))
    if remote_sizes is not None:
        sizes = remote_sizes.groupBy("file_path").agg(
            F.max("remote_bytes").alias("remote_bytes")
        )
        listing = listing.drop("remote_bytes").join(sizes, "file_path", "left")
    return listing.select(*INPUT_COLUMNS["landed_files"])


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single small text file, such as a manually maintained list, as `line_no` and `line_text` rows."""
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", "\n"))
    )
    return lines.selectExpr("pos + 1L AS line_no", "col AS line_text")


def _epoch_millis_to_datetime(epoch_millis: int) -> datetime:
    return datetime.fromtimestamp(epoch_millis / 1000, UTC).replace(tzinfo=None)
