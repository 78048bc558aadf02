"""Helpers for reading a corpus, deduplicating documents by ID and processing text in size-bounded Arrow blocks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.operators.lineage import MAX_BROADCAST_BYTES, prepare_lookup
from meterhouse.sources.folders import resolve_output_folder
from meterhouse.sources.inputs import get_input_path

# Approximate bytes of text a task processes at a time. Memory usage is roughly 20 times this.
BLOCK_BYTES = 4 * 2**20
# For operations that don't aggregate within a block. Workers are reused and retain much of their peak memory.
SMALL_BLOCK_BYTES = 2**20

Columns = Mapping[str, Any]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`, with all columns."""
    return spark.read.parquet(get_input_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) from `data_dir`."""
    return spark.read.parquet(get_input_path(data_dir, "benchmark"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with an operator's internal columns."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, as required by operators that compare or count documents.

    Rows with a null ID are dropped. Among duplicates, the row with the maximum `text` is kept, with ties broken by the
    maximum JSON representation. Duplicate detection reads only the ID column, and only duplicate rows are shuffled.
    """
    docs = docs.where("doc_id IS NOT NULL")
    duplicate_ids_df = (
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return docs
    duplicate_ids_df = prepare_lookup(duplicate_ids_df)
    rows_df = docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.expr("max_by(row, struct(row.text, to_json(row))) AS row")
    deduplicated_df = (
        rows_df.join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return (
        rows_df.join(duplicate_ids_df, "doc_id", "left_anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def find_duplicate_keys(
    df: DataFrame, key: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return a lookup table of duplicated `key` values, each with its minimum `doc_id` as `first`.

    Adaptive query execution can't split a skewed key in a join with an aggregate that is still part of the plan.
    """
    key_counts_df = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    return prepare_lookup(
        key_counts_df.where("rows > 1").drop("rows"), max_broadcast_bytes
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of rows. It must return a mapping from the column names in `schema` to arrays or lists.

    Blocks are never empty, and hold at most `block_bytes` of `text` plus one complete text of any length.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, block_bytes):
                columns = func(block)
                yield pa.record_batch(
                    [
                        _to_arrow_array(columns[field.name], field.type)
                        for field in arrow_schema
                    ],
                    schema=arrow_schema,
                )

    return map_batches(df, process_batches, schema)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Call `mapInArrow`, shipping this package first so it doesn't need to be installed on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package to shared storage and register it so executors can import it. Runs once per session."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    output_folder = resolve_output_folder(spark)
    archive_path = output_folder / f"{package_dir.name}-{output_folder.name}.zip"
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.full_path())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into (parent row indices, elements)."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def _split_batch(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(len(batch), np.int64)
    if "text" in batch.schema.names:
        sizes += pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        np.cumsum(sizes) // block_bytes, return_index=True, return_counts=True
    )
    return (batch.slice(start, count) for start, count in zip(starts, counts))


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
