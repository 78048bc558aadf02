"""Lineage truncation that survives executor loss, and size-checked broadcasting."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from meterhouse.sources.folders import Folder, prepare_checkpoint_root
from meterhouse.sources.table import store

MAX_BROADCAST_BYTES = 32 * 2**20
# Smaller partitions aren't worth the overhead of a separate task.
_TARGET_PARTITION_BYTES = 4 * 2**20

_temporary_folder: ContextVar[Folder | None] = ContextVar(
    "temporary_folder", default=None
)


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Write `checkpoint` and `stash` output within this context to a temporary folder that is deleted on success."""
    with Folder(spark, prepare_checkpoint_root(spark)).new_subfolder(
        "temporary"
    ) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder."""
    if _temporary_folder.get():
        return stash(rows)
    prepare_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and compute an aggregate over it in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, aggregate.alias("value")))
    return checkpointed, observation.get["value"]


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up its shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint(rows)
    # `stash` executes a separate plan whose shuffle dependencies aren't accessible here.
    if not _temporary_folder.get():
        rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def stash(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Slower to write than `checkpoint`, but smaller and much faster to rescan."""
    scratch = _temporary_folder.get() or Folder(
        rows.sparkSession, prepare_checkpoint_root(rows.sparkSession)
    )
    return store(rows, scratch.unique_child("stash"))


def materialize_and_coalesce(
    rows: DataFrame, *count_exprs: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize an iteration's rows as Parquet, evaluate any `count_exprs`, and coalesce the result by size.

    Both steps save driver memory. Coalescing reduces the number of tasks the driver tracks. Parquet resets Spark's
    size estimate to the file size, whereas a checkpoint inherits the estimate, which joins multiply. If each iteration
    joins rows to their own aggregate, the estimate's digit count doubles every time and it soon takes megabytes.
    """
    observation = Observation()
    materialized = stash(
        rows.observe(
            observation, F.array(size_in_bytes(rows), *count_exprs).alias("values")
        )
    )
    size, *counts = observation.get["values"]
    return _coalesce_by_size(materialized, size), counts


def size_in_bytes(rows: DataFrame) -> Column:
    """Build an aggregate estimating the memory size of numeric, datetime, string, binary, array and struct columns."""
    column_sizes = [_byte_size_sql(field.name, field.dataType) for field in rows.schema]
    return F.expr(f"coalesce(sum({' + '.join(column_sizes)}), 0)")


def prepare_lookup(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a lookup derived from a large table, adding a broadcast hint if it is small enough.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side of the join
    before learning the actual size. Measuring the lookup first avoids that shuffle.
    Above `max_bytes`, both sides use a regular shuffle join, where adaptive query execution handles skew.
    """
    checkpointed, size = checkpoint_and_measure(rows, size_in_bytes(rows))
    return (
        F.broadcast(_coalesce_by_size(checkpointed, size))
        if size <= max_bytes
        else checkpointed
    )


def _coalesce_by_size(rows: DataFrame, size: int) -> DataFrame:
    return rows.coalesce(size // _TARGET_PARTITION_BYTES + 1)


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the size of one value in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _byte_size_sql(f"{value}.{field.name}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        return f"8L + coalesce(aggregate({value}, 0L, (total, one) -> total + {_byte_size_sql('one', kind.elementType)}), 0)"
    return "8L"
