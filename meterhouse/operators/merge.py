"""Key-based merges into a partitioned table.

The merge key must determine the partition and be unique within the batch; key comparison is null-safe. Only
partitions affected by the batch are read, and only files containing a match are rewritten.
Every merge is safe to retry after an interruption at any point.

If matches are limited to a known subset of existing rows, callers can pass it as `among`, including the file
column. This avoids materializing the batch to find the affected partitions. If the batch is also already
`arranged` to match the table's file layout, it is not shuffled again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import surrogate_key
from meterhouse.operators.frames import (
    with_expressions,
    null_safe_semi_join,
    null_safe_anti_join,
)
from meterhouse.operators.key_set import KeySet
from meterhouse.operators.lineage import checkpoint, checkpoint_and_measure
from meterhouse.sources.table import FILE_COLUMN, Table


def upsert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    among: DataFrame | None = None,
    delete_if: str = "false",
    all_match: bool = False,
    arranged: bool = False,
) -> None:
    """Replace existing rows that match the batch on `key`, and insert the unmatched batch rows.

    Batch rows that satisfy `delete_if` only delete their match. Set `all_match` if every row of `among` is
    guaranteed to match a batch key, which saves a pass over the batch.
    """
    table.recover()
    if among is None and table.partitions():
        batch, affected_partitions = _materialize_batch(table, batch)
        among = KeySet.of(batch, key).keep(
            table.read(affected_partitions, with_file=True)
        )
    files = [] if among is None else among.agg(F.collect_set(FILE_COLUMN)).first()[0]

    upserts = batch.filter(f"NOT ({delete_if})").selectExpr(*table.schema.names)
    if files:
        replaced_keys = KeySet.of(among if all_match else batch, key)
        retained_rows = replaced_keys.remove(
            table.read_files(files, with_file=True), regroup=table.arrange
        )
        table.replace_files(files, retained_rows, upserts, arranged)
    else:
        table.append(upserts, arranged)


def upsert_changes(table: Table, batch: DataFrame, key: Sequence[str]) -> None:
    """Upsert only new or changed rows, avoiding file rewrites when most of the batch is unchanged."""
    table.recover()
    content_hash = {"_content": surrogate_key(*table.schema.names)}
    batch, affected_partitions = _materialize_batch(
        table, with_expressions(batch, content_hash)
    )
    existing_rows = KeySet.of(batch, key).keep(
        table.read(affected_partitions, with_file=True)
    )
    matches = checkpoint(
        with_expressions(existing_rows, content_hash).select(
            *key, FILE_COLUMN, "_content"
        )
    )
    changes = checkpoint(null_safe_anti_join(batch, matches, ["_content"]))
    upsert(table, changes, key, among=null_safe_semi_join(matches, changes, key))


def insert_missing(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    among: DataFrame | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Insert and return the batch rows whose key is not in the table. Existing files are not modified."""
    table.recover()
    if among is None:
        batch, affected_partitions = _materialize_batch(table, batch)
        among = table.read(affected_partitions)
    # A read snapshots the file list when it is created, so the append does not change these rows.
    new_rows = (
        KeySet.of(among, key).remove(batch, table.arrange)
        if arranged
        else null_safe_anti_join(batch, among, key)
    )
    table.append(new_rows, arranged)
    return new_rows


def _materialize_batch(table: Table, batch: DataFrame) -> tuple[DataFrame, set[str]]:
    """Checkpoint the batch and return it with the set of partitions it affects."""
    checkpointed, partitions = checkpoint_and_measure(
        batch, F.collect_set(F.col(table.partition_by).cast("string"))
    )
    return checkpointed, set(partitions)
