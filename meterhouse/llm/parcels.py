"""Shuffle utilities for per-token tables of 64-bit values, which have too many entries for one Spark row each.

A table is a `uint64` array of shape (fields, entries). A task's entries for one bucket are shuffled as a single
compressed row, called a packed block. Packing is lossless, and small values take about two bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm.corpus import Columns, map_batches
from meterhouse.llm.words import lengths_to_offsets

PACKED_BLOCK_SCHEMA = "bucket int, kind int, width int, length int, parts array<binary>"

Tables = Iterator[tuple[int, np.ndarray]]

# Sentinel for a value that doesn't fit in three bytes. The full value is stored separately.
_OVERFLOW_MARKER = 2**24 - 1
# One codec per part of a packed block. Low bytes are nearly random, so a stronger codec would gain little on them.
_CODECS = tuple(map(pa.Codec, ("lz4_raw", "zstd", "zstd", "zstd")))
_ENTRIES_PER_BATCH = 2**17
# Small enough that entries stay in the CPU cache between being generated and being packed.
_CACHE_BLOCK_ENTRIES = 2**14


def partition_table(kind: int, table: np.ndarray, buckets: np.ndarray | int) -> Columns:
    """Partition a table into one packed block per bucket. `kind` distinguishes tables that share a bucket."""
    return partition_table_lazily(
        kind,
        lambda idx: table.take(idx, axis=1),
        np.broadcast_to(buckets, table.shape[1]),
    )


def partition_table_lazily(
    kind: int, get_entries: Callable[[np.ndarray], np.ndarray], buckets: np.ndarray
) -> Columns:
    """Like `partition_table`, without materialising the whole table: `get_entries` builds a few buckets at a time."""
    sizes = np.bincount(buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(len(sizes))), kind="stable")
    nonempty_buckets = np.flatnonzero(sizes)
    bounds = lengths_to_offsets(sizes[nonempty_buckets])
    width = 0
    parts = []
    _, chunk_starts = np.unique(bounds[:-1] // _CACHE_BLOCK_ENTRIES, return_index=True)
    for first, last in pairwise([*chunk_starts, len(nonempty_buckets)]):
        table, offsets = (
            get_entries(order[bounds[first] : bounds[last]]),
            bounds[first : last + 1] - bounds[first],
        )
        width = len(table)
        parts += [
            _pack_table(table[:, start:stop]) for start, stop in pairwise(offsets)
        ]
    return {
        "bucket": nonempty_buckets,
        "kind": np.full(len(nonempty_buckets), kind),
        "width": np.full(len(nonempty_buckets), width),
        "length": sizes[nonempty_buckets],
        "parts": parts,
    }


def map_buckets(
    packed_blocks: DataFrame,
    func: Callable[[int, Tables], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each bucket and its tables. Tables arrive in ascending `kind` order, in chunks if large."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        for bucket, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("bucket")
        ):
            for columns in func(bucket, _unpack_tables(rows)):
                yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return map_batches(
        packed_blocks.repartition("bucket").sortWithinPartitions("bucket", "kind"),
        process_partition,
        schema,
    )


def coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small tables into larger batches to amortise Python overhead."""
    pending, n_entries = [], 0
    for table in tables:
        pending.append(table)
        n_entries += table.shape[1]
        if n_entries >= _ENTRIES_PER_BATCH:
            batch = np.hstack(pending)
            pending = []
            n_entries = 0
            yield batch
    if pending:
        yield np.hstack(pending)


def _unpack_tables(packed_blocks: Iterator[dict]) -> Tables:
    for kind, rows in groupby(packed_blocks, itemgetter("kind")):
        for table in coalesce_tables(
            _unpack_table(row["parts"], row["width"], row["length"]) for row in rows
        ):
            yield kind, table


def _pack_table(table: np.ndarray) -> list[bytes]:
    """Split the values into three byte planes plus the overflow values, and compress each part separately."""
    values = table.ravel()
    clipped = np.minimum(values, _OVERFLOW_MARKER).astype(np.uint32)
    parts = [
        *((clipped >> shift).astype(np.uint8) for shift in (0, 8, 16)),
        values.compress(clipped == _OVERFLOW_MARKER),
    ]
    return [codec.compress(part, asbytes=True) for codec, part in zip(_CODECS, parts)]


def _unpack_table(parts: list[bytes], width: int, length: int) -> np.ndarray:
    clipped = np.zeros(width * length, np.uint32)
    for plane in (2, 1, 0):
        clipped <<= 8
        clipped |= np.frombuffer(
            _CODECS[plane].decompress(parts[plane], len(clipped)), np.uint8
        )
    values = clipped.astype(np.uint64)
    overflow_indices = np.flatnonzero(clipped == _OVERFLOW_MARKER)
    values[overflow_indices] = np.frombuffer(
        _CODECS[3].decompress(parts[3], 8 * len(overflow_indices)), np.uint64
    )
    return values.reshape(width, length)
