"""Per-document sums of key weights, for weight tables that grow with the corpus.

Keys such as words are heavily skewed, so the join is split in two. Keys that reach a minimum share of all occurrences
are broadcast, up to a size limit, and joined map-side. The remaining keys use a shuffle join, which therefore handles
a small fraction of the occurrences and no hot keys. The choice of threshold does not affect the result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.corpus import Columns, map_blocks
from meterhouse.llm.hashes import HashIndex
from meterhouse.llm.words import combine_hashes, index_in
from meterhouse.operators.lineage import MAX_BROADCAST_BYTES, size_in_bytes

# Rarer keys aren't worth broadcasting. The threshold is relative, so roughly the same fraction of a corpus is shuffled
# regardless of its size.
_MIN_BROADCAST_SHARE = 1e-7


class KeyOccurrences(NamedTuple):
    """Key occurrences in a batch: occurrence `i` is `keys[codes[i]]` in document `rows[i]`. `keys` are distinct."""

    keys: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    measures: Mapping[str, np.ndarray]


class _BroadcastLookup:
    """Lookup over the broadcast `rows`. Integer keys are indexed once to avoid scanning them for every batch."""

    def __init__(self, rows: pa.Table) -> None:
        self._index = (
            HashIndex(_hash_integers(rows["key"]))
            if rows["key"].type == pa.int64()
            else None
        )
        self.rows = rows.drop_columns("key") if self._index else rows

    def match(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up distinct `keys` and return the indices of the matches in `keys` and in the lookup table."""
        if self._index:
            row_indices = self._index.find(_hash_integers(keys))
            key_indices = np.flatnonzero(row_indices >= 0)
            return key_indices, row_indices[key_indices]
        key_indices = index_in(self.rows["key"].combine_chunks().cast(keys.type), keys)
        row_indices = np.flatnonzero(key_indices >= 0)
        return key_indices[row_indices], row_indices


def weighted_sums(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    weights_df: DataFrame,
    measures: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Sum frequency times weight over the keys of each `doc_id`, and include the `measures` from `extract_keys`.

    `weights_df` has a unique `key`, its occurrence count in `uses`, and the weight columns. Missing keys have weight 0.
    """
    weight_cols = [name for name in weights_df.columns if name not in ("key", "uses")]
    is_frequent = build_broadcast_filter(weights_df, max_broadcast_bytes)
    broadcast = docs.sparkSession.sparkContext.broadcast
    lookup = broadcast(
        _BroadcastLookup(
            weights_df.filter(is_frequent).drop("uses").toArrow().combine_chunks()
        )
    )

    def join_batch(batch: pa.RecordBatch) -> Columns:
        return _join_broadcast_weights(
            batch["doc_id"], extract_keys(batch), lookup.value, weight_cols, measures
        )

    schema = f"doc_id long, key {dict(weights_df.dtypes)['key']}, frequency int, settled array<double>"
    joined = map_blocks(docs, join_batch, schema).join(
        weights_df.filter(~is_frequent), "key", "left"
    )
    terms = {
        **{name: f"frequency * CAST({name} AS double)" for name in weight_cols},
        **dict.fromkeys(measures, "0D"),
    }
    sums = [
        F.expr(f"sum(coalesce(settled[{i}], {term})) AS {name}")
        for i, (name, term) in enumerate(terms.items())
    ]
    return (
        joined.filter(f"settled IS NOT NULL OR {weight_cols[0]} IS NOT NULL")
        .groupBy("doc_id")
        .agg(*sums)
    )


def build_broadcast_filter(weights_df: DataFrame, max_bytes: int) -> Column:
    """Build a predicate for the rows to broadcast, estimating their size from a histogram of at most 256 buckets."""
    bucket = F.floor(4 * F.log2("uses"))
    histogram = (
        weights_df.groupBy(bucket)
        .agg(size_in_bytes(weights_df.drop("uses")), F.sum("uses"))
        .collect()
    )
    buckets, sizes, counts = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    cutoff_bucket = int(buckets[np.cumsum(sizes) > max_bytes].max(initial=-1))
    return (bucket > cutoff_bucket) & (
        F.col("uses") >= _MIN_BROADCAST_SHARE * int(counts.sum())
    )


def _hash_integers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Map integers to uniformly distributed, collision-free hashes."""
    return combine_hashes(
        np.uint64(0), values.cast(pa.int64()).to_numpy().view(np.uint64)
    )


def _join_broadcast_weights(
    doc_ids: pa.Array,
    batch: KeyOccurrences,
    lookup: _BroadcastLookup,
    weight_cols: Sequence[str],
    measures: Sequence[str],
) -> Columns:
    """Return one row per document with its partial sums in `settled`, then one per document and non-broadcast key."""
    matched_codes, lookup_rows = lookup.match(batch.keys)

    def map_to_occurrences(values: np.ndarray) -> np.ndarray:
        values_by_code = np.zeros(len(batch.keys), values.dtype)
        values_by_code[matched_codes] = values
        return values_by_code.take(batch.codes)

    terms = (
        map_to_occurrences(lookup.rows[name].to_numpy().take(lookup_rows))
        for name in weight_cols
    )
    sums = [np.bincount(batch.rows, term, len(doc_ids)) for term in terms]
    partial_sums = pa.array(
        np.column_stack(sums + [batch.measures[name] for name in measures])
        .astype(float)
        .tolist()
    )
    misses = np.flatnonzero(~map_to_occurrences(np.ones(len(matched_codes), bool)))
    pairs, frequencies = np.unique(
        batch.rows[misses].astype(np.int64) << 32 | batch.codes[misses],
        return_counts=True,
    )
    # Partial-sum rows have frequency 0, so any join key works; using the document ID avoids skew.
    return {
        "doc_id": pa.concat_arrays([doc_ids, doc_ids.take(pairs >> 32)]),
        "key": pa.concat_arrays(
            [doc_ids.cast(batch.keys.type), batch.keys.take(pairs & 0xFFFFFFFF)]
        ),
        "frequency": np.concatenate([np.zeros(len(doc_ids), np.int64), frequencies]),
        "settled": pa.concat_arrays(
            [partial_sums, pa.nulls(len(pairs), partial_sums.type)]
        ),
    }
