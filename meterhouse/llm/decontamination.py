"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a span of words is its k-gram with the minimum hash. Identical spans have the same fingerprint
at the same offset, and adjacent spans usually share one. Document fingerprints are joined with benchmark
fingerprints, each match is expanded into candidate windows, and the candidates are verified by exact word
comparison. There are therefore no false negatives, and hash collisions can't cause false positives.

Items shorter than a window are winnowed with shorter spans, which are computed only if the benchmark has such items.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.corpus import (
    SMALL_BLOCK_BYTES,
    Columns,
    select_id_and_text,
    map_blocks,
    deduplicate_by_id,
    flatten_lists,
)
from meterhouse.llm.words import (
    UNPUNCTUATED,
    concat_ranges,
    rolling_hashes,
    split_words,
)
from meterhouse.operators.lineage import MAX_BROADCAST_BYTES, prepare_lookup, stash


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `hit_words` (positions), matched `item_ids` and `contaminated` flag.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. A word is a hit if it is part of a match
    with `window_size` consecutive words of a benchmark item, or with an entire shorter item. A document is
    contaminated if it has hits and they make up at least `min_percent` percent of its words.

    Null or empty text in either input has no words, and long text is not truncated. Duplicate items are listed once;
    items with a null ID produce hits but aren't listed. Null and duplicate document IDs are handled by
    `deduplicate_by_id`, and other columns are ignored. An empty corpus yields no rows; an empty benchmark, no hits.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    items_df = benchmark_df.select("item_id", F.col("text").cast("string"))
    schema = f"item_id {items_df.dtypes[0][1]}, phrase binary, length int, span int, key long, offset int"
    windows_df = stash(
        map_blocks(
            items_df,
            lambda block: _extract_benchmark_windows(block, window_size),
            schema,
        )
    )
    spans = sorted(
        row.span for row in windows_df.select("span").distinct().collect()
    ) or [window_size]

    doc_fingerprints_df = map_blocks(
        docs,
        lambda block: _compute_fingerprints(block, spans),
        "key long, place int, doc_id long",
        SMALL_BLOCK_BYTES,
    )
    item_fingerprints_df = windows_df.select("key", "offset", "length").distinct()
    matches_df = doc_fingerprints_df.join(
        prepare_lookup(item_fingerprints_df, max_broadcast_bytes), "key"
    )
    candidates_df = matches_df.groupBy("doc_id").agg(
        F.expr("collect_set(struct(place - offset AS start, length)) AS guesses")
    )
    candidate_docs_df = docs.join(
        prepare_lookup(candidates_df, max_broadcast_bytes), "doc_id"
    )
    candidate_windows_df = map_blocks(
        candidate_docs_df,
        _extract_candidate_windows,
        "doc_id long, phrase binary, start int, length int",
        SMALL_BLOCK_BYTES,
    )

    verified_df = (
        candidate_windows_df.groupBy("doc_id", "phrase")
        .agg(
            F.expr(
                "flatten(collect_list(sequence(start, start + length - 1))) AS places"
            )
        )
        .join(
            prepare_lookup(
                windows_df.select("phrase", "item_id").distinct(), max_broadcast_bytes
            ),
            "phrase",
        )
        .groupBy("doc_id")
        .agg(
            F.flatten(F.collect_set("places")).alias("places"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        map_blocks(docs, _count_words, "doc_id long, n_words long", SMALL_BLOCK_BYTES)
        .join(verified_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(sort_array(array_distinct(places)), array()) AS hit_words",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
        )
        .selectExpr(
            "*",
            f"size(hit_words) > 0 AND 100L * size(hit_words) >= {min_percent} * n_words AS contaminated",
        )
    )


def winnow(
    hashes: np.ndarray, starts: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the minimum k-gram hash in the `span` words from each start (rightmost on ties)."""
    k = (3 * span + 4) // 5
    kgram_hashes = rolling_hashes(hashes, k).view(np.int64)
    n_spans = max(len(hashes) - span + 1, 0)
    min_hashes = kgram_hashes[:n_spans]
    offsets = np.zeros(n_spans, np.int16)
    for offset in range(1, span - k + 1):
        shifted = kgram_hashes[offset : offset + n_spans]
        offsets = np.maximum(offsets, (shifted <= min_hashes) * np.int16(offset))
        min_hashes = np.minimum(min_hashes, shifted)
    return starts + offsets[starts], min_hashes[starts]


def _extract_benchmark_windows(block: pa.RecordBatch, window_size: int) -> Columns:
    """Extract each window and fingerprint its first `span` words, halving `span` from `window_size` until it fits."""
    words = split_words(block["text"], UNPUNCTUATED)
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_size + 1, words.counts > 0)
    )
    lengths = np.minimum(words.counts[words.rows[starts]], window_size)
    spans = np.full(len(starts), window_size)
    while (too_long := spans > lengths).any():
        spans[too_long] = (spans[too_long] + 1) // 2

    hashes = words.hashes()
    positions = np.zeros_like(starts)
    keys = np.zeros_like(starts)
    for span in np.unique(spans):
        positions[spans == span], keys[spans == span] = winnow(
            hashes, starts[spans == span], span
        )
    return {
        "item_id": block["item_id"].take(words.rows[starts]),
        "phrase": words.phrases(starts, lengths),
        "length": lengths,
        "span": spans,
        "key": keys,
        "offset": positions - starts,
    }


def _compute_fingerprints(block: pa.RecordBatch, spans: list[int]) -> Columns:
    words = split_words(block["text"], UNPUNCTUATED)
    hashes, fingerprints = words.hashes(), []
    for span in spans:
        positions, keys = winnow(hashes, words.run_starts(span), span)
        is_new = np.diff(positions, prepend=-1) != 0
        fingerprints.append((positions[is_new], keys[is_new]))
    positions, keys = map(np.concatenate, zip(*fingerprints))
    row_indices = words.rows[positions]
    return {
        "key": keys,
        "place": positions - words.bounds[row_indices],
        "doc_id": block["doc_id"].take(row_indices),
    }


def _extract_candidate_windows(block: pa.RecordBatch) -> Columns:
    """Extract the words of each candidate window, skipping windows that exceed the document's bounds."""
    words = split_words(block["text"], UNPUNCTUATED)
    row_indices, candidates = flatten_lists(block["guesses"])
    starts = candidates.field("start").to_numpy()
    lengths = candidates.field("length").to_numpy()
    in_bounds = (starts >= 0) & (starts + lengths <= words.counts[row_indices])
    row_indices = row_indices[in_bounds]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]
    phrases = words.phrases(words.bounds[row_indices] + starts, lengths)
    return {
        "doc_id": block["doc_id"].take(row_indices),
        "phrase": phrases,
        "start": starts,
        "length": lengths,
    }


def _count_words(block: pa.RecordBatch) -> Columns:
    return {
        "doc_id": block["doc_id"],
        "n_words": split_words(block["text"], UNPUNCTUATED).counts,
    }
