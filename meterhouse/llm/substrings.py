"""Corpus-wide substring deduplication, using anchors sampled with a difference cover.

A difference cover modulo a period is a set of residues such that any two positions can be shifted into it by a common
offset smaller than the period. Any two identical windows therefore share an anchor of `window - period + 1` words
that starts on the cover in both texts. Only these anchors are hashed and compared across the corpus. Each repeated
anchor is then extended to the full windows that contain it, which are compared by 128-bit hashes.

Duplicates within a block of texts are resolved locally, so each hash key gets one row per block no matter how many
documents share the passage, and occurrences are never compared pairwise.
"""

from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.corpus import (
    Columns,
    find_duplicate_keys,
    select_id_and_text,
    map_blocks,
    deduplicate_by_id,
    flatten_lists,
)
from meterhouse.llm.words import (
    PRESERVE_CASE,
    WordBatch,
    binary_array,
    covered,
    lengths_to_offsets,
    rolling_hashes,
    split_words,
    text_bytes,
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove repeated passages and return `doc_id`, `n_words`, `n_removed` and the remaining `text` per document.

    A word and its trailing whitespace are removed if it is part of `window` consecutive words that also occur earlier:
    in a document with a smaller id, or earlier in the same document. The first of identical texts is therefore kept.
    Null texts stay null, texts shorter than a window are unchanged, and long texts are searched in full. Null and
    duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window.")
    cover = difference_cover(period)
    docs = _flag_duplicate_texts(deduplicate_by_id(select_id_and_text(docs)))
    unique_docs = docs.filter("NOT is_copy").select("doc_id", "text")

    # Which occurrence keeps its key depends on block boundaries. Sorting keeps them deterministic across task retries.
    anchors = map_blocks(
        unique_docs.sortWithinPartitions("doc_id"),
        lambda block: _extract_anchors(block, window - period + 1, period, cover),
        "key long, start int, doc_id long, repeats boolean",
    )
    repeated_anchors = _collect_starts_by_document(
        anchors, F.count("*").over(Window.partitionBy("key")) > 1
    )
    windows = map_blocks(
        unique_docs.join(repeated_anchors, "doc_id").sortWithinPartitions("doc_id"),
        lambda block: _extract_anchor_windows(block, window, period),
        "key long, check long, start int, doc_id long, repeats boolean",
    )
    in_corpus_order = Window.partitionBy("key", "check").orderBy("doc_id", "start")
    duplicate_windows = _collect_starts_by_document(
        windows, F.row_number().over(in_corpus_order) > 1
    )
    return map_blocks(
        docs.join(duplicate_windows, "doc_id", "left"),
        lambda block: _remove_repeated_windows(block, window),
        "doc_id long, n_words long, n_removed long, text string",
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo `period`: minimal for small periods, else of size about `2 * sqrt(period)`."""
    if period > 31:
        step = int(np.ceil(np.sqrt(period)))
        return tuple(
            sorted(
                {
                    *range(step),
                    *(step * multiple % period for multiple in range(1, step + 1)),
                }
            )
        )
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _flag_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Flag exact duplicates of a text with a smaller id. All their windows occur earlier, so they can skip the search.

    The texts are repartitioned by id once here, and every later join reuses that shuffle.
    """
    digests = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    duplicates = (
        digests.join(find_duplicate_keys(digests, "digest"), "digest")
        .filter("doc_id > first")
        .drop("digest")
    )
    flagged = docs.repartition("doc_id").join(duplicates, "doc_id", "left")
    return flagged.select("doc_id", "text", F.col("first").isNotNull().alias("is_copy"))


def _collect_starts_by_document(
    ngrams: DataFrame, repeats_across_blocks: Column
) -> DataFrame:
    repeated = ngrams.withColumn(
        "repeats", F.col("repeats") | repeats_across_blocks
    ).filter("repeats")
    return (
        repeated.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _extract_anchors(
    block: pa.RecordBatch, anchor_length: int, period: int, cover: tuple[int, ...]
) -> Columns:
    """Extract a block's anchors. Identical anchors are all flagged as repeats, and only one keeps its hash as its key."""
    words = split_words(block["text"], PRESERVE_CASE)
    starts = words.run_starts(anchor_length)
    starts = starts[np.isin(np.arange(period), cover)[words.positions[starts] % period]]
    keys = rolling_hashes(words.hashes(), anchor_length)[starts].view(np.int64)
    doc_ids = block["doc_id"].to_numpy()[words.rows[starts]]

    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return {
        "key": np.where(is_first, keys, doc_ids),
        "start": words.positions[starts],
        "doc_id": doc_ids,
        "repeats": np.bincount(codes)[codes] > 1,
    }


def _extract_anchor_windows(block: pa.RecordBatch, window: int, period: int) -> Columns:
    """Extract windows containing a repeated anchor. First occurrences keep their hash; the rest are flagged as repeats."""
    words = split_words(block["text"], PRESERVE_CASE)
    anchors, starts = _flatten_window_starts(block, words), words.run_starts(window)
    earliest_starts = anchors - np.minimum(words.positions[anchors], period - 1)
    starts = starts[covered(len(words.values), earliest_starts, anchors + 1)[starts]]
    keys, checksums = (
        rolling_hashes(words.hashes(seed), window)[starts].view(np.int64)
        for seed in (1, 2)
    )
    doc_ids = block["doc_id"].to_numpy()[words.rows[starts]]

    order = np.lexsort((doc_ids, checksums, keys))
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[order[1:]] = (np.diff(keys[order]) == 0) & (
        np.diff(checksums[order]) == 0
    )
    return {
        "key": np.where(is_duplicate, doc_ids, keys),
        "check": np.where(is_duplicate, 0, checksums),
        "start": words.positions[starts],
        "doc_id": doc_ids,
        "repeats": is_duplicate,
    }


def _remove_repeated_windows(block: pa.RecordBatch, window: int) -> Columns:
    words = split_words(block["text"], PRESERVE_CASE)
    starts = _flatten_window_starts(block, words)
    is_long_duplicate = block["is_copy"].to_numpy(False) & (words.counts >= window)
    removed = np.flatnonzero(
        covered(len(words.values), starts, starts + window)
        | is_long_duplicate[words.rows]
    )

    data, text_starts = text_bytes(block["text"])
    rows = words.rows[removed]
    byte_starts = words.byte_starts[removed]
    byte_ends = np.minimum(
        np.append(words.byte_starts, len(data))[removed + 1], text_starts[rows + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = np.diff(text_starts) - np.bincount(
        rows, byte_ends - byte_starts, len(block)
    ).astype(np.int64)
    deduplicated_texts = binary_array(data[keep_mask], lengths_to_offsets(sizes)).view(
        pa.large_string()
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(rows, minlength=len(block)),
        "text": pc.if_else(block["text"].is_valid(), deduplicated_texts, None),
    }


def _flatten_window_starts(block: pa.RecordBatch, words: WordBatch) -> np.ndarray:
    rows, starts = flatten_lists(block["starts"])
    return words.bounds[rows] + starts.to_numpy()
