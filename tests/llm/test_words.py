"""Tests for splitting text blocks into words and deduplicating documents by ID."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.corpus import BLOCK_BYTES, map_blocks, deduplicate_by_id
from meterhouse.llm.words import (
    PRESERVE_CASE,
    LOWER_CASE,
    UNPUNCTUATED,
    rolling_hashes,
    split_words,
)
from tests.llm import brute_force
from tests.llm.samples import make_docs_df

SPLITTERS = {
    PRESERVE_CASE: brute_force.words,
    LOWER_CASE: lambda text: brute_force.words(brute_force.lower(text)),
    UNPUNCTUATED: brute_force.unpunctuated_words,
}


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB1 \n\x0b_É \x00😀"), max_size=6),
    st.sampled_from(list(SPLITTERS)),
)
def test_split_words_matches_reference_regex(texts, normalization):
    result = split_words(
        pa.array(["not in the slice", *texts], pa.string())[1:], normalization
    )
    words = [word.decode() for word in result.values.to_pylist()]
    words_by_text = [
        words[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ]
    assert words_by_text == [SPLITTERS[normalization](text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=80), st.integers(1, 21))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(tokens, ngram_size):
    hashes = rolling_hashes(
        split_words(pa.array([" ".join(tokens)]), PRESERVE_CASE).hashes(), ngram_size
    )
    ngrams = brute_force.ngrams(tokens, ngram_size)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(np.unique(hashes))
    )


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "b", 3),
        (1, None, 4),
        (2, None, 5),
        (2, None, 5),
        (None, "c", 6),
        (3, "", 7),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, row int"
    ).withColumnRenamed("row", "count")
    assert sorted(map(tuple, deduplicate_by_id(docs_df).collect())) == [
        (1, "b", 3),
        (2, None, 5),
        (3, "", 7),
    ]


def test_map_blocks_bounds_block_size_without_splitting_texts(spark):
    sizes = [BLOCK_BYTES // 3] * 7 + [2 * BLOCK_BYTES]
    docs_df = make_docs_df(
        spark, dict(enumerate("x" * size for size in sizes)), parts=1
    )
    blocks_df = map_blocks(
        docs_df,
        lambda block: {"sizes": [list(map(len, block["text"].to_pylist()))]},
        "sizes array<int>",
    )
    sizes_by_block = [row.sizes for row in blocks_df.collect()]
    assert sorted(sum(sizes_by_block, [])) == sizes
    assert all(
        sum(text_sizes) - max(text_sizes) <= BLOCK_BYTES
        for text_sizes in sizes_by_block
    )
