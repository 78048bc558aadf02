"""Tests for sequence packing: token ID round trips and efficiency gains from local search."""

import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from meterhouse.llm import jobs
from meterhouse.llm.bin_search import best_fit_decreasing, improve_by_swaps
from meterhouse.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from meterhouse.llm.tokenizing import TextEncoder
from tests.llm.samples import EDGE_CASE_TEXTS, make_docs_df, assign_ids, random_text


def assert_contiguous_packing(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_swaps_preserve_pieces_and_never_decrease_sum_of_squared_loads(sizes):
    def compute_loads(bins):
        return np.array([sum(sizes[piece] for piece in pieces) for pieces in bins])

    initial = best_fit_decreasing(sizes, 40)
    improved = improve_by_swaps(initial, sizes, 40)
    assert sorted(sum(improved, [])) == list(range(len(sizes)))
    assert all(0 < load <= 40 for load in compute_loads(improved))
    assert (
        len(improved) <= len(initial)
        and (compute_loads(improved) ** 2).sum() >= (compute_loads(initial) ** 2).sum()
    )


def test_swaps_eliminate_most_excess_bins_from_best_fit():
    sizes = random.Random(1).choices(range(300, 900), k=3000)
    initial = best_fit_decreasing(sizes, 2048)
    lower_bound = sum(sizes) / 2048
    assert (
        len(improve_by_swaps(initial, sizes, 2048)) - lower_bound
        < (len(initial) - lower_bound) / 2
    )


@pytest.mark.parametrize("name", ["word_tokenizer", "byte_tokenizer"])
def test_encoder_matches_tokenizer_with_cold_and_warm_cache(request, name):
    tokenizer = Tokenizer.from_file(request.getfixturevalue(name))
    encoder = TextEncoder(tokenizer)
    for texts in (EDGE_CASE_TEXTS[:8], EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[:2]):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_encoder_memory_stays_bounded_with_many_distinct_words():
    tokenizer = Tokenizer(WordLevel({"unknown": 0}, "unknown"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    encoder = TextEncoder(tokenizer)
    baseline_bytes = pa.total_allocated_bytes()
    for block in range(32):
        # Each block is 1 MiB of synthetic words, all unique across blocks.
        token_ids, _ = encoder.encode(
            pa.array([f"{block}-{i}".ljust(1024, "x") for i in range(1024)])
        )
        assert len(token_ids) == 1024
        assert pa.total_allocated_bytes() - baseline_bytes < 20 * 2**20


@pytest.mark.parametrize("memo_bytes", [0, 2000, 2**20])
def test_cache_eviction_does_not_change_token_ids(word_tokenizer, memo_bytes):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoder = TextEncoder(tokenizer, memo_bytes)
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        *([random_text(seed, 30), f"the {seed}"] for seed in range(80)),
        [""],
        EDGE_CASE_TEXTS,
    ):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_full_cache_retains_frequent_words_and_admits_new_ones(word_tokenizer):
    tokenizer = Mock(wraps=Tokenizer.from_file(word_tokenizer))
    encoder = TextEncoder(tokenizer, 4000)
    for block in range(60):
        frequent_words = "early" if block < 30 else "early late"
        encoder.encode(pa.array([frequent_words, *(f"{block}x{i}" for i in range(10))]))
    encode_counts = Counter(
        word for call in tokenizer.encode.call_args_list for word in call.args[0]
    )
    assert encode_counts["early"] == 1 and encode_counts["late"] in (1, 2)


def test_packed_sequences_round_trip_document_token_ids(spark, word_tokenizer):
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            "a " * 63,
            "a " * 64,
            *(random_text(seed, seed) for seed in range(60)),
        ]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(make_docs_df(spark, texts), word_tokenizer, 64),
        64,
        shard_pieces=25,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("piece").collect()
    restored = defaultdict(list)
    for row in rows:
        assert row.start == 64 * row.piece == len(restored[row.doc_id])
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(word_tokenizer)
    assert restored == {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in texts.items()
    }
    assert assert_contiguous_packing(rows, 64) == len(sequences)


def test_leftover_bins_are_repacked_across_shards(spark):
    pieces_df = spark.range(1000).selectExpr(
        "id AS doc_id", "0 AS piece", "1L AS length", "'x' AS shard", "7 AS offset"
    )
    rows = pack_pieces(pieces_df, 100, shard_pieces=30).collect()
    assert assert_contiguous_packing(rows, 100) == 10 and {
        row.shard for row in rows
    } == {"x"}


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 65), (2, 0, None), (3, 0, 64)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 64)


def test_job_sequence_count_is_within_one_percent_of_lower_bound(
    spark, data_dir, corpus, word_tokenizer
):
    encodings = Tokenizer.from_file(word_tokenizer).encode_batch(
        [text or "" for text in corpus.values()]
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(corpus, encodings)
    }
    rows = jobs.packed_pieces(spark, data_dir).collect()
    n_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start : row.start + 2048])
        for row in rows
    )
    assert sum(row.length for row in rows) == n_tokens
    assert assert_contiguous_packing(rows, 2048) <= 1.01 * n_tokens / 2048 + 1
