"""Tests for winnowing against a brute-force search for every n-gram of every benchmark item."""

import pyarrow as pa
import pytest

from meterhouse.llm.decontamination import find_contamination, winnow
from meterhouse.llm.words import UNPUNCTUATED, split_words
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_ids,
    random_text,
)


def assert_matches_brute_force(spark, texts, items, **options):
    results = collect_by_id(
        find_contamination(
            make_docs_df(spark, texts), make_docs_df(spark, items, "item_id"), **options
        )
    )
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        assert (row.hit_words, row.item_ids) == brute_force.find_benchmark_matches(
            texts[doc_id], items
        )
        assert row.n_words == len(brute_force.unpunctuated_words(texts[doc_id]))
        assert row.contaminated == (
            bool(row.hit_words) and 20 * len(row.hit_words) >= row.n_words
        )
    return results


def test_fingerprint_density_is_about_two_sevenths():
    words = split_words(pa.array([random_text(1, 20_000)]), UNPUNCTUATED)
    positions, _ = winnow(words.hashes(), words.run_starts(13), 13)
    assert len(set(positions)) / 20_000 == pytest.approx(2 / 7, abs=0.01)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_finds_items_of_any_length_at_any_position(spark, broadcast_bytes):
    items = [(length, random_text(length, length)) for length in range(1, 31)]
    full_texts = [
        f"{random_text(100 + item_id, item_id % 7)} {text.upper().replace(' ', ', ')}! The end."
        for item_id, text in items
    ]
    truncated_texts = [" ".join(text.split()[1:13]) for _, text in items]
    edge_case_items = [(40, None), (41, "?!"), (42, "la " * 13), (43, "É é")]
    edge_case_items += [items[20], (44, items[14][1]), (None, items[6][1])]
    texts = assign_ids([*EDGE_CASE_TEXTS, *full_texts, *truncated_texts])
    assert_matches_brute_force(
        spark, texts, items + edge_case_items, max_broadcast_bytes=broadcast_bytes
    )


def test_ngram_hash_ties_do_not_drop_matches(spark):
    items = [(seed, random_text(seed, 4 + seed, vocabulary=2)) for seed in range(25)]
    assert_matches_brute_force(
        spark,
        assign_ids(random_text(50 + seed, 500, vocabulary=2) for seed in range(12)),
        items,
    )


def test_contamination_threshold_is_five_percent_and_windows_do_not_span_documents(
    spark,
):
    item = random_text(1, 13)
    texts = {
        1: f"{item} {random_text(2, 247)}",
        2: f"{item} {random_text(2, 248)}",
        3: item[:29],
        4: item[30:],
    }
    results = assert_matches_brute_force(spark, texts, [(1, item)])
    assert [doc_id for doc_id, row in results.items() if row.contaminated] == [1]


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, assign_ids(EDGE_CASE_TEXTS), [])
