"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib

import pytest

from meterhouse.llm import jobs
from meterhouse.llm.substrings import difference_cover, remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_ids,
    random_text,
)


def assert_matches_brute_force(spark, texts, window=20, period=13):
    cleaned = collect_by_id(
        remove_repeated_substrings(make_docs_df(spark, texts), window, period)
    )
    expected = brute_force.remove_repeated_ngrams(texts, window)
    assert {
        doc_id: brute_force.words(row.text) for doc_id, row in cleaned.items()
    } == expected
    for doc_id, row in cleaned.items():
        assert (
            row.n_words
            == len(brute_force.words(texts[doc_id]))
            == row.n_removed + len(expected[doc_id])
        )
        assert row.n_removed or row.text == texts[doc_id]
    return cleaned


@pytest.mark.parametrize("period", [*range(1, 24), 32, 50, 64, 101])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


@pytest.mark.usefixtures("many_tasks")
def test_removes_window_length_duplicates_at_all_offsets_and_ignores_shorter_ones(
    spark,
):
    texts = []
    for case in range(2 * 13 * 13):
        passage = random_text(case, 20 - case // 169)
        offsets = case % 13, case // 13 % 13
        texts += [
            f"{f'lead{len(texts) + i} ' * offset}{passage} end{i}"
            for i, offset in enumerate(offsets)
        ]
    cleaned = assert_matches_brute_force(spark, assign_ids(texts))
    assert sum(row.n_removed for row in cleaned.values()) == 169 * 20


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("window", "period"), [(20, 13), (9, 7), (8, 8), (6, 1)])
def test_handles_overlapping_repeats_duplicates_and_edge_cases(spark, window, period):
    repetitive = [random_text(seed % 25, 90, vocabulary=2) for seed in range(40)]
    assert_matches_brute_force(
        spark,
        assign_ids([*EDGE_CASE_TEXTS, *repetitive, *EDGE_CASE_TEXTS]),
        window,
        period,
    )


def test_preserves_whitespace_of_retained_words(spark):
    passage = random_text(1, 20)
    cleaned = assert_matches_brute_force(
        spark, {1: passage, 2: f" Head\n\n{passage}\ntail  end\n"}
    )
    assert cleaned[2].text == " Head\n\ntail  end\n"


def test_job_hashes_retained_words(spark, data_dir, corpus):
    retained_words = brute_force.remove_repeated_ngrams(corpus, 20)
    digests = {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in retained_words.items()
    }
    assert {
        doc_id: row.kept_sha256
        for doc_id, row in collect_by_id(jobs.substring_dedup(spark, data_dir)).items()
    } == digests
