"""Tests for the suffix automaton against a brute-force search, and for license notice detection by match chaining."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import jobs
from meterhouse.llm.license_texts import LICENSE_NAMES, LICENSE_TEMPLATES
from meterhouse.llm.licenses import scan_licenses
from meterhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    make_docs_df,
    assign_ids,
    random_text,
)

MIT_GRANT = " ".join(
    next(text for label, text in LICENSE_TEMPLATES if label == "mit").split()
)


def reference_mentions(text):
    words = brute_force.unpunctuated_words(text)
    names = [(name.split(), label) for name, label in LICENSE_NAMES.items()]
    return [
        (label, i)
        for i in range(len(words))
        for name, label in names
        if words[i : i + len(name)] == name
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=4),
    st.lists(st.integers(0, 3), max_size=25),
)
def test_matching_statistics_and_occurrences_match_brute_force(sequences, query):
    def find_occurrences(pattern):
        ends = (
            (index, end)
            for index, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
        )
        return [
            (index, end)
            for index, end in ends
            if sequences[index][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(
        zip(*automaton.matching_statistics(query)), 1
    ):
        assert length == max(
            (n for n in range(1, end + 1) if find_occurrences(query[end - n : end])),
            default=0,
        )
        assert not length or sorted(automaton.places(state)) == find_occurrences(
            query[end - length : end]
        )


def test_finds_all_license_mentions(spark):
    mention_texts = [
        "CC-BY cc by\nCc_By",
        "mit",
        "license",
        "gnu gnu general public license apache license",
        "ümit license",
    ]
    texts = assign_ids(
        [*EDGE_CASE_TEXTS, *mention_texts, *(text for _, text in LICENSE_TEMPLATES)]
    )
    for doc_id, row in collect_by_id(
        scan_licenses(make_docs_df(spark, texts, parts=1))
    ).items():
        assert list(map(tuple, row.mentions)) == reference_mentions(texts[doc_id])
        assert row.n_words == len(brute_force.unpunctuated_words(texts[doc_id]))


def test_distinguishes_similar_license_templates(spark):
    texts = {
        doc_id: f"{random_text(doc_id, 7)} {text} {random_text(1, 5)}"
        for doc_id, (_, text) in enumerate(LICENSE_TEMPLATES)
    }
    for doc_id, row in collect_by_id(scan_licenses(make_docs_df(spark, texts))).items():
        assert list(map(tuple, row.notices)) == [
            (LICENSE_TEMPLATES[doc_id][0], 7, row.n_words - 5, 1.0)
        ]


def test_match_chaining_tolerates_edits_but_not_reordering_or_large_gaps(spark):
    fragments = [
        " ".join(MIT_GRANT.split()[start : start + 8]) for start in range(0, 88, 8)
    ]
    texts = {
        1: replace_random_words(MIT_GRANT, 1, 6),
        2: f" {random_text(1, 10)} ".join(fragments),
        3: f"{MIT_GRANT} {random_text(1, 3)} {MIT_GRANT}",
        4: " ".join(fragments[::-1]),
        5: f" {random_text(1, 40)} ".join(fragments),
        6: "Apache License, Version 1.1",
    }
    results = collect_by_id(scan_licenses(make_docs_df(spark, texts)))
    labels = {
        doc_id: [notice.label for notice in row.notices]
        for doc_id, row in results.items()
        if row.notices
    }
    assert labels == {1: ["mit"], 2: ["mit"], 3: ["mit", "mit"]}
    assert 0.8 < results[1].score < 1 and results[4].score == 0


def test_finds_short_template_within_partial_match_of_longer_template(spark):
    (row,) = scan_licenses(
        make_docs_df(
            spark, {1: "Licensed under the Apache License, Version 2.0 (the end)."}
        )
    ).collect()
    assert list(map(tuple, row.notices)) == [("apache-2.0", 3, 8, 1.0)]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(make_docs_df(spark, {}), templates=[("empty", "...")])


def test_license_labels_job_aggregates_mentions(spark, data_dir, corpus):
    results = collect_by_id(jobs.license_labels(spark, data_dir))
    assert results.keys() == corpus.keys()
    for doc_id, row in results.items():
        mentions = reference_mentions(corpus[doc_id])
        starts = [start for _, start in mentions]
        labels = {label for label, _ in mentions}
        assert row[2:6] == (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
