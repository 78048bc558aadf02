"""Tests for line chunk deduplication against a sequential reference implementation."""

import random

import pytest
import xxhash

from meterhouse.llm import jobs, line_chunks
from meterhouse.llm.line_chunks import remove_repeated_chunks
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_ids,
    random_text,
)

SPARK_HASH_SEED = 42


def reference_chunks(lines):
    hashes = [xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in lines]
    unsigned_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64
        for prev, curr in zip([0, *hashes], hashes)
    ]
    rolling_hashes = [(value + 2**63) % 2**64 for value in unsigned_hashes]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    return [
        tuple(lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def reference_deduplicate_chunks(texts):
    seen, deduplicated = set(), dict.fromkeys(texts)
    for doc_id in sorted(doc_id for doc_id in texts if texts[doc_id] is not None):
        lines = []
        for chunk in reference_chunks(texts[doc_id].split("\n")):
            if (
                chunk not in seen
                or sum(bool(brute_force.words(line)) for line in chunk) < 2
            ):
                lines += chunk
            seen.add(chunk)
        deduplicated[doc_id] = "\n".join(lines)
    return deduplicated


def collect_texts(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def random_lines(seed, n_lines):
    return [random_text(1000 * seed + index, 6) for index in range(n_lines)]


@pytest.fixture
def repetitive():
    choices = ["menu", "home", "Home", "", " ", "more\r"]
    return assign_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *(
                "\n".join(random.Random(seed).choices(choices, k=seed))
                for seed in range(70)
            ),
        ]
    )


@pytest.mark.usefixtures("many_tasks")
def test_keeps_first_occurrence_of_duplicate_chunks(spark, repetitive):
    assert (
        collect_texts(remove_repeated_chunks(make_docs_df(spark, repetitive)))
        == reference_deduplicate_chunks(repetitive)
        != repetitive
    )


def test_compares_chunk_bytes_when_all_hashes_collide(spark, repetitive, monkeypatch):
    original_stash = line_chunks.stash
    monkeypatch.setattr(
        line_chunks,
        "stash",
        lambda df: original_stash(df.withColumn("hash", df.hash * 0)),
    )
    assert collect_texts(
        remove_repeated_chunks(make_docs_df(spark, repetitive))
    ) == reference_deduplicate_chunks(repetitive)


def test_removes_duplicate_passage_at_any_offset_and_preserves_other_lines(spark):
    passage = random_lines(99, 40)
    context_lines = {
        doc_id: (
            random_lines(doc_id, doc_id),
            ["a line that all have", *random_lines(50 + doc_id, 3)],
        )
        for doc_id in range(12)
    }
    texts = {
        doc_id: "\n".join([*before, *passage, *after[::-1]])
        for doc_id, (before, after) in context_lines.items()
    }
    results = collect_by_id(remove_repeated_chunks(make_docs_df(spark, texts)))
    assert results.pop(0).text == texts[0]
    for doc_id, row in results.items():
        assert 30 <= row.n_removed_lines == row.n_lines - len(row.text.split("\n"))
        assert {*context_lines[doc_id][0], *context_lines[doc_id][1]} <= set(
            row.text.split("\n")
        )


def test_line_dedup_job_matches_reference_without_python_udfs(spark, data_dir, corpus):
    deduplicated_df = jobs.line_dedup(spark, data_dir)
    assert collect_texts(deduplicated_df) == reference_deduplicate_chunks(corpus)
    assert not any(
        node in deduplicated_df._jdf.queryExecution().toString()
        for node in ("Python", "Arrow")
    )
