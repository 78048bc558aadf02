"""Tests that token counts match encoding each full text directly with the tokenizer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.llm import jobs
from meterhouse.llm.token_counts import count_tokens, pre_tokens
from meterhouse.llm.tokenizing import encode_strings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_ids,
    random_text,
)

FRAGMENTS = [
    *" \n\t.,'!a1Zéß×漢  　\u0085́\x1c",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_pre_tokens_matches_encoding_full_text(tokenizer, texts):
    pre_tokenized = pre_tokens(pa.array(texts), tokenizer)
    token_ids = encode_strings(tokenizer, pre_tokenized.keys)
    for i, text in enumerate(texts):
        assert (
            token_ids.take(pre_tokenized.codes[pre_tokenized.rows == i])
            .flatten()
            .to_pylist()
            == tokenizer.encode(text).ids
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 10**7])
def test_counts_are_independent_of_broadcast_threshold(
    spark, tokenizer, byte_tokenizer, broadcast_bytes
):
    texts = {
        **assign_ids([*EDGE_CASE_TEXTS, random_text(1, 3000, vocabulary=300)]),
        12: "12 13",
        13: "12",
    }
    rows_by_id = collect_by_id(
        count_tokens(make_docs_df(spark, texts), byte_tokenizer, broadcast_bytes)
    )
    expected = {
        doc_id: (len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row.n_bytes, row.n_tokens) for doc_id, row in rows_by_id.items()
    } == expected


def test_job_counts_tokens_for_entire_corpus(spark, data_dir, corpus, tokenizer):
    rows_by_id = collect_by_id(jobs.token_counts(spark, data_dir))
    expected_counts = map(
        len, tokenizer.encode_batch([text or "" for text in corpus.values()])
    )
    assert {
        doc_id: (row.n_tokens, row.over_limit) for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (n_tokens, n_tokens > 512)
        for doc_id, n_tokens in zip(corpus, expected_counts)
    }


def test_rejects_normalizing_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_docs_df(spark, {}), word_tokenizer)
