"""Tests for PII detection: rule-based spans against reference regexes, plus the labelers and the classifier.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import jobs
from meterhouse.llm.label_model import fit_label_model, fit_logistic
from meterhouse.llm.pii import find_personal_data, fit_span_model, label_candidates
from meterhouse.llm.pii_labelers import BASE_PII_KINDS, find_candidates
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_docs_df, assign_ids

# Maps each text to the (kind, value) of its only PII span, or None if it contains no PII.
CASES = {
    "😀 write to ada.99@mail.example.com today": ("email", "ada.99@mail.example.com"),
    "contact: ada [at] example [dot] org": ("email", "ada [at] example [dot] org"),
    "seen from 192.0.2.17 twice": ("ip", "192.0.2.17"),
    "paid by 4111 1111 1111 1111, thanks": ("card", "4111 1111 1111 1111"),
    "my card is 4929-0153-7722-8106 I think": ("card", "4929-0153-7722-8106"),
    "ring +1 (202) 555-0143 now": ("phone", "+1 (202) 555-0143"),
    "call (202) 555-0187 after six": ("phone", "(202) 555-0187"),
    "SSN 219-09-9999 on file": ("national_id", "219-09-9999"),
    'token = "9f3c1a7be4d2086c5b1e7f3a9d4c2e80"': (
        "secret",
        "9f3c1a7be4d2086c5b1e7f3a9d4c2e80",
    ),
    "signed by Maria Quillfeather yesterday": ("person", "Maria Quillfeather"),
    "fixed in commit 3b7e1c9a5d2f8046b1a9c7e3d5f20864": None,
    "since version 10.400.2.7": None,
    "invoice 2024 0317 5522 9 is due": None,
    "fill in 0000 0000 0000 and go": None,
    "they walked down Maple Street": None,
    "a view of the Blue Mountains": None,
}


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    matches = (
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


FRAGMENTS = [
    *"a.@_-+ (é0",
    "1.",
    "25.",
    "256",
    "007",
    "b.c",
    "x@y.z",
    "+1 202",
    "555-0143",
    "4111 1111",
    "1111 1111",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    assert [
        candidate[:3] for candidate in find_candidates(text) if candidate[3]
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a.", "a@", "+1 ", "Ab ", "a-", "1a", "a(at)", "é"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    list(find_candidates(unit * 100_000 + "_ @ (at) 1a 1234 -12-"))
    assert time.process_time() - start_time < 5


def test_label_model_recovers_accuracies_and_beats_majority_vote_on_held_out_data():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.65, 0.6, 0.6])
    y_true = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((40_000, 5)) < 0.7
    )
    patterns, counts = np.unique(votes[:30_000], axis=0, return_counts=True)
    model = fit_label_model(patterns, counts)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)

    def compute_accuracy(weights):
        return ((votes[30_000:] @ weights > 0) == (y_true[30_000:, 0] > 0)).mean()

    assert (
        compute_accuracy(fit_logistic(patterns, model.posterior(patterns), counts))
        > compute_accuracy(np.ones(5)) + 0.05
    )


@pytest.mark.parametrize("learns_from_corpus", [False, True])
def test_classifier_detects_pii_without_false_positives(
    spark, corpus, learns_from_corpus
):
    texts = assign_ids([*CASES, *EDGE_CASE_TEXTS])
    train_df = make_docs_df(spark, assign_ids([*CASES, *corpus.values()]))
    model = fit_span_model(label_candidates(train_df)) if learns_from_corpus else None
    for doc_id, row in collect_by_id(
        find_personal_data(make_docs_df(spark, texts), model)
    ).items():
        actual = [
            (span.kind, texts[doc_id][span.start : span.end]) for span in row.spans
        ]
        assert actual == (
            [CASES[texts[doc_id]]] if CASES.get(texts[doc_id]) else []
        ), texts[doc_id]


def test_job_counts_and_hashes_rule_based_spans(spark, data_dir, corpus):
    rows_by_id = collect_by_id(jobs.personal_data_spans(spark, data_dir))
    assert rows_by_id.keys() == corpus.keys()
    for doc_id, row in rows_by_id.items():
        spans = reference_spans(corpus[doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            [span[0] for span in spans].count(kind) for kind in BASE_PII_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
