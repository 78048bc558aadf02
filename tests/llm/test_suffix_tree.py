"""Tests for the suffix tree model against a dictionary-based reference and on held-out texts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from meterhouse.llm import jobs, suffix_tree
from meterhouse.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_ids,
    random_text,
)

SETTINGS = {"max_depth": 3, "min_share": 0.004, "min_count": 5, "min_divergence": 0.02}
FULL_TREE_SETTINGS = {
    "max_depth": 4,
    "min_share": 0,
    "min_count": 5,
    "min_divergence": 0.02,
}


def tokenize(text):
    return [*brute_force.words(brute_force.lower(text)), None]


def token_contexts(text, max_depth):
    """Yield each token with its contexts, ordered from shortest to longest."""
    padded = [None, *tokenize(text)]
    for pos in range(1, len(padded)):
        yield padded[pos], [
            tuple(padded[pos - depth : pos]) for depth in range(min(max_depth, pos) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_share, min_count, min_divergence):
        self.max_depth = max_depth
        self.successors = defaultdict(Counter)
        for text in texts:
            for token, contexts in token_contexts(text, max_depth):
                for context in contexts:
                    self.successors[context][token] += 1
        min_support = max(min_count, min_share * self.successors[()].total())
        candidates = [
            context
            for context, counts in self.successors.items()
            if context and counts.total() >= min_support
        ]
        selected = [
            context
            for context in candidates
            if self.divergence(context) >= min_divergence
        ]
        self.retained = {
            (),
            *(context[start:] for context in selected for start in range(len(context))),
        }

    def probability(self, token, context, n_excluded=0):
        counts = self.successors[context] - Counter({token: n_excluded})
        if not context:
            return (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        return (
            max(counts[token] - 1, 0)
            + len(counts) * self.probability(token, context[1:], n_excluded)
        ) / counts.total()

    def divergence(self, context):
        counts = self.successors[context]
        ratios = {
            token: self.probability(token, context, 1)
            / self.probability(token, context[1:], 1)
            for token in counts
        }
        return (
            sum(counts[token] * math.log(ratio) for token, ratio in ratios.items())
            / counts.total()
        )

    def states(self, text):
        steps = token_contexts(text, self.max_depth)
        return [
            (token, max(self.retained.intersection(contexts), key=len))
            for token, contexts in steps
        ]

    def score(self, text):
        return sum(math.log10(self.probability(*state)) for state in self.states(text))

    def mean_depth(self, text):
        return sum(len(context) for _, context in self.states(text)) / len(
            tokenize(text)
        )


def patterned_text(seed):
    """Generate random text in which `a b` is almost always followed by `d`."""
    rng, words = random.Random(seed), []
    for _ in range(150):
        follows_pattern = words[-2:] == ["a", "b"] and rng.random() < 0.95
        words.append(
            "d"
            if follows_pattern
            else rng.choice([*"aabbcde", f"rare{rng.randrange(40)}"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training():
    return assign_ids([*EDGE_CASE_TEXTS, *map(patterned_text, range(30))])


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_suffix_tree(make_docs_df(spark, training), **SETTINGS)


@pytest.fixture(scope="module")
def plain(training):
    return ReferenceSuffixTree(training.values(), **SETTINGS)


def test_retains_informative_contexts_and_prunes_most_others(model, plain):
    assert ("a", "b") in plain.retained
    half_min_support = SETTINGS["min_share"] / 2 * model.train_tokens
    n_candidates = sum(
        counts.total() >= half_min_support for counts in plain.successors.values()
    )
    assert model.n_retained == len(plain.retained) < n_candidates / 3


def test_retains_rare_context_regardless_of_corpus_size(spark):
    filler = [random_text(seed, 1000, vocabulary=50) for seed in range(100)]
    model = fit_suffix_tree(
        make_docs_df(
            spark, assign_ids([*filler, *["seldom seen"] * 5, *["hardly ever"] * 4])
        )
    )
    scored = collect_by_id(
        score_texts(
            make_docs_df(spark, {1: "unknown seldom seen", 2: "unknown hardly ever"}),
            model,
        )
    )
    assert scored[1].score - scored[1].base_score > 6
    assert scored[2].score - scored[2].base_score <= 0


@pytest.mark.parametrize(
    "bucket_bytes, broadcast_bytes", [(10**7, 10**7), (1000, 600), (100, 0)]
)
def test_builds_full_tree_regardless_of_bucket_and_broadcast_size(
    spark, many_tasks, training, bucket_bytes, broadcast_bytes
):
    reference = ReferenceSuffixTree(training.values(), **FULL_TREE_SETTINGS)
    model = fit_suffix_tree(
        make_docs_df(spark, training),
        bucket_bytes=bucket_bytes,
        max_broadcast_bytes=broadcast_bytes,
    )
    assert 0 < model.branches.size < model.n_retained == len(reference.retained)
    texts = assign_ids(
        [*EDGE_CASE_TEXTS, *map(patterned_text, range(25, 35)), "a b unseen a b d"]
    )
    scored = collect_by_id(
        score_texts(make_docs_df(spark, texts), model, broadcast_bytes)
    )
    for doc_id, text in texts.items():
        assert scored[doc_id].score == pytest.approx(reference.score(text), abs=1e-3)
        assert scored[doc_id].mean_depth == pytest.approx(reference.mean_depth(text))


def test_successor_counts_are_aggregated_in_batches_not_per_row(
    spark, monkeypatch, capsys, training, plain
):
    original_stash = suffix_tree.stash

    def explain_and_stash(df):
        if "follows" in df.columns:
            df.explain()
        return original_stash(df)

    monkeypatch.setattr(suffix_tree, "stash", explain_and_stash)
    successors = fit_suffix_tree(
        make_docs_df(spark, training), bucket_bytes=1000
    ).successors.collect()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan
    assert sorted(
        sum(entry.n for entry in row.follows) for row in successors
    ) == sorted(plain.successors[()].values())


def test_each_distribution_sums_to_one(plain):
    vocabulary = [*plain.successors[()], "never seen"]
    for context in plain.retained:
        assert sum(
            plain.probability(token, context) for token in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("broadcast_bytes", [0, 600, 10**7])
def test_scores_match_reference_tree(spark, model, plain, broadcast_bytes):
    texts = assign_ids(
        [*EDGE_CASE_TEXTS, *map(patterned_text, range(25, 35)), "a b unseen a b d"]
    )
    scored = collect_by_id(
        score_texts(make_docs_df(spark, texts), model, broadcast_bytes)
    )
    expected = {doc_id: plain.score(text) for doc_id, text in texts.items()}
    assert {doc_id: row.score for doc_id, row in scored.items()} == pytest.approx(
        expected, abs=1e-3
    )


def test_model_fit_on_empty_corpus_scores_zero(spark):
    (row,) = score_texts(
        make_docs_df(spark, {1: "any text"}), fit_suffix_tree(make_docs_df(spark, {}))
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_job_reproduces_unigram_baseline_and_beats_it_on_held_out_texts(
    spark, data_dir, corpus
):
    held_out_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    unigram_counts = Counter(
        token
        for doc_id in corpus.keys() - held_out_ids
        for token in tokenize(corpus[doc_id])
    )
    scored = collect_by_id(jobs.language_model_scores(spark, data_dir))
    total = unigram_counts.total()
    assert scored.keys() == corpus.keys()
    for doc_id, row in scored.items():
        token_counts = [unigram_counts[token] for token in tokenize(corpus[doc_id])]
        assert row[1:5] == (
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(unigram_counts) + 1)))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
    assert (
        sum(scored[doc_id].score - scored[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
