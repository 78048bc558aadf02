"""Tests for quality metrics, filtering policies and rule ablations."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meterhouse.llm import jobs
from meterhouse.llm.quality import (
    POLICIES,
    RULES,
    ablate_rules,
    filter_by_quality,
    quality_ledger,
    rule_mask,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_ids,
    random_text,
)

# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 9),
    "repeated_phrases": f"{random_text(1, 11)} {random_text(2, 80)} {random_text(1, 11)}",
    "many_symbols": random_text(1, 30).replace(" ", "# "),
    "stuttering": " ".join(f"{word} {word}" for word in random_text(1, 20).split()),
    "mostly_capitals": random_text(1, 30).upper(),
    "few_letters": " ".join(map(str, range(1000, 1030))),
    "repeated_lines": "\n".join(
        [random_text(1, 40), "read more", random_text(2, 40), "read more", "read more"]
    ),
    "odd_word_length": " ".join(word * 3 for word in random_text(1, 30).split()),
    "mostly_bullets": "\n".join(f"- {random_text(seed, 8)}" for seed in range(5)),
    "trailing_off": "\n".join(f"{random_text(seed, 8)}..." for seed in range(5)),
}
TEXT_WITH_TWO_MINOR_ISSUES = "\n".join(
    f"- {random_text(seed, 8)}…" for seed in range(5)
)


def reference_metrics(text):
    words = brute_force.words(text)
    lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
    ngrams = brute_force.ngrams(words, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def keeps(policy, failed_rules):
    return (
        not failed_rules & set(policy.fatal)
        and len(failed_rules & set(policy.minor)) <= policy.tolerance
    )


def test_metrics_match_reference_implementation(spark):
    repetitive = [
        random_text(seed, seed, vocabulary=2 + seed % 3) for seed in range(70)
    ]
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
            *repetitive,
            "a\n \n \na\na \r\na\r\na\r",
            "a a a a a a",
        ]
    )
    metrics = collect_by_id(quality_ledger(make_docs_df(spark, texts)))
    assert {doc_id: row[1:6] for doc_id, row in metrics.items()} == {
        doc_id: reference_metrics(texts[doc_id]) for doc_id in texts
    }


def test_each_rule_sets_its_own_bit(spark):
    metrics = collect_by_id(
        quality_ledger(
            make_docs_df(
                spark,
                dict(
                    enumerate([*map(LOW_QUALITY_TEXTS.get, RULES), random_text(1, 10)])
                ),
            )
        )
    )
    assert [metrics[doc_id].failures for doc_id in sorted(metrics)] == [
        *(rule_mask([rule]) for rule in RULES),
        0,
    ]


@pytest.mark.parametrize(
    ("policy", "kept"), list(zip(POLICIES, [[0, 1, 2, 3], [0, 1], [0]]))
)
def test_policies_are_increasingly_strict(spark, policy, kept):
    texts = dict(
        enumerate(
            [
                random_text(1, 50),
                LOW_QUALITY_TEXTS["trailing_off"],
                TEXT_WITH_TWO_MINOR_ISSUES,
                LOW_QUALITY_TEXTS["stuttering"],
                None,
            ]
        )
    )
    assert (
        sorted(collect_by_id(filter_by_quality(make_docs_df(spark, texts), policy)))
        == kept
    )


def test_ablations_match_applying_each_policy_without_each_rule(spark):
    metrics_df = quality_ledger(
        make_docs_df(
            spark,
            assign_ids(
                [
                    *EDGE_CASE_TEXTS,
                    *LOW_QUALITY_TEXTS.values(),
                    TEXT_WITH_TWO_MINOR_ISSUES,
                    random_text(1, 50),
                ]
                * 2
            ),
        )
    )
    failures_per_doc = [
        {rule for rule in RULES if row.failures & rule_mask([rule])}
        for row in metrics_df.collect()
    ]
    rows = ablate_rules(metrics_df).collect()
    assert len(rows) == len(POLICIES) * len(RULES)
    for row in rows:
        policy = next(
            candidate for candidate in POLICIES if candidate.version == row.policy
        )
        ablated_policy = replace(
            policy,
            fatal=set(policy.fatal) - {row.rule},
            minor=set(policy.minor) - {row.rule},
        )
        co_failures = [
            rules - {row.rule} for rules in failures_per_doc if row.rule in rules
        ]
        assert row.n_kept == sum(keeps(policy, rules) for rules in failures_per_doc)
        assert row.n_kept + row.n_regained == sum(
            keeps(ablated_policy, rules) for rules in failures_per_doc
        )
        assert row.n_failing == len(co_failures)
        assert row.ever_fails_with == rule_mask(set.union(*co_failures))
        assert row.always_fails_with == rule_mask(set.intersection(*co_failures))


def test_filter_splits_text_once_without_python_udfs_or_shuffle(spark, data_dir):
    filtered_df = filter_by_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_job_agrees_with_labels_when_base_rules_pass(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    verdicts_df = (
        jobs.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    retention_rates = dict(
        verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
