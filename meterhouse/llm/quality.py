"""Text quality rules recorded in a ledger of failure bitmasks, using only built-in Spark functions.

Metrics are computed once per text, and each rule sets one bit. Policies and ablations only need the bitmask, so a
different policy can be evaluated against a stored ledger without rereading any text.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.expressions import let, split_on_whitespace
from meterhouse.llm.words import WORD_PATTERN
from meterhouse.operators.frames import explode_cases, filter_without_pushdown

REPEAT_WINDOW = 5

# Failure condition per rule. A rule's position is its bit index, which stored ledgers rely on: only append new rules.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * word_chars",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any `fatal` rule, or more than `tolerance` of the `minor` ones."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a text with this failure bitmask passes the policy."""
        minor_failures = F.bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )


BASE_POLICY = QualityPolicy("base-1", fatal=("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "stuttering",
        "mostly_capitals",
        "few_letters",
    ),
    minor=("repeated_lines", "odd_word_length", "mostly_bullets", "trailing_off"),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy(
    "strict-1", fatal=STANDARD_POLICY.fatal + STANDARD_POLICY.minor
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, quality metrics over its full text, and `failures` bitmask, without a shuffle.

    A null or empty text scores 0 on every metric and fails `too_short`. Rows are evaluated independently, so null
    ids and duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    return _evaluate_rules(docs, F.col("doc_id"))


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, with all input columns unchanged regardless of their names."""
    evaluated = _evaluate_rules(docs, F.struct("*").alias("row")).select(
        "row", policy.keeps(F.col("failures")).alias("kept")
    )
    return filter_without_pushdown(evaluated, "kept").select("row.*")


def ablate_rules(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each `policy` and `rule`, count documents that are kept, fail the rule, or would be recovered without it.

    The ledger is first aggregated by failure bitmask, so later steps process one row per combination of failed rules.
    """
    totals = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    by_rule = explode_cases(
        totals,
        "rule",
        {rule: {"bit": F.lit(rule_mask([rule])).cast("long")} for rule in RULES},
    )
    failures = F.col("failures")
    other_failures = F.expr("failures & ~bit")
    policy_cases = {
        p.version: {"kept": p.keeps(failures), "kept_without": p.keeps(other_failures)}
        for p in policies
    }
    return (
        explode_cases(by_rule, "policy", policy_cases)
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(docs) AS n_docs"),
            F.expr("sum(IF(kept, docs, 0)) AS n_kept"),
            F.expr("sum(IF(failures & bit != 0, docs, 0)) AS n_failing"),
            F.expr("sum(IF(kept_without AND NOT kept, docs, 0)) AS n_regained"),
            F.expr("sum(IF(kept_without AND NOT kept, words, 0)) AS words_regained"),
            F.expr(
                "bit_or(IF(failures & bit != 0, failures & ~bit, 0)) AS ever_fails_with"
            ),
            F.expr(
                "bit_and(IF(failures & bit != 0, failures & ~bit, NULL)) AS always_fails_with"
            ),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Compute metrics and failure bits. Single-row generators stop rules and later filters from recomputing metrics."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(
        text.alias("text"),
        split_on_whitespace(text).alias("words"),
        lines.alias("lines"),
    )
    tokenized = docs.select(passthrough_col, F.inline(F.array(parts)))
    metrics = [
        value.cast("long").alias(name)
        for name, value in _build_metric_columns().items()
    ]
    with_metrics = tokenized.select(
        tokenized.columns[0], F.inline(F.array(F.struct(*metrics)))
    )
    failures = " | ".join(
        f"IF({condition}, {rule_mask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    return with_metrics.selectExpr("*", f"{failures} AS failures")


def _build_metric_columns() -> dict[str, Column]:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    def count_lines(predicate) -> Column:
        return F.size(F.filter(lines, predicate))

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_letters": F.length(text)
        - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": count_chars(r"\p{Lu}+"),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_lines(
            lambda line: F.substring(F.ltrim(line), 1, 2).isin("- ", "* ", "• ")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")
        ),
    }


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text. Sorting makes duplicates adjacent."""

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(ordered, i - 1).window) | (
                entry.window == F.get(ordered, i + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                windows,
                lambda window, i: F.struct(window.alias("window"), i.alias("start")),
            )
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            let(let(ordered, find_repeated_starts), count_covered_words)
        )

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(windows, count_repeated_words)
    ).otherwise(0)
