"""Finding personal data by weak supervision, without any labelled text.

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation estimates from their
agreement over the whole corpus how reliable each is. The resulting probabilities train a span classifier, which also
sees a span's kind and make-up, and that classifier decides. Spans that pass a strict check stay whatever it says.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.corpus import (
    Columns,
    select_id_and_text,
    map_blocks,
    deduplicate_by_id,
)
from meterhouse.llm.label_model import fit_label_model, fit_logistic
from meterhouse.llm.pii_labelers import PII_KINDS, find_candidates, build_labelers
from meterhouse.operators.lineage import stash

_CANDIDATES_SCHEMA = """
    doc_id long,
    found array<struct<kind string, start int, end int, is_base boolean, value string, before string, after string>>
"""


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler `accuracies` and the classifier's `weights` for votes and features."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """How likely a voted candidate is to be personal data."""
        log_odds = sum(weight * F.col(name) for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-log_odds))


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Return each `doc_id` with its PII `spans`, each with `kind`, `start`, `end`, `is_base` and `probability`.

    Offsets are in code points, and `end` is exclusive. Spans are sorted in `PII_KINDS` order, then by start. Base
    spans, which pass strict validation, are always included. Any other span must score above `min_probability` and
    not be contained in another span. If no `model` is given, one is fitted on these documents.

    Null or empty texts have no spans, and long texts are not truncated. Null and duplicate ids are handled by
    `deduplicate_by_id`, other columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    candidates = stash(label_candidates(docs))
    accepted = candidates.withColumn(
        "probability", (model or fit_span_model(candidates)).probability()
    ).filter(F.col("is_base") | (F.col("probability") > min_probability))
    # Sorted by start, longest first, a span is nested if any preceding span ends at or after its end.
    max_prev_end = """max(end) OVER (
        PARTITION BY doc_id ORDER BY start, end DESC, is_base DESC, kind
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    span = F.struct("kind", "start", "end", "is_base", "probability").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(list(PII_KINDS)), F.col("kind")), span)
        )
    )
    spans_by_doc = (
        accepted.selectExpr("*", f"coalesce({max_prev_end}, 0) AS reach")
        .filter("is_base OR end > reach")
        .groupBy("doc_id")
        .agg(sorted_spans["span"].alias("spans"))
    )
    return docs.join(spans_by_doc, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span, with a column per labeler vote and feature. The span text is dropped."""

    def extract_candidates(block: pa.RecordBatch) -> Columns:
        spans = [
            list(find_candidates(text or "")) for text in block["text"].to_pylist()
        ]
        return {"doc_id": block["doc_id"], "found": spans}

    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    candidates = map_blocks(texts, extract_candidates, _CANDIDATES_SCHEMA).select(
        "doc_id", F.inline("found")
    )
    signals = [
        signal.cast("byte").alias(name)
        for name, signal in {**build_labelers(), **_build_feature_columns()}.items()
    ]
    return candidates.select("doc_id", "kind", "start", "end", "is_base", *signals)


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the label model and span classifier on all labelled candidates.

    Candidates are counted by their pattern of votes and features, and only those counts are collected to the driver:
    at most about 16,000 rows, regardless of corpus size. A candidate on which all labelers abstain counts as non-PII.
    """
    labeler_names = list(build_labelers())
    signal_names = [*build_labelers(), *_build_feature_columns()]
    patterns = np.array(
        sorted(candidates.groupBy(*signal_names).count().collect()), float
    ).reshape(-1, len(signal_names) + 1)
    votes = patterns[:, : len(labeler_names)]
    signals = patterns[:, :-1]
    counts = patterns[:, -1]
    label_model = fit_label_model(votes, counts)
    weights = fit_logistic(
        signals, label_model.posterior(votes) * votes.any(axis=1), counts
    )
    return SpanModel(
        dict(zip(labeler_names, label_model.accuracies.tolist())),
        dict(zip(signal_names, weights.tolist())),
    )


def _build_feature_columns() -> dict[str, Column]:
    value = F.col("value")
    return {
        **{f"is_{kind}": F.col("kind") == kind for kind in PII_KINDS},
        "is_long": F.length(value) >= 32,
        "is_grouped": value.rlike("[0-9][ -][0-9]"),
        "is_assigned": F.col("before").rlike(r"""[:=] ?["']?\z"""),
        "begins_line": F.col("before").rlike(r"(^|\n)\z"),
    }
