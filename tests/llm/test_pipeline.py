"""Tests that each corpus pipeline stage is applied and that clean documents pass through unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    replace_random_words,
    make_docs_df,
    random_text,
)

FOOTER = "\n".join(random_text(100 + line_idx, 5) for line_idx in range(15))
BENCHMARK_ITEM = random_text(50, 20)
TEXTS = {
    1: random_text(1, 200),
    2: f"{random_text(2, 200)}\n{FOOTER}",
    3: f"{random_text(3, 200)}\n{FOOTER}",
    4: f"{random_text(4, 500)} {BENCHMARK_ITEM}",
    10: "too short",
    11: None,
    20: f"{random_text(2, 200)}\n{FOOTER}",
    30: replace_random_words(random_text(1, 200), 1, 2),
    31: random_text(1, 200),
    40: f"{random_text(5, 50)} {BENCHMARK_ITEM}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    metadata_exprs = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    make_docs_df(spark, TEXTS).selectExpr("*", *metadata_exprs).write.parquet(
        str(base_dir / "documents.parquet")
    )
    make_docs_df(spark, {1: BENCHMARK_ITEM}, "item_id").write.parquet(
        str(base_dir / "benchmark.parquet")
    )
    return str(base_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_by_stage = [set(collect_by_id(df)) for df in (docs_df, *stage_dfs)]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{10, 11}, {20}, {30, 31}, {40}]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)

    (trimmed,) = stage_dfs[-1].exceptAll(docs_df).collect()
    assert (
        trimmed.doc_id == 3
        and trimmed.n_chars == len(trimmed.text)
        and TEXTS[3].startswith(trimmed.text)
    )
    assert {row.doc_id for row in packed_df.collect()} == {1, 2, 3, 4}


@pytest.mark.usefixtures("many_tasks")
def test_line_dedup_stage_does_not_shuffle_cleaned_text(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    plan = (
        corpus_pipeline.drop_repeated_lines(spark, docs_df, corpus_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    metadata_plan, cleaned_text_plan = plan.split("FileScan", 1)
    assert metadata_plan.count("Exchange") == 1
    assert "Exchange" not in cleaned_text_plan.split("Generate")[0]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_column_conflicts_and_empty_input(
    spark, corpus_dir, name, stage
):
    rows = [
        (1, TEXTS[1]),
        (1, TEXTS[1]),
        (None, TEXTS[2]),
        (2, None),
        (3, ""),
        (4, random_text(4, 30_000)),
    ]
    extra_columns = (*CONFLICTING_COLUMN_NAMES, "n_chars", "with space.and dot")
    docs_df = make_docs_df(spark, rows).select(
        *[F.lit(None).cast("long").alias(column) for column in extra_columns], "*"
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert stage(spark, docs_df.limit(0), corpus_dir).isEmpty()
    if name == "packing":
        assert {row.doc_id for row in result_df.collect()} == {1, 2, 3, 4}
    else:
        assert result_df.dtypes == docs_df.dtypes
        expected = [
            rows[i] for i in ([0, 1, 2, 5] if name == "quality_rules" else [0, 3, 4, 5])
        ]
        assert sorted(
            ((row.doc_id, row.text) for row in result_df.collect()), key=str
        ) == sorted(expected, key=str)
