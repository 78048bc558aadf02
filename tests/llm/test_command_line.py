"""Tests for running corpus jobs from the command line."""

import runpy
import zlib
from unittest import mock

import pytest

from meterhouse.llm import jobs
from tests.llm.samples import make_docs_df, random_text


def run(*args):
    with mock.patch("sys.argv", ["meterhouse.llm", *map(str, args)]), pytest.raises(
        SystemExit, match="0"
    ):
        runpy.run_module("meterhouse.llm", run_name="__main__")


def test_ablations_use_saved_ledger_without_reading_documents(spark, tmp_path):
    make_docs_df(spark, {1: random_text(1, 50), 2: "too short"}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    run("quality_verdicts", tmp_path, "--save", tmp_path / "ledger")
    run(
        "quality_ablations",
        tmp_path / "nowhere",
        "--ledger-dir",
        tmp_path / "ledger",
        "--save",
        tmp_path / "gains",
    )
    ablations_df = spark.read.parquet(str(tmp_path / "gains")).filter("n_regained > 0")
    assert {
        (row.rule, row.n_kept, row.words_regained) for row in ablations_df.collect()
    } == {("too_short", 1, 2)}


def test_saved_sequences_match_packing_plan(spark, tmp_path):
    texts = {
        0: None,
        **{doc_id: random_text(doc_id, 4 * doc_id) for doc_id in range(1, 12)},
    }
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    run(
        "training_sequences",
        tmp_path,
        "--capacity",
        64,
        "--save",
        tmp_path / "sequences",
    )
    sequences = {
        row.sequence_id: row.ids
        for row in spark.read.parquet(str(tmp_path / "sequences")).collect()
    }
    pieces = jobs.packed_pieces(spark, str(tmp_path), capacity=64).collect()
    assert sum(map(len, sequences.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )
