"""Tests for SQL-expressible corpus jobs against DuckDB reference queries over the same tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.llm import jobs
from tests.compare import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def odd_corpus_dir(data_dir, tmp_path_factory):
    """Return a directory containing the documents and benchmark tables, each with the edge-case texts appended."""
    folder = tmp_path_factory.mktemp("odd_corpus")
    for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        extra_rows = [
            {id_column: 10**9 + index, "text": text}
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.benchmark_contamination, jobs.near_dedup]
)
def test_job_matches_reference_sql(spark, odd_corpus_dir, job):
    assert_matches_sql(job(spark, odd_corpus_dir), odd_corpus_dir, job.__name__)
