"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from meterhouse.llm.tokenizing import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm.samples import Texts


@pytest.fixture(scope="session")
def corpus(data_dir: str) -> Texts:
    """Return the document texts in `data_dir`, keyed by document ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small tables are shuffled like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
