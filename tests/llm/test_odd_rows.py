"""Edge-case tests for all corpus operators: empty input, null and duplicate IDs, column conflicts and very long text."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.licenses import scan_licenses
from meterhouse.llm.line_chunks import remove_repeated_chunks
from meterhouse.llm.near_duplicates import near_duplicate_groups
from meterhouse.llm.packing import pack_pieces, tokenize_into_pieces
from meterhouse.llm.pii import find_personal_data
from meterhouse.llm.quality import quality_ledger
from meterhouse.llm.substrings import remove_repeated_substrings
from meterhouse.llm.suffix_tree import fit_suffix_tree, score_texts
from meterhouse.llm.token_counts import count_tokens
from meterhouse.llm.tokenizing import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, make_docs_df, random_text

# The email address is synthetic test data.
LAST_LINE = "ask ada@example.org about the MIT License"
LONG_BODY = "\n".join(random_text(line_idx, 10) for line_idx in range(10_000))
LONG_TEXT = f"{LONG_BODY}\n{LONG_BODY}\n{LAST_LINE}"
LONG_WORDS = 200_006

OPERATORS = {
    "personal data": find_personal_data,
    "scores": lambda df: score_texts(df, fit_suffix_tree(df)),
    "packing": lambda df: pack_pieces(
        tokenize_into_pieces(df, resolve_tokenizer_path(WORD_TOKENIZER))
    ),
    "quality": quality_ledger,
    "token counts": lambda df: count_tokens(df, resolve_tokenizer_path(BYTE_TOKENIZER)),
    "substrings": remove_repeated_substrings,
    "contamination": lambda df: find_contamination(
        df, make_docs_df(df.sparkSession, {1: LAST_LINE}, "item_id")
    ),
    "licenses": scan_licenses,
    "line chunks": remove_repeated_chunks,
    "near duplicates": near_duplicate_groups,
}
ROW_WISE_OPERATORS = ("quality", "licenses")

# Per-operator predicates on the output rows that verify the long text was processed in full.
NO_TRUNCATION_CHECKS = {
    "personal data": lambda row: [span.start for span in row.spans]
    == [LONG_TEXT.index("ada@")],
    "scores": lambda row: row.n_tokens == row.n_known == LONG_WORDS + 1,
    "packing": lambda *rows: sum(row.length for row in rows) > LONG_WORDS,
    "quality": lambda row: (row.n_words, row.n_repeat_words, row.n_dup_lines)
    == (LONG_WORDS, 200_000, 10_000),
    "token counts": lambda row: row.n_bytes == len(LONG_TEXT)
    and row.n_tokens > LONG_WORDS,
    "substrings": lambda row: row.text == f"{LONG_BODY}\n{LAST_LINE}",
    "contamination": lambda row: row.hit_words == list(range(200_000, 200_008)),
    "licenses": lambda row: [mention.start for mention in row.mentions] == [200_006],
    "line chunks": lambda row: row.n_removed_lines > 9980
    and row.text.endswith(LAST_LINE),
    "near duplicates": lambda row: row.n_shingles == 100_006,
}

BASE_ROWS = [(1, LAST_LINE), (2, None), (3, ""), (4, "the greater text")]
TABLES = {
    "empty": [],
    "plain": BASE_ROWS,
    "messy": [
        *BASE_ROWS * 2,
        (4, "a lesser text"),
        (4, None),
        (None, LAST_LINE),
        (None, None),
    ],
    "null texts": [(1, None), (2, None)],
    "broken bytes": [(1, "cut off in mid-character: é")],
    "long": [(1, LONG_TEXT)],
}


@pytest.fixture(scope="module")
def results(spark):
    """Yield a function that runs an operator on all test tables concurrently and returns the rows by table."""

    def run_operator(operator_name, table_name):
        docs_df = make_docs_df(spark, TABLES[table_name])
        if table_name == "messy":
            docs_df = docs_df.select(
                *[
                    F.lit(None).cast("string").alias(column)
                    for column in CONFLICTING_COLUMN_NAMES
                ],
                "*",
            )
        if table_name == "broken bytes":
            # Deliberately drop the last byte to produce invalid UTF-8.
            docs_df = docs_df.withColumn(
                "text", F.expr("string(left(binary(text), octet_length(text) - 1))")
            )
        return sorted(OPERATORS[operator_name](docs_df).collect(), key=str)

    with ThreadPoolExecutor(len(TABLES)) as pool:
        yield lambda operator_name: dict(
            zip(TABLES, pool.map(run_operator, [operator_name] * len(TABLES), TABLES))
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_tables(results, name):
    rows_by_table = results(name)
    assert rows_by_table["empty"] == []
    assert [row.doc_id for row in rows_by_table["plain"]] == [1, 2, 3, 4]
    assert [
        row.doc_id
        for row in rows_by_table["null texts"] + rows_by_table["broken bytes"]
    ] == [1, 2, 1]
    assert NO_TRUNCATION_CHECKS[name](*rows_by_table["long"])
    if name in ROW_WISE_OPERATORS:
        assert len(rows_by_table["messy"]) == len(TABLES["messy"])
        assert all(
            rows_by_table["messy"].count(row) >= 2 for row in rows_by_table["plain"]
        )
    else:
        assert rows_by_table["messy"] == rows_by_table["plain"]
