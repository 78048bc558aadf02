"""Small corpora for the tests. Every text here is made up for them, and so is all that looks like personal data."""

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

Texts = Mapping[int, str | None]

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "ONE  two\tThree",
    "one two three",
    "\n\nStraße İstanbul ΣΊΣΥΦΟΣ É é é ́x ﬁ\n",
    "no break   space  em 　\n wide\u0085 next line \x1c \x00 nul",
    "😀 emoji 👩‍👩‍👧 family, 漢字 かな. ١٢٣ 12,5 x×y÷z",
    "it's they'll  I'M 'quoted' a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> end. \n ",
    "x" * 3000,
    "la " * 400,
)

# Column names that the operators themselves use.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "count",
        "key",
        "start",
        "hash",
        "bucket",
        "shard",
        "words",
        "lines",
        "digest",
    ),
    *(
        "n_words",
        "failures",
        "kept",
        "component_id",
        "n_removed_lines",
        "contaminated",
        "length",
        "offset",
        "score",
    ),
)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. With the default vocabulary, texts from different seeds share no 5-gram in practice."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        "".join("bacedifogu"[int(digit)] for digit in str(1000 + word_id))
        for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def assign_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by increasing IDs that start negative and quickly exceed the 32-bit range."""
    return {(index - 3) * 1_000_000_007: text for index, text in enumerate(texts)}


def make_docs_df(
    spark: SparkSession,
    texts: Texts | Sequence[tuple],
    id_column: str = "doc_id",
    parts: int = 3,
) -> DataFrame:
    """Build a DataFrame from an ID-to-text mapping or (ID, text) pairs, shuffled across `parts` partitions."""
    pairs = list(texts.items() if isinstance(texts, Mapping) else texts)
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    return spark.createDataFrame(table).repartition(parts)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
