"""Corpus pipeline that filters, deduplicates and decontaminates raw documents, then packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output. From the second stage on,
rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`, keeping the maximum `text`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.corpus import deduplicate_by_id, read_benchmark, read_documents
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.line_chunks import remove_repeated_chunks
from meterhouse.llm.near_duplicates import near_duplicate_groups
from meterhouse.llm.packing import pack_pieces, tokenize_into_pieces, with_checksums
from meterhouse.llm.quality import filter_by_quality
from meterhouse.llm.tokenizing import WORD_TOKENIZER, resolve_tokenizer_path
from meterhouse.llm.words import WORD_PATTERN
from meterhouse.operators.lineage import prepare_lookup
from meterhouse.sources.folders import resolve_output_folder
from meterhouse.sources.table import store


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the default quality policy. Null and empty texts fail its minimum length check."""
    return filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, and drop documents left with no words as a result.

    `n_chars` is recomputed for modified texts. Other documents pass through unchanged, even with null or empty text.
    """
    docs = deduplicate_by_id(docs)
    cleaned_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        remove_repeated_chunks(docs), "doc_id"
    )
    is_changed = F.col("n_removed_lines") > 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    }
    columns = [
        updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    ]
    return cleaned_df.filter(~is_changed | F.col("text").rlike(WORD_PATTERN)).select(
        *columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% five-word shingle overlap) and all texts with no words."""
    return _exclude_documents(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of words overlap the benchmark in `sf_dir`. Texts with no words are kept."""
    return _exclude_documents(
        docs,
        find_contamination(docs, read_benchmark(spark, sf_dir)).filter("contaminated"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces into 2,048-token sequences. Null or empty text yields one EOS token."""
    return pack_pieces(
        with_checksums(
            tokenize_into_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER))
        )
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written as Parquet under its stage name and read back."""
    docs = read_documents(spark, sf_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), output_folder / name)
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    filtered_df = deduplicate_by_id(docs).join(
        prepare_lookup(excluded_df.select("doc_id")), "doc_id", "left_anti"
    )
    return filtered_df.select(*[filtered_df[f"`{name}`"] for name in docs.columns])
