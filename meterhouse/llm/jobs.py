"""Jobs that run the corpus operators on a data directory's `documents` and summarise the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.corpus import read_benchmark, read_documents
from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.expressions import sha256_concat, split_on_whitespace
from meterhouse.llm.licenses import scan_licenses
from meterhouse.llm.line_chunks import remove_repeated_chunks
from meterhouse.llm.near_duplicates import near_duplicate_groups
from meterhouse.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
    with_checksums,
)
from meterhouse.llm.pii import find_personal_data
from meterhouse.llm.pii_labelers import BASE_PII_KINDS
from meterhouse.llm.quality import (
    BASE_POLICY,
    STANDARD_POLICY,
    ablate_rules,
    quality_ledger,
)
from meterhouse.llm.substrings import remove_repeated_substrings
from meterhouse.llm.suffix_tree import fit_suffix_tree, score_texts
from meterhouse.llm.token_counts import count_tokens
from meterhouse.llm.tokenizing import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, as `kind:start:end`, with counts and a digest of the certain spans."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_base_spans, BASE_PII_KINDS),
        sha256_concat(format_spans(base_spans), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model fitted on an 80% training split."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = fit_suffix_tree(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
        "mean_depth",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        capacity,
    )
    return pack_pieces(with_checksums(pieces), capacity)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Build the sequences planned by `packed_pieces`, with their little-endian 32-bit token ids and document ids."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        capacity,
    )
    return assemble_sequences(pack_pieces(pieces, capacity))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and failure bitmask, and whether it passes the standard policy."""
    ledger = quality_ledger(read_documents(spark, data_dir))
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return ledger.select(
        *leading_columns,
        (~BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        STANDARD_POLICY.keeps(F.col("failures")).alias("kept"),
        F.lit(STANDARD_POLICY.version).alias("policy"),
        *[name for name in ledger.columns if name not in leading_columns],
    )


def quality_ablations(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report what dropping each rule from each policy would recover. Reads no text if given saved `quality_verdicts`."""
    ledger = (
        spark.read.parquet(ledger_dir)
        if ledger_dir
        else quality_ledger(read_documents(spark, data_dir))
    )
    return ablate_rules(ledger)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds `limit`."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
        "n_pre_tokens",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occur earlier in the corpus, returning the cleaned text and removal counts."""
    return remove_repeated_substrings(read_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word passage, and hash the remaining words."""
    cleaned = texts_without_repeats(spark, data_dir)
    return cleaned.withColumn(
        "kept_sha256", sha256_concat(split_on_whitespace(F.col("text")), " ")
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched words, matched items and a contamination flag."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha256_concat(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by name or by notice."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, returning the cleaned text and removal counts."""
    return remove_repeated_chunks(read_documents(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str, min_percent: int = 85) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), min_percent)
    return groups.selectExpr("*", "doc_id = component_id AS kept")
