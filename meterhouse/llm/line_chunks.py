"""Corpus-wide deduplication of multi-line chunks using only built-in Spark functions.

Texts are split by content-defined chunking: a rolling hash is computed over the line hashes, and a chunk ends at
each local minimum. Boundaries depend only on nearby lines, so a passage is split the same way wherever it appears.
Chunks have at least two lines and three on average. Candidate duplicates are found by hash and verified byte for byte.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.corpus import select_id_and_text, deduplicate_by_id
from meterhouse.llm.expressions import let
from meterhouse.llm.words import WORD_PATTERN
from meterhouse.operators.lineage import prepare_lookup, stash


def remove_repeated_chunks(
    docs: DataFrame, rolling_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `n_lines`, `n_removed_chunks`, `n_removed_lines` and deduplicated `text`.

    A chunk is removed if at least `min_lines` of its lines contain a word and an identical chunk occurs earlier: in a
    document with a smaller id, or earlier in the same document. First occurrences and isolated duplicate lines are
    therefore kept. `rolling_lines` is the window size of the rolling hash.

    Null text stays null and has no lines, empty text is one empty line, and long text is not truncated. Null and
    duplicate ids are handled by `deduplicate_by_id`. Other columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    lines = F.split("text", "\n")
    chunks = stash(
        docs.select(
            "doc_id",
            F.inline(
                let(
                    lines,
                    lambda doc_lines: _build_chunks(
                        doc_lines, rolling_lines, min_lines
                    ),
                )
            ),
        )
    )
    duplicate_hashes = prepare_lookup(
        chunks.groupBy("hash").count().filter("count > 1").drop("count")
    )
    candidates = _collect_chunks_by_document(
        chunks.join(duplicate_hashes, "hash", "left_semi"), "suspects"
    )

    # Repartition the texts by id once, for use both in reading the candidate chunks and in removing duplicates.
    with_candidates = docs.repartition("doc_id").join(candidates, "doc_id", "left")
    contents = let(
        lines,
        lambda doc_lines: F.transform(
            "suspects", lambda chunk: _chunk_with_content(doc_lines, chunk)
        ),
    )
    first_occurrences = (
        with_candidates.filter("suspects IS NOT NULL")
        .select("doc_id", F.inline(contents))
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "chunk")).alias("first"))
    )
    with_first_occurrences = with_candidates.join(
        _collect_chunks_by_document(first_occurrences.select("first.*"), "firsts"),
        "doc_id",
        "left",
    )
    duplicate_chunks = F.expr(
        "array_except(coalesce(suspects, array()), coalesce(firsts, array()))"
    )
    cleaned = let(
        lines,
        lambda doc_lines: let(
            duplicate_chunks, lambda chunks: _remove_chunks(doc_lines, chunks)
        ),
    )

    # The generator blocks predicate pushdown. Keeping the id outside it lets a later join on id avoid another shuffle.
    return with_first_occurrences.select("doc_id", F.inline(F.array(cleaned)))


def _build_chunks(lines: Column, rolling_lines: int, min_lines: int) -> Column:
    """Return each chunk with enough lines and its `hash`. A `chunk` is encoded as `(start_line << 32) + line_count`."""

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, i: Column) -> Column:
            rotated = [
                _rotate_left(F.coalesce(F.get(line_hashes, i - lag), F.lit(0)), lag)
                for lag in range(rolling_lines)
            ]
            return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

        return F.transform(line_hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def get_boundary_after(value: Column, i: Column) -> Column:
            is_local_min = (value < F.get(rolling_hashes, i - 1)) & (
                value <= F.get(rolling_hashes, i + 1)
            )
            return F.when(is_local_min & (i + 2 < F.size(lines)), i + 1)

        return F.concat(
            F.array(F.lit(0)),
            F.array_compact(F.transform(rolling_hashes, get_boundary_after)),
            F.array(F.size(lines)),
        )

    def encode_chunks(boundaries: Column) -> Column:
        starts = F.slice(boundaries, 1, F.size(boundaries) - 1)
        return F.transform(
            starts,
            lambda start, i: F.shiftleft(start.cast("long"), 32)
            + F.get(boundaries, i + 1)
            - start,
        )

    def has_enough_lines(chunk: Column) -> Column:
        return (
            F.size(
                F.filter(
                    _chunk_lines(lines, chunk), lambda line: line.rlike(WORD_PATTERN)
                )
            )
            >= min_lines
        )

    chunks = let(
        let(
            let(
                F.transform(lines, lambda line: F.xxhash64(line)),
                compute_rolling_hashes,
            ),
            find_boundaries,
        ),
        encode_chunks,
    )
    return F.transform(
        F.filter(chunks, has_enough_lines),
        lambda chunk: F.struct(
            chunk.alias("chunk"), F.xxhash64(_chunk_lines(lines, chunk)).alias("hash")
        ),
    )


def _remove_chunks(lines: Column, chunks: Column) -> Column:
    removed_indices = F.flatten(
        F.transform(
            chunks,
            lambda chunk: F.sequence(
                _chunk_start(chunk), _chunk_start(chunk) + _chunk_length(chunk) - 1
            ),
        )
    )
    retained_indices = F.array_except(
        F.transform(lines, lambda _, i: i), removed_indices
    )
    return F.struct(
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.size(chunks).cast("long").alias("n_removed_chunks"),
        F.size(removed_indices).cast("long").alias("n_removed_lines"),
        F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
        ).alias("text"),
    )


def _collect_chunks_by_document(chunks: DataFrame, name: str) -> DataFrame:
    return chunks.groupBy("doc_id").agg(F.collect_list("chunk").alias(name))


def _chunk_with_content(lines: Column, chunk: Column) -> Column:
    return F.struct(
        chunk.alias("chunk"),
        F.array_join(_chunk_lines(lines, chunk), "\n").cast("binary").alias("content"),
    )


def _chunk_lines(lines: Column, chunk: Column) -> Column:
    return F.slice(lines, _chunk_start(chunk) + 1, _chunk_length(chunk))


def _chunk_start(chunk: Column) -> Column:
    return F.shiftright(chunk, 32).cast("int")


def _chunk_length(chunk: Column) -> Column:
    return chunk.bitwiseAND(2**32 - 1).cast("int")


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
