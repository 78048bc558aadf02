"""Packing of documents into fixed-capacity training sequences, with little padding and no unnecessary splits.

Pieces are hash-partitioned into shards of a target size, so each shard has the corpus's length distribution. Each
shard is packed by best-fit decreasing and local search, which leaves one residual bin that the search was trying to
empty. Pieces in residual bins are resharded and packed again until only one shard remains.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.llm.bin_search import best_fit_decreasing, improve_by_swaps
from meterhouse.llm.corpus import (
    SMALL_BLOCK_BYTES,
    Columns,
    select_id_and_text,
    map_blocks,
    deduplicate_by_id,
    ship_package,
)
from meterhouse.llm.tokenizing import read_tokenizer_json, text_encoder
from meterhouse.llm.words import binary_array, lengths_to_offsets, concat_ranges
from meterhouse.operators.frames import union_all
from meterhouse.operators.lineage import stash

SEQUENCE_TOKENS = 2048

# A sequence id stores the bin index in these low bits and the shard id, unique across passes, in the high bits.
_BIN_BITS = 24


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents into pieces: `doc_id`, `piece` index, `start`, `length` and little-endian 32-bit `ids`.

    `eos_id` is appended to each document's token ids. Only documents longer than `capacity` are split, into full
    pieces and a remainder. Null or empty text yields a single-token piece, and invalid UTF-8 becomes the replacement
    character. Null and duplicate ids are handled by `deduplicate_by_id`. Other columns are ignored, and empty input
    produces empty output.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def tokenize_and_split(block: pa.RecordBatch) -> Columns:
        ids, bounds = text_encoder(tokenizer_json.value).encode(block["text"])
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
        lengths = np.diff(bounds) + 1
        n_pieces = -(-lengths // capacity)
        rows = np.repeat(np.arange(len(block)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_lengths = np.minimum(lengths[rows] - piece_indices * capacity, capacity)
        return {
            "doc_id": block["doc_id"].take(rows),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": binary_array(ids, ids.itemsize * lengths_to_offsets(piece_lengths)),
        }

    texts = deduplicate_by_id(select_id_and_text(docs)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return map_blocks(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
        SMALL_BLOCK_BYTES,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace `ids` with `ids_crc32`, which is sufficient for planning sequences and much cheaper to shuffle."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Sequences have no gaps and at most `capacity` tokens.

    Each piece needs a `doc_id`, a `piece` index and a `length` from 1 to `capacity`; any other length raises
    `ValueError`. Other columns are preserved unless they share a name with an added column. Ties are broken by
    `doc_id` and `piece`, so packing is deterministic. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    pieces = stash(pieces.drop("sequence_id", "offset"))
    n_pieces, n_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces don't have a length from 1 to {capacity}."
        )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    ship_package(spark)
    pending = pieces.select(F.struct("*").alias("row"))
    schema = StructType(
        [
            *pending.schema,
            *StructType.fromDDL("sequence_id long, offset long, is_draining boolean"),
        ]
    )
    finalized = []
    first_shard_id = 0
    n_shards = max(math.ceil(n_pieces / shard_pieces), 1)
    while True:
        shard_id = first_shard_id + F.pmod(
            F.xxhash64("row.doc_id", "row.piece"), F.lit(n_shards)
        )
        packed = (
            pending.withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(pack, schema)
        )
        if n_shards == 1:
            return union_all([*finalized, packed]).select(
                "row.*", "sequence_id", "offset"
            )
        packed = stash(packed)
        finalized.append(packed.filter("NOT is_draining"))
        pending = packed.filter("is_draining").select("row")
        first_shard_id = first_shard_id + n_shards
        n_shards = max(min(math.ceil(pending.count() / shard_pieces), n_shards // 2), 1)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces by `sequence_id` into `n_tokens`, `ids`, `doc_ids` and each piece's start in `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    rows = shard["row"].combine_chunks()
    rows = rows.take(
        np.lexsort([rows.field(name).to_numpy(False) for name in ("piece", "doc_id")])
    )
    lengths = rows.field("length").to_numpy()
    sizes = lengths.tolist()
    bins = improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)

    order = np.concatenate(bins)
    counts = np.array([len(pieces) for pieces in bins])
    bin_indices = np.repeat(np.arange(len(bins)), counts)
    offsets = lengths_to_offsets(lengths[order])
    return pa.table(
        {
            "row": rows.take(order),
            "sequence_id": (shard["shard"][0].as_py() << _BIN_BITS) + bin_indices,
            "offset": offsets[:-1] - offsets[lengths_to_offsets(counts)[bin_indices]],
            "is_draining": bin_indices == len(bins) - 1,
        }
    )
