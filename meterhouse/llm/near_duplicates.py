"""Grouping near duplicates: tensored MinHash banding finds candidates, and their full shingle sets decide.

Texts with equal sets are searched once. The others meet in the buckets of the hash tables, and links are then drawn
in passes of growing effort, each on the buckets that still hold several components. In a pass a document tries only
a few partners, so a group of any size joins up through about one link per member. A bucket is left only when every
pair in it is connected, ruled out by parity bits, or compared in full. So nothing is capped, and the one way to miss
a link is for its texts to share no bucket, whose chance is a parameter.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.components import connected_components
from meterhouse.llm.corpus import (
    SMALL_BLOCK_BYTES,
    Columns,
    find_duplicate_keys,
    select_id_and_text,
    map_batches,
    map_blocks,
    deduplicate_by_id,
)
from meterhouse.llm.shingles import (
    SIGNATURE_SCHEMA,
    Banding,
    ParitySketch,
    are_similar,
    shingle_set,
    compute_signatures,
)
from meterhouse.operators.frames import union_all
from meterhouse.operators.lineage import (
    prepare_lookup,
    checkpoint,
    stash,
    materialize_and_coalesce,
)

_BUDGET_GROWTH_FACTOR = 8
_ROWS_PER_BATCH = 10_000
# A key-only hash table on the driver takes several times the raw key size, and the joined rows are cheap to shuffle.
_MAX_BROADCAST_KEY_BYTES = 4 * 2**20

_TABLE_KEYS_SQL = """flatten(transform(
    half_keys, (one, i) -> transform(slice(half_keys, i + 2, size(half_keys)), other -> xxhash64(one, other))
))"""


class _TileMember(NamedTuple):
    """A document in a tile (a bounded subset of a bucket). Probes (`seeks`) are compared with targets (`sought`)."""

    bucket: int
    tile: int
    doc_id: int
    component_id: int
    in_main: bool
    seeks: bool
    sought: bool
    n_shingles: int
    parities: bytes


def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    miss_chance: float = 1e-5,
    tile_size: int = 512,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents share an edge if the Jaccard similarity of their word shingles, with A-Z lowercased, is at least
    `min_percent`. The false negative rate is at most `miss_chance` at that threshold and far lower above it.

    Text shorter than a shingle counts as one shingle, and long text is not truncated. Text that is null or has no
    words has no shingles and matches nothing. Null and duplicate ids are handled by `deduplicate_by_id`. Other
    columns are ignored, and empty input produces empty output.
    """
    banding = Banding.finding(min_percent / 100, miss_chance)
    docs = deduplicate_by_id(select_id_and_text(docs))
    signatures = stash(
        map_blocks(
            docs,
            lambda block: compute_signatures(block, shingle_words, banding),
            SIGNATURE_SCHEMA,
            SMALL_BLOCK_BYTES,
        )
    )

    duplicate_digests = find_duplicate_keys(
        signatures.filter("n_shingles > 0"), "digest"
    )
    with_original_id = signatures.join(duplicate_digests, "digest", "left").withColumn(
        "original", F.coalesce("first", "doc_id")
    )
    members, _ = materialize_and_coalesce(
        _assign_buckets(with_original_id.filter("doc_id = original"))
    )

    candidate_ids = prepare_lookup(members.select("doc_id").distinct())
    texts = stash(
        docs.join(candidate_ids, "doc_id", "left_semi").select(
            "doc_id", F.col("text").cast("binary")
        )
    )
    sketches = signatures.select("doc_id", "n_shingles", "parities").join(
        candidate_ids, "doc_id", "left_semi"
    )
    components = _find_duplicate_components(
        members, prepare_lookup(sketches), texts, min_percent, shingle_words, tile_size
    )
    with_components = with_original_id.join(
        components.withColumnRenamed("doc_id", "original"), "original", "left"
    )
    return with_components.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, original) AS component_id"
    )


def _assign_buckets(signed: DataFrame) -> DataFrame:
    """Return (`bucket`, `doc_id`) rows such that any two documents with the same table key share a bucket.

    A half key unique to one document cannot produce a collision, so it is dropped before half keys are paired. Near
    duplicates collide in most tables, so all keys with the same minimum `doc_id` are merged into one bucket with that
    id. A member of a large cluster then belongs to only a few buckets instead of one per table.
    """
    half_keys = signed.select(F.explode("half_keys").alias("half_key"), "doc_id")
    duplicate_keys = prepare_lookup(
        half_keys.groupBy("half_key").count().filter("count > 1").drop("count"),
        _MAX_BROADCAST_KEY_BYTES,
    )
    shared_half_keys = half_keys.join(duplicate_keys, "half_key", "left_semi")
    keys_by_doc = checkpoint(
        shared_half_keys.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("half_key")).alias("half_keys")
        )
    )
    table_keys = keys_by_doc.selectExpr(
        f"explode({_TABLE_KEYS_SQL}) AS table_key", "doc_id"
    )
    buckets = find_duplicate_keys(table_keys, "table_key", _MAX_BROADCAST_KEY_BYTES)
    return (
        table_keys.join(buckets, "table_key")
        .selectExpr("first AS bucket", "doc_id")
        .distinct()
    )


def _find_duplicate_components(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    min_percent: int,
    shingle_words: int,
    tile_size: int,
) -> DataFrame:
    """Return the connected components formed by near-duplicate pairs within buckets."""
    members = members.withColumn("component_id", F.col("doc_id"))
    components = members.drop("bucket").limit(0)
    budget = 1
    while True:
        members, (max_outside_main,) = materialize_and_coalesce(
            _filter_multi_component_buckets(members), F.max("outsiders")
        )
        if not max_outside_main:
            return components
        members = _with_tiling(members, budget, tile_size)
        is_within_budget = (
            F.dense_rank().over(Window.partitionBy("doc_id").orderBy("partner"))
            <= budget
        )
        candidates = _generate_candidate_pairs(
            members.join(sketches, "doc_id"), budget + 1, min_percent
        )
        count_exprs = F.count_if("is_tried"), F.count_if(~F.col("is_tried"))
        candidates, (n_selected, n_deferred) = materialize_and_coalesce(
            candidates.withColumn("is_tried", is_within_budget), *count_exprs
        )
        if n_selected:
            selected_pairs = (
                candidates.filter("is_tried").select("doc_id", "partner").distinct()
            )
            edges, (n_edges,) = materialize_and_coalesce(
                _confirmed(selected_pairs, texts, min_percent, shingle_words),
                F.count("*"),
            )
            components = (
                connected_components(components.union(edges)) if n_edges else components
            )
        if not n_deferred and max_outside_main <= budget * tile_size:
            return components

        pending_buckets = union_all(
            [candidates.filter("NOT is_tried"), members.filter("NOT is_whole")]
        ).select("bucket")
        members = (
            members.select("bucket", "doc_id")
            .join(prepare_lookup(pending_buckets.distinct()), "bucket", "left_semi")
            .join(prepare_lookup(components), "doc_id", "left")
            .selectExpr(
                "bucket", "doc_id", "coalesce(component_id, doc_id) AS component_id"
            )
        )
        budget *= _BUDGET_GROWTH_FACTOR


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds the bucket's `size`, its largest component (`main_id`) and the number of members outside it (`outsiders`).
    """
    bucket_stats = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.expr("min(struct(-count AS fewer, component_id)) AS main"),
        )
        .selectExpr(
            "bucket",
            "size",
            "main.component_id AS main_id",
            "size + main.fewer AS outsiders",
        )
    )
    return members.join(prepare_lookup(bucket_stats.filter("outsiders > 0")), "bucket")


def _with_tiling(members: DataFrame, budget: int, tile_size: int) -> DataFrame:
    """Add the columns that determine how each bucket is partitioned into tiles.

    Members of a bucket's main component need not be compared with each other. If the remaining members fit in
    `budget` tiles, each is compared with every member and the search is exhaustive (`is_whole`). Otherwise, this pass
    only compares members within the same tile. Tile assignments are rehashed on each pass, which connects a very
    large cluster of near duplicates in linear time.
    """
    return members.selectExpr(
        "*",
        f"xxhash64(bucket, doc_id, {budget}) AS lot",
        "component_id = main_id AS in_main",
        f"ceil(size / {tile_size}) AS parts",
        f"ceil(outsiders / {tile_size}) AS seeker_parts",
        f"outsiders <= {budget * tile_size} AS is_whole",
    )


def _generate_candidate_pairs(
    members: DataFrame, max_candidates: int, min_percent: int
) -> DataFrame:
    """Pair each probe in a tile with the `max_candidates` smallest ids in other components that pass the parity filter."""
    tile_ids_sql = """CASE
        WHEN NOT is_whole THEN array(part)
        WHEN in_main THEN sequence(part, seeker_parts * parts - 1, parts)
        ELSE array_union(
            sequence(part, seeker_parts * parts - 1, parts),
            sequence(seeker_part * parts, (seeker_part + 1) * parts - 1)
        )
    END"""
    tiled = (
        members.selectExpr(
            "*", "pmod(lot, parts) AS part", "pmod(lot, seeker_parts) AS seeker_part"
        )
        .selectExpr("*", f"explode({tile_ids_sql}) AS tile")
        .selectExpr(
            "*",
            "NOT in_main AND (NOT is_whole OR tile DIV parts = seeker_part) AS seeks",
        )
        .selectExpr("*", "tile % parts = part AS sought")
        .select(*_TileMember._fields)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "doc_id")
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _TileMember(*row)
            for batch in batches
            for row in zip(*(column.to_numpy(False).tolist() for column in batch))
        )
        tiles = (list(tile) for _, tile in groupby(rows, attrgetter("bucket", "tile")))
        candidates = (
            pair
            for tile in tiles
            for pair in _generate_tile_candidates(tile, max_candidates, min_percent)
        )
        while batch_rows := list(islice(candidates, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values) for values in zip(*batch_rows)],
                ["bucket", "doc_id", "partner"],
            )

    return map_batches(
        tiled, generate_candidates, "bucket long, doc_id long, partner long"
    )


def _generate_tile_candidates(
    tile: list[_TileMember], max_candidates: int, min_percent: int
) -> Iterator[tuple[int, int, int]]:
    """Yield a tile's candidate pairs. If neither document is in the main component, the larger id is the probe."""
    member_sketches = [
        (member, ParitySketch(member.n_shingles, member.parities)) for member in tile
    ]
    targets = [
        (member.doc_id, member.component_id, member.in_main, sketch)
        for member, sketch in member_sketches
        if member.sought
    ]
    for probe, probe_sketch in member_sketches:
        if probe.seeks:
            candidate_ids = (
                doc_id
                for doc_id, component_id, in_main, sketch in targets
                if (in_main or doc_id < probe.doc_id)
                and component_id != probe.component_id
                and probe_sketch.may_resemble(sketch, min_percent)
            )
            yield from (
                (probe.bucket, probe.doc_id, candidate_id)
                for candidate_id in islice(candidate_ids, max_candidates)
            )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least `min_percent`."""

    def verify_pairs(block: pa.RecordBatch) -> Columns:
        text_pairs = zip(block["text"].to_pylist(), block["other"].to_pylist())
        shingle_set_pairs = (
            [shingle_set(text, shingle_words) for text in pair] for pair in text_pairs
        )
        return block.filter(
            pa.array([are_similar(*pair, min_percent) for pair in shingle_set_pairs])
        )

    exploded_pairs = pairs.selectExpr(
        "doc_id AS seeker", "partner", "explode(array(doc_id, partner)) AS doc_id"
    )
    pairs_with_texts = (
        texts.join(prepare_lookup(exploded_pairs), "doc_id")
        .groupBy("seeker", "partner")
        .agg(F.collect_list("text").alias("texts"))
        .selectExpr("seeker", "partner", "texts[0] AS text", "texts[1] AS other")
    )
    return map_blocks(pairs_with_texts, verify_pairs, "seeker long, partner long")
