"""Groups of near duplicates against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm import jobs, near_duplicates
from meterhouse.llm.components import connected_components
from meterhouse.llm.near_duplicates import near_duplicate_groups
from meterhouse.llm.shingles import (
    Banding,
    ParitySketch,
    are_similar,
    compute_signatures,
)
from meterhouse.session import clone_session
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    make_docs_df,
    assign_ids,
    random_text,
)


def assert_matches_brute_force(result_df, texts, min_percent):
    actual = collect_by_id(result_df)
    expected = brute_force.near_duplicate_groups(texts, min_percent)
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    assert all(
        row.n_shingles == len(brute_force.shingles(texts[doc_id]))
        for doc_id, row in actual.items()
    )
    return actual


def signatures_of(texts):
    return compute_signatures(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts}), 5, Banding()
    )


def test_tensoring_shares_minhashes_across_tables():
    banding = Banding.finding(0.85, 1e-5)
    assert (banding.half_keys * banding.minhashes_per_half, banding.tables) == (80, 190)


def test_half_key_collisions_match_binomial_mean_and_variance():
    pairs = [(random_text(seed, 104), random_text(seed, 89)) for seed in range(1500)]
    keys = np.array(
        signatures_of([text for pair in pairs for text in pair])[
            "half_keys"
        ].to_pylist()
    )
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.85**4
    assert collision_counts.mean() == pytest.approx(20 * collision_prob, rel=0.02)
    assert collision_counts.var() == pytest.approx(
        20 * collision_prob * (1 - collision_prob), rel=0.15
    )


def test_parity_sketch_has_no_false_negatives_and_few_false_positives():
    texts = [
        replace_random_words(random_text(1, length), length, length % 3)
        for length in range(50, 150)
    ]
    signatures = signatures_of(texts)
    sketches = map(
        ParitySketch, signatures["n_shingles"].tolist(), signatures["parities"]
    )
    pairs = combinations(zip(sketches, map(brute_force.shingles, texts)), 2)
    outcomes = [
        (a.may_resemble(b, 80), are_similar(a_set, b_set, 80))
        for (a, a_set), (b, b_set) in pairs
    ]
    assert (False, True) not in outcomes
    assert outcomes.count((True, False)) < outcomes.count((False, False)) / 10


def test_connected_components_handles_long_chain_self_loops_and_duplicate_edges(spark):
    ids = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(ids[:200], ids[1:200]),
        *((ids[200], neighbor) for neighbor in ids[200:] * 2),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == {
        node: root
        for node, root in brute_force.smallest_reachable(ids, edges).items()
        if node != root
    }


def test_connected_components_size_estimate_does_not_compound_across_iterations(
    spark, capsys
):
    components_df = connected_components(spark.range(40).selectExpr("id", "id + 1"))
    components_df.explain("cost")
    estimates = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert estimates and all(
        re.fullmatch(r"[\d.]+ (B|KiB)", estimate) for estimate in estimates
    ), estimates
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 41), 0)


def test_bucket_assignment_does_not_broadcast_table_keys(spark, many_tasks, capsys):
    half_keys_expr = (
        "transform(sequence(1, 20), half -> xxhash64(id DIV 2, half)) AS half_keys"
    )
    members_df = near_duplicates._assign_buckets(
        spark.range(4000).selectExpr("id AS doc_id", half_keys_expr)
    )
    members_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(members_df.collect()) == [
        (doc_id - doc_id % 2, doc_id) for doc_id in range(4000)
    ]


def test_handles_threshold_boundary_chains_duplicates_and_edge_cases(spark):
    at_threshold = [
        random_text(seed, length) for seed in range(10) for length in (104, 89)
    ]
    below_threshold = [
        random_text(seed, length) for seed in range(10, 20) for length in (104, 88)
    ]
    chain = [
        " ".join(random_text(30, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    random.Random(1).shuffle(chain)
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *at_threshold,
            *below_threshold,
            *chain,
            *EDGE_CASE_TEXTS,
            chain[7].upper(),
        ]
    )
    assert_matches_brute_force(
        near_duplicate_groups(make_docs_df(spark, texts), 85), texts, 85
    )


@pytest.mark.parametrize("tile_size", [8, 512])
def test_large_groups_near_threshold_match_brute_force(spark, tile_size):
    similar = [replace_random_words(random_text(1, 200), seed, 1) for seed in range(80)]
    borderline = [
        replace_random_words(random_text(2, 90), seed, 1 + seed % 3)
        for seed in range(120)
    ]
    texts = assign_ids(random.Random(1).sample(similar + borderline, 200))
    assert_matches_brute_force(
        near_duplicate_groups(make_docs_df(spark, texts), 85, tile_size=tile_size),
        texts,
        85,
    )


def test_multi_tile_group_merges_with_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    texts = {
        doc_id: replace_random_words(random_text(1, 200), doc_id, min(doc_id, 1))
        for doc_id in range(1500)
    }
    groups_df = near_duplicate_groups(make_docs_df(spark, texts), 85, tile_size=16)
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert len(pair_counts) <= 2 and sum(pair_counts) < 10 * len(texts)


def test_small_graph_does_not_use_all_shuffle_partitions_per_iteration(spark):
    conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = clone_session(spark, conf)
    sc = spark.sparkContext
    texts = assign_ids(
        [
            " ".join(random_text(30, 400).split()[start : start + 100])
            for start in range(0, 300, 6)
        ]
    )
    sc.setLocalProperty("spark.jobGroup.id", "chain of texts")
    try:
        assert_matches_brute_force(
            near_duplicate_groups(make_docs_df(session, texts), 85), texts, 85
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("chain of texts")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        < 20 * 40
    )


def test_job_keeps_lowest_doc_id_per_group(spark, data_dir, corpus):
    rows_by_id = assert_matches_brute_force(
        jobs.near_dedup(spark, data_dir), corpus, 85
    )
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == {
        row.component_id for row in rows_by_id.values()
    }
