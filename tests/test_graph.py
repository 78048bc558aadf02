"""Tests for graph operators against brute-force results, covering long chains, cycles, self-loops and parallel edges."""

import random

import pytest

from meterhouse.operators import graph
from meterhouse.operators.graph import (
    shortest_hops_from,
    stationary_distribution,
    find_nodes_reaching,
    shortest_paths,
)
from meterhouse.operators.lineage import checkpoint_and_measure
from meterhouse.plans.geo.classes import resolve_class_membership
from tests.brute_force import all_shortest_paths, stationary_shares
from tests.builders import make_df, make_input_df
from tests.compare import collect_sorted_rows, collect_sorted_values


def random_graph(seed, nodes, edges, least_cost=0):
    rng = random.Random(seed)
    node_ids = [f"n{i}" for i in range(nodes)]
    return [
        (rng.choice(node_ids), rng.choice(node_ids), rng.randint(least_cost, 4))
        for _ in range(edges)
    ]


GRAPHS = {
    "empty": [],
    "sparse": random_graph(1, nodes=30, edges=50),
    "dense": random_graph(2, nodes=8, edges=80),
    "ring": [(f"n{i}", f"n{(i + 1) % 70}", 1) for i in range(70)],
    "ladder": [(f"n{i}", f"n{i - step}", 1) for i in range(2, 12) for step in (1, 2)],
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture(
    params=[graph.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "too large to broadcast"]
)
def either_size(request, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_BYTES", request.param)


def test_shortest_paths_match_brute_force(spark, edges, either_size):
    result_df = shortest_paths(
        make_df(spark, "src string, dst string, cost int", edges)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*pair, *length) for pair, length in all_shortest_paths(edges).items()
    )


def test_shortest_hops_from_source_nodes_match_brute_force(spark, edges):
    sources = ["n0", "n11", "n11", "unknown"]
    result_df = shortest_hops_from(
        make_df(spark, "src string, dst string", edges),
        make_df(spark, "node string", zip(sources)),
    )
    paths = all_shortest_paths([(src, dst, 1) for src, dst, _ in edges])
    expected = {
        (*pair, hops) for pair, (hops, _) in paths.items() if pair[0] in sources
    }
    assert collect_sorted_rows(result_df) == sorted(
        expected | {(source, source, 0) for source in sources}
    )


def test_deep_class_hierarchy_has_bounded_iterations_and_row_counts(spark, monkeypatch):
    row_counts = []

    def count_and_checkpoint(df, aggregate):
        checkpointed_df, metric = checkpoint_and_measure(df, aggregate)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df, metric

    monkeypatch.setattr(graph, "checkpoint_and_measure", count_and_checkpoint)
    entities = ["Q9001", "Q9002", "Q9003"]
    triples = [(f"Q{depth}", "P279", f"Q{depth + 1}") for depth in range(499)] + [
        (entity, "P31", "Q0") for entity in entities
    ]
    result_df = resolve_class_membership(
        make_input_df(spark, "geo_triples", triples), instances_per_share=1
    )
    assert collect_sorted_rows(result_df) == sorted(
        (entity, f"Q{depth}", depth) for entity in entities for depth in range(500)
    )
    assert max(row_counts) == 500 and len(row_counts) < 30


def test_find_nodes_reaching_matches_brute_force(spark, edges):
    result_df = find_nodes_reaching(
        make_df(spark, "src string, dst string, cost int", edges), "n0"
    )
    assert collect_sorted_values(result_df, "node") == sorted(
        src for src, dst in all_shortest_paths(edges) if dst == "n0"
    )


def test_stationary_distribution_is_computed_per_graph(spark, either_size):
    graphs = {
        "dead ends": random_graph(3, nodes=15, edges=20, least_cost=1),
        "to and fro": [("a", "b", 1000), ("b", "a", 1)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    result_df = stationary_distribution(
        make_df(spark, "name string, src string, dst string, weight int", rows),
        "name",
        0.6,
    )
    for name, edges in graphs.items():
        shares = dict(
            collect_sorted_rows(
                result_df.filter(result_df.name == name), "node", "share"
            )
        )
        assert shares == pytest.approx(stationary_shares(edges, 0.6), rel=1e-3)
