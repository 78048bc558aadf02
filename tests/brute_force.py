"""Simple, unoptimised reference implementations used to verify the distributed operators."""

import heapq
from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def all_shortest_paths(edges: Iterable[tuple]) -> dict[tuple, tuple[int, int]]:
    """Return the minimum (cost, hops) for each connected pair of distinct nodes, using Dijkstra's algorithm."""
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    distances = {}
    for start in list(adjacency):
        queue = [(0, 0, start)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if (start, node) not in distances:
                distances[start, node] = (cost, hops)
                for dst, edge_cost in adjacency[node]:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, dst))
    return {
        (src, dst): distance for (src, dst), distance in distances.items() if src != dst
    }


def stationary_shares(edges: list[tuple], damping: float) -> dict:
    """Return the stationary distribution of a random walk over weighted edges by solving its balance equations."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    restart = weights.sum(axis=1) / weights.sum()
    transitions = np.array(
        [
            (
                damping * row / row.sum() + (1 - damping) * restart
                if row.any()
                else restart
            )
            for row in weights
        ]
    )
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - transitions.T + 1, np.ones(len(nodes))
            ),
        )
    )
