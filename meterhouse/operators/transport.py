"""Minimum-cost allocation of supply to demand, solved as one transportation problem per group."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_transport_problem(
    lanes: DataFrame, *group_cols: str, tasks: int
) -> DataFrame:
    """Return the lanes used in each group's optimal solution, with the `amount` of flow on each.

    A lane is an edge from a `src` with a `supply` to a `dst` with a `demand`, at a `cost` per unit; all are
    integers. The optimal solution is the minimum-cost maximum flow.
    Each group is solved in one task, so the caller must ensure its number of lanes is bounded.
    """
    schema = f"{lanes.schema.toDDL()}, amount bigint"
    return (
        lanes.repartition(tasks, *group_cols)
        .groupBy(*group_cols)
        .applyInPandas(_solve_group, schema)
    )


def min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Compute the flow from rows to columns using successive shortest paths. An infinite cost means no edge."""
    flow = np.zeros(cost.shape, dtype=np.int64)
    supply = supply.copy()
    demand = demand.copy()
    while path := _find_augmenting_path(cost, flow, supply, demand):
        rows, columns = np.array(path).T
        reverse_edges = rows[:-1], columns[1:]
        amount = min(demand[columns[0]], supply[rows[-1]], *flow[reverse_edges])
        flow[rows, columns] += amount
        flow[reverse_edges] -= amount
        demand[columns[0]] -= amount
        supply[rows[-1]] -= amount
    return flow


def _find_augmenting_path(
    cost: np.ndarray, flow: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> list[tuple]:
    """Return the cheapest augmenting path's forward edges, last first. Reverse edges between them cancel earlier flow."""
    reverse_cost = np.where(flow > 0, -cost, np.inf)
    row_cost = np.where(supply > 0, 0.0, np.inf)
    row_parent = np.full(len(supply), -1)
    column_cost = np.full(len(demand), np.inf)
    column_parent = np.full(len(demand), -1)
    while _relax_edges(column_cost, column_parent, row_cost + cost.T):
        _relax_edges(row_cost, row_parent, column_cost + reverse_cost)

    sink_cost = np.where(demand > 0, column_cost, np.inf)
    path = []
    column = sink_cost.argmin() if np.isfinite(sink_cost.min()) else -1
    while column >= 0:
        path.append((column_parent[column], column))
        column = row_parent[column_parent[column]]
    return path


def _relax_edges(
    best_cost: np.ndarray, parent: np.ndarray, candidate_costs: np.ndarray
) -> bool:
    """Update each node's best cost and parent in place from its row of candidates, and return whether any improved."""
    min_cost = candidate_costs.min(axis=1)
    improved = min_cost < best_cost
    best_cost[improved], parent[improved] = min_cost[improved], candidate_costs[
        improved
    ].argmin(axis=1)
    return improved.any()


def _solve_group(lanes: pd.DataFrame) -> pd.DataFrame:
    _, first_src_index, rows = np.unique(
        lanes["src"], return_index=True, return_inverse=True
    )
    _, first_dst_index, columns = np.unique(
        lanes["dst"], return_index=True, return_inverse=True
    )
    cost = np.full((len(first_src_index), len(first_dst_index)), np.inf)
    cost[rows, columns] = lanes["cost"]
    flow = min_cost_flow(
        cost,
        lanes["supply"].to_numpy()[first_src_index],
        lanes["demand"].to_numpy()[first_dst_index],
    )
    return lanes.assign(amount=flow[rows, columns]).query("amount > 0")
