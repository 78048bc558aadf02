"""Path and random walk algorithms for directed graphs, represented as DataFrames of edges from `src` to `dst`.

All algorithms use joins and aggregations, so a graph doesn't need to fit on one machine. Cycles, self-loops
and duplicate edges are supported, and there is no depth limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.lineage import (
    MAX_BROADCAST_BYTES,
    prepare_lookup,
    checkpoint,
    checkpoint_and_measure,
    size_in_bytes,
)

# A path length packs the hop count into these low bits and the cost into the high bits. Lengths add and compare
# like (cost, hops) pairs, while their minimum is a plain hash aggregation over one integer.
_HOP_BITS = 24
_HOPS_SQL = f"CAST(length & {2**_HOP_BITS - 1} AS int)"

_STEPS_PER_CHECKPOINT = 8


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total `cost`, and the fewest `hops` at that cost, for each connected pair of distinct nodes.

    Edge costs must be non-negative integers. Each iteration doubles the hop limit: a shortest path of more
    than k hops is a shortest path of exactly k hops followed by another shortest path.
    """
    paths = edges.selectExpr(
        "src", "dst", f"shiftleft(CAST(cost AS bigint), {_HOP_BITS}) + 1 AS length"
    )
    hop_limit = 1
    n_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        shortest = (
            paths.filter("src != dst")
            .groupBy("src", "dst")
            .agg(F.min("length").alias("length"))
        )
        metrics = F.struct(F.expr(f"max({_HOPS_SQL})"), size_in_bytes(shortest))
        best, (max_hops, size) = checkpoint_and_measure(shortest, metrics)
        if max_hops != hop_limit:
            return best.selectExpr(
                "src",
                "dst",
                f"shiftright(length, {_HOP_BITS}) AS cost",
                f"{_HOPS_SQL} AS hops",
            )
        prefixes = best.filter(f"{_HOPS_SQL} = {hop_limit}").selectExpr(
            "src", "dst AS via", "length AS head"
        )
        suffixes = best.selectExpr("src AS via", "dst", "length AS tail")
        if size <= MAX_BROADCAST_BYTES:
            # Without repartitioning, Spark would run this small input in one task despite the join's fan-out.
            prefixes = prefixes.repartition(n_partitions, "src")
            suffixes = F.broadcast(suffixes)
        paths = best.union(
            prefixes.join(suffixes, "via").selectExpr(
                "src", "dst", "head + tail AS length"
            )
        )
        hop_limit *= 2


def shortest_hops_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `src` in single-column `sources` to every reachable `dst`, including itself.

    Only paths from the sources are stored, and each iteration extends those improved by the previous one. To traverse
    long chains quickly, each iteration also adds one shortcut per node, twice as long as its previous one, following
    the minimum-ID successors (pointer jumping). This takes about log2(nodes) rows per node in addition to the result.
    """
    steps, n_edges = checkpoint_and_measure(
        edges.selectExpr("src", "dst", "1L AS hops").distinct(), F.count("*")
    )
    jumps = (
        steps.filter("src != dst")
        .groupBy("src")
        .agg(F.min("dst").alias("dst"), F.min("hops").alias("hops"))
    )
    best = checkpoint(
        sources.toDF("src")
        .distinct()
        .selectExpr("src", "src AS dst", "0L AS hops", "true AS is_new")
    )
    n_updated = n_jumps = n_edges
    while n_updated:
        if n_jumps:
            doubled = _extend_paths(jumps, jumps).filter(
                f"src != dst AND hops <= {n_edges}"
            )
            jumps, n_jumps = checkpoint_and_measure(doubled, F.count("*"))
            steps = steps.union(jumps)
        candidates = _extend_paths(best.filter("is_new"), steps).selectExpr(
            "*", "NULL AS known"
        )
        merged = (
            candidates.union(best.selectExpr("src", "dst", "hops", "hops AS known"))
            .groupBy("src", "dst")
            .agg(
                F.min("hops").alias("hops"),
                F.expr("NOT min(hops) <=> min(known) AS is_new"),
            )
        )
        best, n_updated = checkpoint_and_measure(merged, F.count_if("is_new"))
    return best.drop("is_new")


def find_nodes_reaching(edges: DataFrame, target: str) -> DataFrame:
    """Return every `node` with a path to `target`, excluding the target itself.

    Each iteration redirects an edge past its destination if that node has a single successor or an edge to the target.
    This halves the length of chains and, unlike a transitive closure, never increases the number of edges.
    """
    at_target = F.col("dst") == target
    edges = edges.select("src", "dst").filter(
        (F.col("src") != target) & (F.col("src") != F.col("dst"))
    )
    prev_n_at_target = None
    while True:
        sole_successor = F.when(F.min("dst") == F.max("dst"), F.min("dst"))
        next_hop = (
            F.when(F.bool_or(at_target), target)
            .otherwise(sole_successor)
            .alias("onward")
        )
        shortcuts = (
            edges.groupBy("src")
            .agg(next_hop)
            .filter("onward IS NOT NULL")
            .withColumnRenamed("src", "dst")
        )
        updated = edges.join(prepare_lookup(shortcuts), "dst", "left").selectExpr(
            "src", "coalesce(onward, dst) AS dst"
        )
        edges, n_at_target = checkpoint_and_measure(
            updated.filter("src != dst"), F.count_if(at_target)
        )
        if n_at_target == prev_n_at_target:
            return edges.filter(at_target).selectExpr("src AS node").distinct()
        prev_n_at_target = n_at_target


def stationary_distribution(
    edges: DataFrame, group_col: str, damping: float, tolerance: float = 5e-5
) -> DataFrame:
    """Compute the stationary distribution of a random walk with restart on each group's weighted graph.

    With probability `damping`, the walk follows an edge chosen in proportion to its `weight`. Otherwise, and always
    at a dangling node, it restarts at a node chosen in proportion to its outgoing weight. Returns `restart_share` and
    `share` per `node` once the relative change in every node's visits in one iteration is at most `tolerance`.
    """
    transitions = _moves(
        checkpoint(
            edges.groupBy(group_col, "src", "dst").agg(F.sum("weight").alias("weight"))
        ),
        group_col,
    )
    transitions, size = checkpoint_and_measure(transitions, size_in_bytes(transitions))
    lookup = F.broadcast(transitions) if size <= MAX_BROADCAST_BYTES else transitions

    # Walks ending at dangling nodes use the same restart distribution, so omitting them only rescales the result.
    new_visits = F.expr(f"restarts + {damping}D * sum(chance * visits) AS visits")
    prev_visits = F.expr("max(IF(src = dst, visits, NULL)) AS before")
    nodes = transitions.filter("weight = 0").selectExpr(
        group_col, "dst", f"restarts / {1 - damping}D AS visits"
    )
    max_change = 1.0
    while max_change and max_change > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            outgoing = nodes.selectExpr(group_col, "dst AS src", "visits").join(
                lookup, [group_col, "src"]
            )
            nodes = outgoing.groupBy(group_col, "dst", "restarts").agg(
                new_visits, prev_visits
            )
        nodes, max_change = checkpoint_and_measure(
            nodes, F.expr("max(abs(1 - try_divide(before, visits)))")
        )

    totals = nodes.groupBy(group_col).agg(
        F.sum("visits").alias("all_visits"), F.sum("restarts").alias("all_restarts")
    )
    shares = (
        "restarts / all_restarts AS restart_share",
        "visits / all_visits AS share",
    )
    return nodes.join(totals, group_col).selectExpr(group_col, "dst AS node", *shares)


def _extend_paths(paths: DataFrame, steps: DataFrame) -> DataFrame:
    left = paths.selectExpr("src", "dst AS via", "hops")
    right = steps.selectExpr("src AS via", "dst", "hops AS more")
    return left.join(right, "via").selectExpr("src", "dst", "hops + more AS hops")


def _moves(edges: DataFrame, group_col: str) -> DataFrame:
    """Return each edge with its transition probability (`chance`) and the restart weight of its `dst` (`restarts`).

    Every node also gets a zero-weight self-loop so that it stays in the result of each iteration.
    """
    edges = edges.filter("weight > 0")
    nodes = edges.selectExpr(
        group_col,
        "inline(array(struct(src, weight), struct(dst AS src, 0L AS weight)))",
    )
    nodes = nodes.groupBy(group_col, "src").agg(F.sum("weight").alias("leaving"))
    return (
        edges.union(nodes.selectExpr(group_col, "src", "src AS dst", "0L AS weight"))
        .join(nodes, [group_col, "src"])
        .join(nodes.toDF(group_col, "dst", "restarts"), [group_col, "dst"])
        .selectExpr(
            group_col,
            "src",
            "dst",
            "weight",
            "restarts",
            "IF(weight = 0, 0D, weight / leaving) AS chance",
        )
    )
