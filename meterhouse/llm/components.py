"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join, the number of edges never grows, and no task has to hold a whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.lineage import prepare_lookup, materialize_and_coalesce


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each non-root `doc_id` with a `component_id`, the minimum ID in its connected component.

    The input is a two-column undirected edge list. Duplicate edges, self-loops and paths of any length are supported.
    """
    edges_df = (
        pairs_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    edges_df, _ = materialize_and_coalesce(edges_df)
    is_forest = False
    while True:
        # Once each node has a single parent, large-star preserves that invariant and small-star is a no-op.
        if not is_forest:
            edges_df, (moved_count,) = materialize_and_coalesce(
                _small_star(edges_df), F.count_if("moved")
            )
            is_forest = moved_count == 0
        edges_df, (moved_count,) = materialize_and_coalesce(
            _large_star(edges_df), F.count_if("moved")
        )
        if is_forest and moved_count == 0:
            return edges_df.selectExpr("node AS doc_id", "parent AS component_id")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and reattach its other parents to that minimum."""
    multi_parent_df = (
        edges_df.groupBy("node")
        .agg(F.min("parent").alias("least"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    joined_df = edges_df.join(
        prepare_lookup(multi_parent_df), "node", "left"
    ).withColumn("moved", F.expr("(parent > least) IS TRUE"))
    return joined_df.selectExpr(
        "IF(moved, parent, node) AS node", "coalesce(least, parent) AS parent", "moved"
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    min_parent_df = (
        edges_df.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    joined_df = edges_df.join(prepare_lookup(min_parent_df), "parent", "left")
    return joined_df.selectExpr(
        "node", "coalesce(least, parent) AS parent", "least IS NOT NULL AS moved"
    )
