"""k-means clustering initialized from existing cluster assignments."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]


def refine_clusters(
    df: DataFrame, vector_col: str, cluster_col: str, k: int
) -> DataFrame:
    """Refine the assignments in `cluster_col` with Lloyd's algorithm until each vector is nearest to its own centroid.

    No iteration increases the sum of squared distances, so the result is at least as good as the initial
    assignment; MLlib's k-means, which does its own initialization, can't guarantee that. Cluster IDs start at 0,
    and all `k` are used if there are that many distinct vectors. Only the `k` centroids are collected to the driver.
    """
    centroids: Centroids = []
    assigned = df
    while True:
        updated = _reseed_empty_clusters(
            df, vector_col, _collect_centroids(assigned, vector_col, cluster_col), k
        )
        if len(updated) == len(centroids) and all(
            math.dist(new, old) < 1e-12 for new, old in zip(updated, centroids)
        ):
            return assigned
        centroids = updated
        distances = _squared_distances(vector_col, centroids)
        assigned = df.withColumn(
            cluster_col,
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )


def cluster_means(df: DataFrame, vector_col: str, cluster_col: str) -> DataFrame:
    """Compute each cluster's `mean` at each `position` of the vector."""
    elements = df.select(
        cluster_col, F.posexplode(vector_col).alias("position", "value")
    )
    return elements.groupBy(cluster_col, "position").agg(F.avg("value").alias("mean"))


def _collect_centroids(df: DataFrame, vector_col: str, cluster_col: str) -> Centroids:
    centroids: dict[int, list[float]] = {}
    for cluster_id, _, mean in sorted(
        cluster_means(df, vector_col, cluster_col).collect()
    ):
        centroids.setdefault(cluster_id, []).append(mean)
    return list(centroids.values())


def _reseed_empty_clusters(
    df: DataFrame, vector_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the vector farthest from its nearest existing centroid."""
    while 0 < len(centroids) < k:
        distances = df.select(
            F.array_min(_squared_distances(vector_col, centroids)).alias("gap"),
            vector_col,
        )
        max_distance, farthest = distances.agg(
            F.max(F.struct("gap", vector_col))
        ).first()[0]
        if max_distance < 1e-24:
            break
        centroids = [*centroids, farthest]
    return centroids


def _squared_distances(vector_col: str, centroids: Centroids) -> Column:
    literals = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squares = f"zip_with({vector_col}, centre, (x, y) -> (x - y) * (x - y))"
    return F.expr(
        f"transform(array({literals}), centre -> aggregate({squares}, 0D, (total, x) -> total + x))"
    )
