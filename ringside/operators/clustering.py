"""K-means clustering initialized from existing cluster assignments.

MLlib's k-means starts from random centroids. Starting from a meaningful assignment makes the result
reproducible, keeps cluster IDs stable, and guarantees a cost no higher than that of the initial assignment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = Mapping[int, Sequence[float]]


def _nearest_centroid(
    centroids: Centroids, features: Sequence[str], scales: Sequence[float]
) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        dimensions = zip(features, centroid, scales, strict=True)
        return " + ".join(
            f"pow(({name} - {mean:.17e}) * {scale:.17e}, 2)"
            for name, mean, scale in dimensions
        )

    candidates = (
        f"struct({build_distance_sql(centroid)} AS distance, {cluster_id} AS id)"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).id")


def refine_clusters(
    points: DataFrame, features: Sequence[str], min_stable_fraction: float = 0.99
) -> DataFrame:
    """Reassign each point's `cluster` to the nearest centroid until `min_stable_fraction` of points are unchanged.

    Distances are computed over `features` scaled to unit variance; constant features are ignored.
    Each iteration aggregates `points` to one row per cluster, so `points` should be cheap to read.
    """
    stddevs = points.select(
        *(F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features)
    ).first()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    centroid = F.array(*map(F.avg, features)).alias("centre")
    initial_cluster = F.col("cluster")
    previous_cluster = F.lit(None)
    current_cluster = initial_cluster
    while True:
        cluster_stats = (
            points.select(
                *features,
                current_cluster.alias("cluster"),
                previous_cluster.alias("earlier"),
            )
            .groupBy("cluster")
            .agg(
                centroid,
                F.expr("count(*) AS members"),
                F.expr("count_if(cluster = earlier) AS stayed"),
            )
            .collect()
        )
        if sum(row.stayed for row in cluster_stats) >= min_stable_fraction * sum(
            row.members for row in cluster_stats
        ):
            # Return the previous assignment, as that is the one this iteration validated against its own centroids.
            return points.withColumn("cluster", previous_cluster.cast("int"))
        # Never return the initial assignment, because it may put identical points in different clusters.
        previous_cluster = (
            previous_cluster if current_cluster is initial_cluster else current_cluster
        )
        current_cluster = _nearest_centroid(
            {row.cluster: row.centre for row in cluster_stats}, features, scales
        )
