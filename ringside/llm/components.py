"""Connected components for graphs of any size, using iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.salting import salted_lookup_join
from ringside.llm.tasks import Batches, prepare, runs
from ringside.sources.scratch import stage

EDGES_PER_TASK = 250_000


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a copy of `labels` after adding the `src`-`dst` edges. Each label is the smallest index in its component."""
    labels = labels.copy()
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Assign each `node` in `edges` (long columns `one` and `other`) a `label`: its component's representative node.

    Each iteration maps every node to the one with the lowest hash among itself and its neighbours.
    In expectation this removes a constant fraction of the nodes, even in a long chain. Once at most
    `links_per_task` edges remain, a single task labels them with union-find.
    """
    normalized_edges = edges.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    edges = stage(normalized_edges.filter("one != other").distinct())
    if edges.count() <= links_per_task:
        return _label_by_union_find(edges, links_per_task)

    endpoints = edges.select(
        F.explode(F.array("one", "other")).alias("node"), "one", "other"
    )
    min_hash_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(iteration), endpoint), F.col(endpoint).alias("onto")
            )
            for endpoint in ("one", "other")
        )
    )
    node_mapping = stage(
        endpoints.groupBy("node").agg(F.min(min_hash_endpoint)["onto"].alias("onto"))
    )
    for endpoint, opposite in (("one", "other"), ("other", "one")):
        remapped_edges = salted_lookup_join(
            edges,
            node_mapping.withColumnRenamed("node", endpoint),
            endpoint,
            [opposite],
        )
        edges = remapped_edges.select(F.col("onto").alias(endpoint), opposite)

    contracted_labels = connected_components(
        edges, links_per_task, iteration + 1
    ).withColumnRenamed("node", "onto")
    labels = (
        node_mapping.select("onto").distinct().join(contracted_labels, "onto", "left")
    )
    return salted_lookup_join(node_mapping, labels, "onto", ["node"]).select(
        "node", F.coalesce("label", "onto").alias("label")
    )


def _label_by_union_find(edges: DataFrame, max_edges: int) -> DataFrame:
    def label_nodes(batches: Batches) -> Batches:
        for graph in runs(batches, max_edges):
            nodes, endpoint_indices = np.unique(
                np.concatenate([graph["one"], graph["other"]]), return_inverse=True
            )
            labels = union_components(
                np.arange(len(nodes)), *np.split(endpoint_indices, 2)
            )
            yield pa.record_batch({"node": nodes, "label": nodes[labels]})

    prepare(edges.sparkSession)
    return edges.coalesce(1).mapInArrow(label_nodes, "node long, label long")
