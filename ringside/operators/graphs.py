"""Graph algorithms implemented with joins and aggregations: root finding in forests, and PageRank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import struct_of
from ringside.operators.grouping import sum_by_key
from ringside.operators.skew import apply_by_group_size, max_group_rows
from ringside.sources.scratch import checkpoint, stage

MAX_NODES_IN_ONE_ROW = 255
ITERATIONS_PER_CHECK = 6

# Relative floating-point error caused by summation order in large sums. The convergence check ignores it.
_EPSILON = 1e-10


def with_roots(
    nodes: DataFrame, keys: Sequence[str], max_array_size: int = MAX_NODES_IN_ONE_ROW
) -> DataFrame:
    """Add the `root` and `depth` of each `node` by following `parent` pointers within its group.

    Every parent must be a node in the same group. Both columns are null if the path leads to a
    cycle. Pointer jumping resolves a chain of n nodes in log n iterations, using array operations
    for groups of up to `max_array_size` nodes and self-joins for larger ones.
    """
    return apply_by_group_size(
        nodes.select(*keys, "node", "parent"),
        keys,
        light=lambda light_df: _find_roots_in_arrays(
            light_df, keys, doublings=max_array_size.bit_length()
        ),
        heavy=lambda heavy_df: _find_roots_with_joins(heavy_df, keys),
        limit=max_array_size,
    )


def _find_roots_in_arrays(
    nodes: DataFrame, keys: Sequence[str], doublings: int
) -> DataFrame:
    def init_path(member: Column, index: Column) -> Column:
        parent_index = (F.array_position("members.node", member["parent"]) - 1).cast(
            "int"
        )
        return struct_of(
            reached=F.coalesce(parent_index, index),
            depth=member["parent"].isNotNull().cast("int"),
        )

    def double_paths(paths: Column, _: Column) -> Column:
        def extend_path(path: Column) -> Column:
            ancestor_path = F.get(paths, path["reached"])
            return struct_of(
                reached=ancestor_path["reached"],
                depth=path["depth"] + ancestor_path["depth"],
            )

        return F.transform(paths, extend_path)

    paths = F.aggregate(
        F.array_repeat(F.lit(0), doublings),
        F.transform("members", init_path),
        double_paths,
    )

    def with_root_and_depth(member: Column, path: Column) -> Column:
        ancestor = F.get("members", path["reached"])
        is_root = ancestor["parent"].isNull()
        return member.withField("root", F.when(is_root, ancestor["node"])).withField(
            "depth", F.when(is_root, path["depth"])
        )

    groups = nodes.groupBy(*keys).agg(
        F.collect_list(F.struct("node", "parent")).alias("members")
    )
    return groups.select(
        *keys, F.inline(F.zip_with("members", paths, with_root_and_depth))
    )


def _find_roots_with_joins(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    node_cols = [*keys, "node", "parent"]
    initial_path_exprs = [
        "coalesce(parent, node) AS reached",
        "IF(parent IS NULL, 0L, 1L) AS depth",
    ]
    paths = stage(
        nodes.selectExpr(*node_cols, *initial_path_exprs, "parent IS NULL AS rooted")
    )
    prev_unresolved_count = None
    # If an iteration resolves no new roots, all remaining paths lead to cycles.
    while (unresolved_count := paths.filter("NOT rooted").count()) not in (
        0,
        prev_unresolved_count,
    ):
        prev_unresolved_count = unresolved_count
        ancestor_paths = paths.selectExpr(
            *keys, "node AS reached", "struct(reached, depth, rooted) AS onward"
        )
        extended_paths = (
            paths.filter("NOT rooted")
            .join(ancestor_paths, [*keys, "reached"])
            .selectExpr(
                *node_cols,
                "onward.reached",
                "depth + onward.depth AS depth",
                "onward.rooted",
            )
        )
        paths = stage(paths.filter("rooted").unionByName(extended_paths))
    return paths.selectExpr(
        *node_cols,
        "IF(rooted, reached, NULL) AS root",
        "int(IF(rooted, depth, NULL)) AS depth",
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the damped `share` of each `source`'s score sent to each `node`, with `part` as the join salt."""
    transitions = edges.join(
        nodes.withColumnRenamed("node", "source").hint("merge"), "source"
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), "parts").alias("part"),
        F.col("target").alias("node"),
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    # A self-loop with a null share preserves each node and its previous score in the next iteration.
    self_loops = nodes.selectExpr("node AS source", "0L AS part", "node", "parts")
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    salted_scores = scores.selectExpr(
        "node AS source", "explode(sequence(0L, parts - 1)) AS part", "score"
    )
    # Force a sort-merge join: a broadcast would collect one side on the driver in every iteration.
    return (
        transitions.join(salted_scores.hint("merge"), ["source", "part"])
        .groupBy("node")
        .agg(
            F.expr("1 + coalesce(sum(share * score), 0) AS score"),
            F.expr("max(score) FILTER (WHERE share IS NULL) AS before"),
            F.expr("max(parts) AS parts"),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each `node`'s PageRank `score` and in/out weights from `edges` (`source`, `target`, `weight`).

    Scores sum to 1, dangling nodes distribute their score across all nodes, and `tolerance` bounds
    the relative error of every score.

    Scores are scaled during iteration so that the teleport term is 1. An iteration then needs no
    global sum, and convergence is checked only every few iterations. Nothing is broadcast.
    """
    edges = stage(edges)
    incoming = edges.selectExpr("target AS node", "weight AS weight_in")
    outgoing = edges.selectExpr(
        "source AS node", "weight AS weight_out", "true AS edges_out"
    )
    # Salt nodes with a high out-degree so that no single task processes all their edges.
    num_salts = F.floor(F.col("edges_out") / max_group_rows(edges.sparkSession)) + 1
    nodes = stage(
        sum_by_key(["node"], incoming, outgoing).withColumn("parts", num_salts)
    )
    transitions = stage(_build_transitions(edges, nodes, damping))

    scores = nodes.select("node", "parts", F.lit(1 / (1 - damping)).alias("score"))
    while True:
        for _ in range(ITERATIONS_PER_CHECK):
            # Truncate the lineage each iteration, as every task reports metrics for all earlier steps in its plan.
            scores = checkpoint(_propagate_scores(scores, transitions))
        stats = scores.selectExpr(
            f"max(abs(score - before) - {_EPSILON:e} * score) AS moved",
            "sum(score) AS total",
            "1 - avg(score - before) AS unit",
        ).first()
        if stats.moved is None or stats.moved <= tolerance / 4:
            normalized_scores = scores.select(
                "node", (F.col("score") / F.lit(stats.total)).alias("score")
            )
            return nodes.select("node", "weight_in", "weight_out").join(
                normalized_scores.hint("merge"), "node"
            )
        # Rescale by the teleport term that would have preserved the total score. This converges much faster.
        scores = scores.withColumn("score", F.col("score") / stats.unit)
