"""Hamming-distance search over 64-bit fingerprints, using a Gray-order hierarchical index.

Neighbours in Gray order share most of their bits. The index recursively groups them under nodes that store the
shared bits as a masked pattern. A search accumulates the Hamming distance as it descends and prunes a subtree
as soon as the distance exceeds the limit. (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015.)

To distribute the work, the bits are split into blocks such that near duplicates must match on some of them,
and one tree is built per value of those blocks. A tree too large for one task is range-partitioned into slices
in Gray order. The levels above the slices are DataFrames, traversed by joins with the same pruning, so only
slice pairs that may contain an edge are compared.
"""

from __future__ import annotations

import itertools
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.components import union_components
from ringside.llm.tasks import (
    Batches,
    prepare,
    concat_ranges,
    runs,
    get_shuffle_partitions,
)
from ringside.sources.scratch import stage

SLICE_ROWS = 16_384
_FANOUT = 4
_SLICE_FANOUT = 8
_QUERY_BATCH_SIZE = 128
_SLICES_PER_TASK = 64

_SEARCH_RESULT_SCHEMA = (
    "one array<long>, other array<long>,"
    " slices array<struct<tree: long, start: long, mask: long, pattern: long, members: array<long>>>"
)


class _IndexLevel(NamedTuple):
    """One level of the index. `mask` selects the bits shared by a node's leaves and not covered by an ancestor."""

    mask: np.ndarray
    pattern: np.ndarray
    first_leaf: np.ndarray
    last_leaf: np.ndarray
    first_child: np.ndarray | None = None
    children: np.ndarray | None = None


class GrayIndex:
    """A forest index over unsigned `fingerprints`, which must be sorted by `tree_ids` and then by Gray rank."""

    def __init__(self, fingerprints: np.ndarray, tree_ids: np.ndarray):
        leaves = np.arange(len(fingerprints))
        self.fingerprints = fingerprints
        self.levels = [
            _IndexLevel(~np.zeros_like(fingerprints), fingerprints, leaves, leaves)
        ]
        while not (
            is_tree_start := np.append(True, tree_ids[1:] != tree_ids[:-1])
        ).all():
            child_level = self.levels[0]
            indices = np.arange(len(tree_ids))
            first_child = np.flatnonzero(
                (indices - np.maximum.accumulate(indices * is_tree_start)) % _FANOUT
                == 0
            )
            child_counts = np.diff(first_child, append=len(tree_ids))
            varying_bits = np.bitwise_or.reduceat(
                child_level.pattern, first_child
            ) ^ np.bitwise_and.reduceat(child_level.pattern, first_child)
            shared_mask = (
                np.bitwise_and.reduceat(child_level.mask, first_child) & ~varying_bits
            )
            leaf_bounds = (
                child_level.first_leaf[first_child],
                child_level.last_leaf[first_child + child_counts - 1],
            )
            self.levels[:1] = [
                _IndexLevel(
                    shared_mask,
                    child_level.pattern[first_child] & shared_mask,
                    *leaf_bounds,
                    first_child,
                    child_counts,
                ),
                child_level._replace(
                    mask=child_level.mask & ~np.repeat(shared_mask, child_counts)
                ),
            ]
            tree_ids = tree_ids[first_child]

    def components(self, max_distance: int, split: int | None = None) -> np.ndarray:
        """Label each leaf with the lowest leaf index in its connected component.

        Edges connect leaves of the same tree that differ by at most `max_distance` bits. If `split` is given,
        only edges from leaves before that index to the remaining leaves count. Subtrees already entirely in the
        query's component are skipped, which avoids pairwise comparisons in large clusters of near duplicates.
        """
        labels = np.arange(len(self.fingerprints))
        node_labels = self._common_labels(labels)
        num_queries = split or len(labels)
        for start in range(0, num_queries, _QUERY_BATCH_SIZE):
            query = np.arange(start, min(start + _QUERY_BATCH_SIZE, num_queries))
            node = np.searchsorted(self.levels[0].last_leaf, query)
            distance = np.zeros(len(query), np.uint8)
            for level, level_labels in zip(self.levels, node_labels, strict=True):
                distance += np.bitwise_count(
                    (self.fingerprints[query] ^ level.pattern[node]) & level.mask[node]
                )
                in_search_range = level.last_leaf[node] >= (split or query + 1)
                is_candidate = (
                    (distance <= max_distance)
                    & in_search_range
                    & (level_labels[node] != labels[query])
                )
                query = query[is_candidate]
                node = node[is_candidate]
                distance = distance[is_candidate]
                if level.children is not None:
                    child_counts = level.children[node]
                    query = np.repeat(query, child_counts)
                    distance = np.repeat(distance, child_counts)
                    node = concat_ranges(level.first_child[node], child_counts)
            if len(query):
                labels = union_components(labels, query, node)
                node_labels = self._common_labels(labels)
        return labels

    def _common_labels(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return the label shared by all leaves of each node, or -1 where they differ."""
        level_offsets = (level.first_leaf for level in self.levels)
        label_bounds = (
            (np.minimum.reduceat(labels, offsets), np.maximum.reduceat(labels, offsets))
            for offsets in level_offsets
        )
        return [
            np.where(min_label == max_label, min_label, -1)
            for min_label, max_label in label_bounds
        ]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges (`one`, `other`) that connect distinct `fingerprint` values into near-duplicate components.

    Near duplicates differ by at most `max_distance` bits. Each search returns a spanning forest instead of all
    matching pairs, which gives the same components, and holds at most twice `slice_rows` fingerprints.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    spark = fingerprints_df.sparkSession
    row_count = fingerprints_df.count()
    prepare(spark)
    masks = _routing_masks(max_distance, math.log2(max(row_count / slice_rows, 1)))
    tree_ids = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    routed_df = with_gray_rank(fingerprints_df.select("fingerprint")).withColumn(
        "tree", F.explode(tree_ids)
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(row_count * len(masks) / (_SLICES_PER_TASK * SLICE_ROWS)),
    )
    sorted_df = routed_df.repartitionByRange(
        num_partitions, "tree", "rank"
    ).sortWithinPartitions("tree", "rank")
    # Range boundaries are sampled, so materialize the slices to keep both downstream steps consistent.
    chunk_results_df = stage(
        sorted_df.mapInArrow(
            partial(_search_sorted_chunks, max_distance, slice_rows),
            _SEARCH_RESULT_SCHEMA,
        )
    )

    slices_df = chunk_results_df.select(F.inline("slices"))
    pairs_df = find_candidate_slice_pairs(slices_df, max_distance)
    for side in "ab":
        members_df = slices_df.select(
            "tree",
            F.col("start").alias(side),
            F.col("members").alias(f"members_{side}"),
        )
        pairs_df = pairs_df.join(members_df, ["tree", side])
    pair_results_df = pairs_df.repartition(num_partitions, "tree", "a", "b").mapInArrow(
        partial(_search_slice_pairs, max_distance), _SEARCH_RESULT_SCHEMA
    )
    return chunk_results_df.unionByName(pair_results_df).select(
        F.inline(F.arrays_zip("one", "other"))
    )


def find_candidate_slice_pairs(slices_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the `start` values (`a` < `b`) of slice pairs per `tree` with masked patterns within `max_distance`.

    Each tree is traversed top-down, starting with the root paired with itself. Only children of matching pairs are
    compared, and the node is part of the join key, so the work on a large tree is distributed across all tasks.
    """
    position = F.row_number().over(Window.partitionBy("tree").orderBy("start")) - 1
    slice_roots_df = stage(
        slices_df.select("tree", "start", "mask", "pattern", position.alias("place"))
    )
    max_position = slice_roots_df.agg(F.max("place")).first()[0] or 0
    spans = [1]
    while spans[0] * _SLICE_FANOUT <= max_position:
        spans.insert(0, spans[0] * _SLICE_FANOUT)

    shared_mask = F.expr("bit_and(mask) & ~(bit_or(pattern) ^ bit_and(pattern))")
    node = F.struct(
        F.min("start").alias("start"),
        shared_mask.alias("mask"),
        F.bit_and("pattern").alias("pattern"),
    )
    distance = F.expr("bit_count((a.pattern ^ b.pattern) & a.mask & b.mask)")
    pairs_df = slice_roots_df.filter("place = 1").selectExpr(
        "tree", "0 AS place_a", "0 AS place_b"
    )
    for span in spans:
        level_df = slice_roots_df.groupBy("tree", F.expr(f"place div {span}")).agg(node)
        for side in "ab":
            first_child = F.col(f"place_{side}") * _SLICE_FANOUT
            children = F.explode(
                F.sequence(first_child, first_child + _SLICE_FANOUT - 1)
            )
            expanded_df = pairs_df.drop(side).withColumn(f"place_{side}", children)
            pairs_df = expanded_df.join(
                level_df.toDF("tree", f"place_{side}", side), ["tree", f"place_{side}"]
            )
        pairs_df = pairs_df.filter(
            (F.col("place_a") <= F.col("place_b")) & (distance <= max_distance)
        )
    return pairs_df.filter("place_a < place_b").selectExpr(
        "tree", "a.start AS a", "b.start AS b"
    )


def with_gray_rank(fingerprints_df: DataFrame) -> DataFrame:
    """Add a `rank` column that orders `fingerprint` values by their position in the reflected Gray code."""
    ranked_df = fingerprints_df.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return ranked_df.withColumn("rank", F.col("rank").bitwiseXOR(-(2**63)))


def _routing_masks(max_distance: int, target_bits: float) -> list[int]:
    """Return signed bitmasks such that any two near-duplicate fingerprints match under at least one.

    With `max_distance + n` blocks, at least n match exactly. More blocks give more, wider masks and smaller trees.
    """
    blocks_per_mask = next(
        (n for n in (1, 2) if 64 * n / (max_distance + n) >= target_bits), 3
    )
    num_blocks = max_distance + blocks_per_mask
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(combination) + 2**63) % 2**64 - 2**63
        for combination in itertools.combinations(block_masks, blocks_per_mask)
    ]


def _build_search_result(
    fingerprints: np.ndarray, labels: np.ndarray, slices: list[dict]
) -> pa.RecordBatch:
    source_indices = np.flatnonzero(labels != np.arange(len(labels)))
    long_array_type = pa.list_(pa.int64())
    slice_type = pa.struct(
        {
            **dict.fromkeys(["tree", "start", "mask", "pattern"], pa.int64()),
            "members": long_array_type,
        }
    )
    columns = {
        "one": [fingerprints[source_indices]],
        "other": [fingerprints[labels[source_indices]]],
        "slices": [slices],
    }
    return pa.record_batch(
        columns,
        pa.schema(
            {
                "one": long_array_type,
                "other": long_array_type,
                "slices": pa.list_(slice_type),
            }
        ),
    )


def _search_sorted_chunks(
    max_distance: int, slice_rows: int, batches: Batches
) -> Batches:
    """Search each sorted chunk, also emitting its first and last trees as slices since they may span chunks."""
    for chunk in runs(batches, slice_rows):
        fingerprints, tree_ids, ranks = (
            chunk[name].to_numpy() for name in ("fingerprint", "tree", "rank")
        )
        index = GrayIndex(fingerprints.view(np.uint64), tree_ids)
        roots = index.levels[0]
        slices = [
            {
                "tree": tree_ids[roots.first_leaf[root]],
                "start": ranks[roots.first_leaf[root]],
                "mask": roots.mask.view(np.int64)[root],
                "pattern": roots.pattern.view(np.int64)[root],
                "members": fingerprints[
                    roots.first_leaf[root] : roots.last_leaf[root] + 1
                ],
            }
            for root in {0, len(roots.mask) - 1}
        ]
        yield _build_search_result(fingerprints, index.components(max_distance), slices)


def _search_slice_pairs(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        for members_a, members_b in zip(
            batch["members_a"], batch["members_b"], strict=True
        ):
            fingerprints = np.concatenate([members_a.values, members_b.values])
            index = GrayIndex(fingerprints.view(np.uint64), np.zeros(len(fingerprints)))
            yield _build_search_result(
                fingerprints, index.components(max_distance, split=len(members_a)), []
            )
