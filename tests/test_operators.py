"""Test the generic operators against brute-force results on the small- and large-input code paths."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ringside.operators import graphs, joins
from ringside.operators.clustering import refine_clusters
from ringside.operators.graphs import page_rank, with_roots
from ringside.operators.grouping import first_per_key, sum_by_key
from ringside.operators.quantiles import aggregate_with_quantiles, sketched_percentiles
from ringside.operators.running import (
    RunningAggregate,
    with_rank,
    with_running_aggregates,
    with_trailing_aggregates,
)
from ringside.operators.skew import apply_by_group_size, is_small
from ringside.sources.scratch import stage
from tests.support.compare import collect_sorted_tuples
from tests.support.work import get_physical_plan, plans_of_writes


def create_staged_df(spark, rows, *columns):
    return stage(
        spark.createDataFrame(pa.table(list(zip(*rows, strict=True)), names=columns))
    )


def make_skewed_rows(seed):
    rng = random.Random(seed)
    keys = ["hot"] * 120 + [None] * 30 + ["light"] * 5 + ["lone"]
    positions = rng.sample(range(-200, 200), len(keys))
    return [
        (key, position, rng.choice([None, -3, 0, 5, position]))
        for key, position in zip(keys, positions, strict=True)
    ]


def total(agg_func, values):
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


def test_running_aggregates(any_size):
    rows = make_skewed_rows(1)
    result_df = with_running_aggregates(
        create_staged_df(any_size, rows, "key", "at", "value"),
        ["key"],
        ["at"],
        summed=RunningAggregate("sum", "value"),
        least=RunningAggregate("min", "value"),
        greatest_before=RunningAggregate("max", "value", include_current=False),
    )
    actual = collect_sorted_tuples(result_df)
    assert len(actual) == len(rows)
    for key, position, value, running_sum, running_min, preceding_max in actual:
        preceding = [row[2] for row in rows if row[0] == key and row[1] < position]
        assert (running_sum, running_min, preceding_max) == (
            total(sum, [*preceding, value]),
            total(min, [*preceding, value]),
            total(max, preceding),
        )


def test_global_rank_uses_multiple_partitions(as_if_large):
    rows = make_skewed_rows(2)
    ranked_df = with_rank(
        create_staged_df(as_if_large(), rows, "key", "at", "value"),
        [],
        [F.negate("at")],
    )
    assert collect_sorted_tuples(ranked_df, "rank", "at") == list(
        enumerate(sorted((row[1] for row in rows), reverse=True), 1)
    )
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("span", [1, 7, 1_000])
def test_trailing_aggregates(any_size, span):
    rows = make_skewed_rows(3)
    aggregates = {
        "summed": RunningAggregate("sum", "value"),
        "least_before": RunningAggregate("min", "value", include_current=False),
    }
    actual = collect_sorted_tuples(
        with_trailing_aggregates(
            create_staged_df(any_size, rows, "key", "at", "value"),
            ["key"],
            F.col("at"),
            span,
            **aggregates,
        )
    )
    assert len(actual) == len(rows)
    for key, position, value, trailing_sum, preceding_min in actual:
        preceding = [
            row[2]
            for row in rows
            if row[0] == key and position - span < row[1] < position
        ]
        assert (trailing_sum, preceding_min) == (
            total(sum, [*preceding, value]),
            total(min, preceding),
        )


def test_exact_quantiles_of_scalar_and_array_columns(any_size):
    rows = [
        (key, value and value / 2, [position / 3] * (position % 3))
        for key, position, value in make_skewed_rows(4)
    ]
    rows += [("empty", None, None)] + [("only arrays", None, [1.0, 2.0])] * 20
    result_df = aggregate_with_quantiles(
        create_staged_df(any_size, rows, "key", "one", "many"),
        ["key"],
        F.count("*"),
        pools={"of_one": "one", "of_many": "many"},
    )
    actual = collect_sorted_tuples(result_df)
    assert len(actual) == 6
    for key, count, *quantiles in actual:
        group_rows = [row for row in rows if row[0] == key]
        column_values = [
            [row[1] for row in group_rows],
            [value for row in group_rows for value in row[2] or []],
        ]
        assert count == len(group_rows)
        assert quantiles == pytest.approx(
            [
                total(
                    lambda non_null_values: np.quantile(non_null_values, 0.95), values
                )
                for values in column_values
            ]
        )


def test_only_large_groups_use_skew_strategy(as_if_large):
    def make_tagger(strategy):
        return lambda df: df.select("key", F.lit(strategy).alias("way")).distinct()

    skewed_df = create_staged_df(
        as_if_large(), make_skewed_rows(5), "key", "at", "value"
    )
    strategies_df = apply_by_group_size(
        skewed_df, ["key"], make_tagger("light"), make_tagger("heavy")
    )
    assert collect_sorted_tuples(strategies_df) == [
        (None, "heavy"),
        ("hot", "heavy"),
        ("light", "light"),
        ("lone", "light"),
    ]


def test_is_small_returns_false_for_unknown_size(spark):
    known_size_df = create_staged_df(spark, [(1,)], "id")
    assert is_small(known_size_df)
    assert not is_small(
        known_size_df.join(
            spark.sparkContext.parallelize([(1,)]).toDF("id BIGINT"), "id"
        )
    )


def test_first_per_key_and_sum_by_key(spark):
    df = create_staged_df(
        spark, [("a", 2, "x"), ("a", 1, "y"), (None, 5, "z")], "key", "at", "label"
    )
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["at"])) == [
        (None, 5, "z"),
        ("a", 1, "y"),
    ]
    flags_df = create_staged_df(
        spark, [("a", True), ("a", False), ("b", True)], "key", "flag"
    )
    assert collect_sorted_tuples(sum_by_key(["key"], df.drop("label"), flags_df)) == [
        (None, 5, 0),
        ("a", 3, 1),
        ("b", 0, 1),
    ]


@pytest.mark.parametrize("slots", [1, 2, 1000])
def test_run_filter_returns_all_matching_rows_regardless_of_slot_count(
    as_if_large, monkeypatch, slots
):
    monkeypatch.setattr(joins, "_SLOTS", slots)
    spark = as_if_large()
    stored_df = create_staged_df(
        spark, [("a", 1), ("a", 2), ("b", 1), ("c", 1)], "run_id", "id"
    )
    lookup_keys_df = create_staged_df(
        spark, [("a", 2), ("b", 1), ("d", 1)], "run_id", "id"
    )
    assert collect_sorted_tuples(
        joins.matching(stored_df, lookup_keys_df, ["run_id", "id"])
    ) == [("a", 2), ("b", 1)]
    assert collect_sorted_tuples(
        lookup_keys_df.exceptAll(
            joins.lookup_stored_keys(stored_df, lookup_keys_df, ["run_id", "id"])
        )
    ) == [("d", 1)]
    assert stored_df.filter(joins.in_runs(lookup_keys_df)).count() == 3


@pytest.mark.parametrize("in_one_row", [3, 40])
def test_roots_of_chains_trees_and_cycles(spark, in_one_row):
    rng = random.Random(6)
    parents = {
        "chain": {node: node - 1 if node else None for node in range(40)},
        "loop": {0: 0, 1: 0, 2: None},
        "random": {node: rng.choice([None, *range(25)]) for node in range(25)},
    }

    def find_root_and_depth(group, node):
        for depth in range(len(parents[group])):
            if parents[group][node] is None:
                return node, depth
            node = parents[group][node]
        return None, None

    rows = [
        (group, node, parent)
        for group, parent_by_node in parents.items()
        for node, parent in parent_by_node.items()
    ]
    roots_df = with_roots(
        create_staged_df(spark, rows, "group", "node", "parent"), ["group"], in_one_row
    )
    assert collect_sorted_tuples(roots_df) == [
        (*row, *find_root_and_depth(*row[:2])) for row in rows
    ]


def test_page_rank_matches_exact_solution_on_large_input_path(as_if_large):
    spark = as_if_large()
    rng = random.Random(7)
    weights = Counter(
        (rng.randrange(3, 30), rng.choice([0, rng.randrange(28)])) for _ in range(400)
    )
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights[source, target] for source in nodes] for target in nodes], float
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    edges_df = create_staged_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source",
        "target",
        "weight",
    )
    assert [
        score
        for _, score in collect_sorted_tuples(page_rank(edges_df), "node", "score")
    ] == pytest.approx(expected_scores, rel=1e-8)


def test_clustering_is_robust_to_poor_initialization_feature_scale_and_constant_features(
    spark,
):
    rng = random.Random(8)
    rows = [
        (
            blob,
            blob + rng.random() / 10,
            1e6 * (blob + rng.random() / 10),
            0.1,
            rng.choice([blob, blob, 0, 1, 2]),
        )
        for blob in [0, 1, 2] * 30
    ]
    points_df = create_staged_df(spark, rows, "blob", "x", "y", "constant", "cluster")
    clusters_by_blob = defaultdict(set)
    for blob, cluster in collect_sorted_tuples(
        refine_clusters(points_df, ["x", "y", "constant"]), "blob", "cluster"
    ):
        clusters_by_blob[blob].add(cluster)
    assert clusters_by_blob == {0: {0}, 1: {1}, 2: {2}}


def test_quantile_sketches_merge_across_partitions_and_ignore_nulls(any_size):
    large_df = any_size.range(1, 200_001, numPartitions=20).selectExpr(
        "'many' AS key", "id AS value"
    )
    nulls_df = any_size.sql("VALUES (NULL, 7), (NULL, NULL), ('none', NULL)")
    null_key_row, (key, count, *estimates) = collect_sorted_tuples(
        sketched_percentiles(large_df.union(nulls_df), ["key"], "value", "ms", "count")
    )
    assert (null_key_row, key, count) == ((None, 1, 7.0, 7.0, 7.0), "many", 200_000)
    assert estimates == pytest.approx([100_000, 190_000, 198_000], abs=200)


def test_filter_by_row_ids_returns_rows_and_flags_at_every_bit_position(any_size):
    row_ids = [*range(130), *range(2**33, 2**33 + 70)]
    df = create_staged_df(
        any_size, [(row_id, str(row_id)) for row_id in row_ids], joins.ROW_ID, "text"
    )
    selected_rows = [(row_id, row_id % 3 == 0) for row_id in row_ids if row_id % 5]
    result_df = joins.filter_by_row_ids(
        df, create_staged_df(any_size, selected_rows * 2, joins.ROW_ID, "flag"), "flag"
    )
    assert collect_sorted_tuples(result_df) == [
        (row_id, str(row_id), flag) for row_id, flag in selected_rows
    ]


def test_page_rank_iterations_do_not_broadcast(spark, monkeypatch):
    plans, original_checkpoint = [], graphs.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_spy)
    ranked_df = page_rank(
        create_staged_df(spark, [(1, 2, 1), (2, 1, 3)], "source", "target", "weight")
    )
    assert [
        score for (score,) in collect_sorted_tuples(ranked_df, "score")
    ] == pytest.approx([0.5, 0.5])
    assert plans
    assert not any("Broadcast" in plan for plan in plans)


def test_page_rank_truncates_lineage_each_iteration_and_does_not_broadcast_nodes_or_edges(
    spark, monkeypatch
):
    joins_per_plan = []
    original_checkpoint = graphs.checkpoint

    def checkpoint_spy(df):
        joins_per_plan.append(get_physical_plan(df).count(") SortMergeJoin"))
        return original_checkpoint(df)

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_spy)
    with plans_of_writes() as plans:
        ranked_df = page_rank(
            create_staged_df(
                spark, [(1, 2, 1), (2, 1, 3)], "source", "target", "weight"
            )
        )
    assert set(joins_per_plan) == {1}
    assert not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(ranked_df)]
    )
