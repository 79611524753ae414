"""Test the physical plan properties that determine how the models scale."""

import re

import pytest

from ringside.catalog import discover_queries
from ringside.operators.skew import MAX_GROUP_SETTING
from ringside.plans.model_graph import MODEL_NAMES, Models
from ringside.sources.inputs import input_path, read_records
from tests.support.telemetry import at, event, record

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query(as_if_large, sample_root):
    return lambda name: QUERIES[name](as_if_large(), str(sample_root / "sf0.001"))


@pytest.mark.parametrize(
    ("name", "shuffles", "parses"),
    [
        ("curated_events", 0, 1),
        ("match_definitions", 1, 1),
        ("manifest_outcomes", 1, 1),
        ("match_timeline", 1, 1),
        ("current_sessions", 1, 1),
        ("match_status", 3, 2),
        ("match_leaderboard", 3, 2),
        ("leaderboard_rescore", 3, 2),
        ("check_placements_unique", 3, 2),
    ],
)
def test_plan_has_expected_shuffle_and_parse_counts_and_no_cross_joins_or_python_udfs(
    plan_of, query, name, shuffles, parses
):
    plan = plan_of(query(name))
    assert (plan.count("Exchange hashpartitioning"), plan.count("from_json(")) == (
        shuffles,
        parses,
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_leaderboard_run_filter_is_pushed_down_to_every_fact_scan(plan_of, query):
    plan = plan_of(query("match_leaderboard").filter("run_id = 'run-1'"), "formatted")
    pushed_filters = re.findall(r"raw_events.parquet]\nPushedFilters: (.*)", plan)
    assert len(pushed_filters) == 2
    assert all(
        "EqualTo(run_id,run-1)" in filters and "topic" in filters
        for filters in pushed_filters
    )


@pytest.mark.parametrize("max_group_rows", [8, 100_000])
def test_run_filter_is_pushed_down_through_exact_percentiles(
    plan_of, as_if_large, sample_root, max_group_rows
):
    spark = as_if_large()
    spark.conf.set(MAX_GROUP_SETTING, max_group_rows)
    windows_df = QUERIES["server_windows"](spark, str(sample_root / "sf0.001"))
    plan = plan_of(windows_df.filter("run_id = 'run-1'"), "formatted")
    (pushed_filters,) = re.findall(r"raw_events.parquet]\nPushedFilters: (.*)", plan)
    assert "EqualTo(run_id,run-1)" in pushed_filters


def test_run_filter_prunes_partitions(plan_of, warehouse, sample_root):
    warehouse.facts.create(input_path(sample_root / "sf0.001", "raw_events"))
    plan = plan_of(
        Models.of(warehouse).match_leaderboard.filter("run_id = 'run-1'"), "formatted"
    )
    assert (
        len(re.findall(r"PartitionFilters: .*\(bucket#\w+ = \d+\)", plan))
        == plan.count("raw_events/data")
        == 2
    )


def test_build_parses_each_envelope_once(plan_of, warehouse, sample_root):
    warehouse.facts.create(input_path(sample_root / "sf0.001", "raw_events"))
    models = Models.of(warehouse).parse_once()
    assert not any(
        "from_json" in plan_of(getattr(models, name))
        for name in MODEL_NAMES
        if name != "run_freshness"
    )


def test_ranking_filters_to_selected_matches_with_semi_joins(
    plan_of, spark, sample_root, monkeypatch
):
    monkeypatch.setattr(
        "ringside.models.leaderboard.rank_totals",
        lambda df, _: df.selectExpr("*", "1 AS rank"),
    )
    assert (
        plan_of(
            QUERIES["filtered_player_ranking"](spark, str(sample_root / "sf0.001"))
        ).count("LeftSemi")
        == 2
    )


def test_selecting_curated_event_key_prunes_envelope_column(plan_of, query):
    assert "envelope" not in plan_of(
        query("curated_events").select("event_key"), "formatted"
    )


def test_top_standings_applies_window_group_limit_before_shuffle(plan_of, query):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial", plan_of(query("top_standings"))
    )
