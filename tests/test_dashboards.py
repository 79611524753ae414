"""Tests for dashboard datasets, filters and all charts against hand-computed results for one match."""

import pytest

from ringside.dashboards.charts import CHARTS, chart
from ringside.dashboards.datasets import DATASET_NAMES, Datasets
from ringside.dashboards.filters import Filters
from ringside.dashboards.reports import server_health_series
from ringside.models.scoring import DEFAULT_PLACEMENT_POINTS, Scoring
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.telemetry import at, event, facts, make_complete_match

INCIDENT_SAMPLE = event(
    "server_sample",
    "trouble",
    10,
    incident=True,
    tick_ms=30,
    packets_lost=10,
    latency_ms=[200],
    cpu_pct=90,
)
METRICS = [
    (at(0), "committed_lag", '{"partition":"0"}', 3.0),
    (at(0), "committed_lag", '{"partition":"1"}', 4.0),
    (at(5), "committed_lag", '{"partition":"0"}', 0.0),
    (at(5), "checkpoint_duration_ms", "{}", 40.0),
    (at(5), "delay_p95_seconds", "{}", 0.5),
    (at(5), "persisted_events_per_second", "{}", 22.0),
    (at(-3595), "event_age_p95_seconds", "{}", 9.0),
]

EXPECTED_PANEL_ROWS = {
    "eliminations": [(3,)],
    "damage": [(300,)],
    "eligible_matches": [(1,)],
    "winners": [(1,)],
    "win_rate": [(0.25,)],
    "data_age_seconds": [(0,)],
    "standings": [
        (1, "ada", "m-1", 2, 1, 12, 200, 1, 1, "final", at(13)),
        (2, "cy", "m-1", 1, 0, 7, 100, 2, 2, "final", at(10)),
        (3, "di", "m-1", 0, 0, 5, 0, 3, 3, "final", None),
        (4, "bo", "m-1", 0, 0, 2, 0, 4, 4, "final", None),
    ],
    "freshness": [("run-1", at(14), at(15), 0)],
    "running_matches": [(0,)],
    "reconciled_matches": [(1,)],
    "alive_players": [(at(0), "m-1", 2), (at(10), "m-1", 1)],
    "eliminations_per_window": [(at(0), "m-1", 2), (at(10), "m-1", 1)],
    "completeness": [("m-1", "final", 9, 9, 9, 1, at(15))],
    "placements": [
        (1, "ada", "m-1", 2, 200, "final"),
        (2, "cy", "m-1", 1, 100, "final"),
        (3, "di", "m-1", 0, 0, "final"),
        (4, "bo", "m-1", 0, 0, "final"),
    ],
    "sessions": [("gs-1", "north-1", 0, 0)],
    "latency_p95_ms": [(at(0), "gs-1", pytest.approx(41)), (at(10), "gs-1", 200)],
    "packet_loss_pct": [(at(0), "gs-1", 5), (at(10), "gs-1", 12.5)],
    "cpu_pct": [(at(0), "gs-1", 55), (at(10), "gs-1", 90)],
    "memory_pct": [(at(0), "gs-1", 62.5), (at(10), "gs-1", 62.5)],
    "tick_ms": [(at(0), "gs-1", 18), (at(10), "gs-1", 30)],
    "incidents": [("gs-1", at(10), True, 200, 12.5, "provisional")],
    "tick_overruns": [("gs-1", at(10), 30, 25)],
    "events_per_second": [(at(5), 22)],
    "committed_lag": [(at(0), 7), (at(5), 0)],
    "delay_p95_seconds": [(at(5), 0.5)],
    "event_age_p95_seconds": [],
    "checkpoint_duration_ms": [(at(5), 40)],
    "counters": sorted(
        (metric, labels, value, sampled_at)
        for sampled_at, metric, labels, value in METRICS[1:-1]
    ),
}


@pytest.fixture(scope="module")
def stored(table):
    return table(
        "raw_events",
        facts([*make_complete_match(), INCIDENT_SAMPLE, *make_complete_match("run-2")])
        + facts(make_complete_match(), namespace="Live"),
    )


@pytest.fixture(scope="module")
def datasets(table, stored):
    scoring = Scoring(
        table("placement_points", enumerate(DEFAULT_PLACEMENT_POINTS, 1)),
        table("score_settings", []),
    )
    return Datasets(stored, scoring, table("metric_samples", METRICS)).precomputed()


@pytest.mark.parametrize("name", CHARTS)
def test_chart_returns_expected_rows_for_single_run(datasets, name):
    assert [
        tuple(row.values())
        for row in collect_rows(chart(datasets, name, Filters(run_id=["run-1"])))
    ] == EXPECTED_PANEL_ROWS[name]


@pytest.mark.parametrize(
    ("filters", "eliminations"),
    [
        (Filters(), 6),
        (Filters(region=["north-1", "other"], started_at=(at(0), at(0))), 6),
        (Filters(server_id=["not a column of the leaderboard"]), 6),
        (Filters(map=["glass delta"]), None),
        (Filters(started_at=(at(0.000001), None)), None),
    ],
)
def test_chart_applies_filters(datasets, filters, eliminations):
    assert collect_sorted_tuples(chart(datasets, "eliminations", filters)) == [
        (eliminations,)
    ]


def test_row_limit_returns_top_ranked_rows(datasets):
    assert collect_sorted_tuples(chart(datasets, "standings", row_limit=2), "rank") == [
        (1,),
        (1,),
    ]


def test_server_health_series_applies_filters(stored):
    filters = Filters(
        run_id=["run-1"],
        server_id=["gs-1"],
        region=["north-1"],
        window_start=(at(10), None),
    )
    assert collect_sorted_tuples(
        server_health_series(stored, filters), "window_start", "over_budget"
    ) == [(at(10), True)]
    assert server_health_series(stored, Filters(region=["coast-2"])).isEmpty()


def test_publish_replaces_datasets_and_preserves_schema_when_empty(
    spark, datasets, warehouse
):
    datasets.publish()
    schemas = {name: spark.table(name).dtypes for name in DATASET_NAMES}
    assert collect_sorted_tuples(
        spark.sql(
            "SELECT player_id FROM leaderboard WHERE run_id = 'run-2' AND wins = 1"
        )
    ) == [("ada",)]
    assert all("mart_updated_at" in dict(dtypes) for dtypes in schemas.values())
    Datasets.of(warehouse).publish()
    assert {name: spark.table(name).dtypes for name in DATASET_NAMES} == schemas
    assert spark.table("leaderboard").isEmpty()
