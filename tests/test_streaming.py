"""Tests for ingestion and live marts, fed one batch at a time. Malformed message bodies are synthetic."""

import json
import logging
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from ringside.jobs.reconcile import admit_pending
from ringside.jobs.scope import ALL_RUNS
from ringside.plans.sql_text import statement
from ringside.sources.inputs import read_records
from ringside.sources.table import Table
from ringside.streaming.live_marts import LIVE_MARTS
from ringside.streaming.runner import RestartPolicy
from tests.support.compare import collect_sorted_tuples
from tests.support.telemetry import at, event, facts, record, make_complete_match


def sample(event_id, seconds, **fields):
    return event("server_sample", event_id, seconds, **fields)


LATE_SAMPLE = sample("late", -31)
FIRST_BATCH = [
    record(sample("stored", 1, cpu_pct=99), 0),
    record(sample("a", 2), 1),
    record("{bad", 2),
    record(sample("b", 40), 3),
]
SECOND = [
    record(sample("a", 2, cpu_pct=77), 4, 101),
    record(json.dumps(LATE_SAMPLE, indent=2), 5, 101),
    record(sample("delayed", 3), 6, 101),
    FIRST_BATCH[2],
]


@pytest.fixture
def live_mart(warehouse, table):
    """Return a helper that appends facts, restarts a mart from its checkpoint and collects its rows once caught up."""

    def append_and_refresh(mart, new_facts, *columns):
        warehouse.facts.append(table("raw_events", new_facts))
        replace(
            LIVE_MARTS[mart](warehouse, warehouse.facts.follow()),
            policy=RestartPolicy(0),
        ).catch_up()
        return collect_sorted_tuples(warehouse.read(mart), *columns)

    return append_and_refresh


def test_match_status_handles_early_manifest_and_late_correction(warehouse, live_mart):
    created, *middle, finished, _ = make_complete_match()
    assert live_mart("live_match_status", facts([finished]), "status") == []
    assert live_mart(
        "live_match_status", facts([*middle, created], ["g5"]), "status", "matched_ids"
    ) == [("provisional", 8)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.facts._publisher, "publish", lambda *_: 1 / 0)
        admit_pending(warehouse.facts, F.lit(True))
    assert live_mart("live_match_status", [], "status") == [("provisional",)]
    admit_pending(warehouse.facts, ALL_RUNS.condition())
    assert live_mart("live_match_status", [], "status", "actual_gameplay_count") == [
        ("corrected", 9)
    ]


def test_standings_retract_wins_and_drop_players_on_roster_change(live_mart):
    columns = ["rank", "player_id", "kills", "wins"]
    assert live_mart("live_standings", facts(make_complete_match() * 2), *columns)[
        :2
    ] == [(1, "ada", 2, 1), (2, "cy", 1, 0)]
    roster_update = event("match_created", "again", sequence=9, players=["ada", "bo"])
    assert live_mart(
        "live_standings",
        facts([roster_update, event("player_position_sample", "stray")]),
        *columns,
    ) == [
        (1, "ada", 2, 0),
        (2, "bo", 0, 0),
    ]


def test_occupancy_ignores_late_arriving_stale_revision(live_mart):
    columns = ["sessions", "current_connections", "current_online_players"]
    first_batch = [
        event("player_disconnected", "a", sequence=5),
        event("player_connected", "b", session_id="s-2"),
    ]
    assert live_mart("live_occupancy", facts(first_batch), *columns) == [(2, 1, 1)]
    second_batch = [
        event("player_connected", "c", sequence=4),
        event("player_disconnected", "d", sequence=2, session_id="s-2"),
    ]
    assert live_mart("live_occupancy", facts(second_batch), *columns) == [(2, 0, 0)]


def test_late_sample_updates_old_window_with_exact_percentile(live_mart):
    columns = ["window_start", "sample_count", "latency_p95_ms"]
    live_mart(
        "live_server_windows",
        facts([sample("a", 0, latency_ms=[0]), sample("b", 900_000)]),
        *columns,
    )
    updated_rows = live_mart(
        "live_server_windows", facts([sample("c", 9, latency_ms=[100])]), *columns
    )
    assert updated_rows == [(at(0), 2, 95.0), (at(900_000), 1, pytest.approx(41))]
