"""Test the models against hand-computed results for one match and its variants, each in a separate run."""

import hashlib

import pytest

from ringside.models.scoring import DEFAULT_PLACEMENT_POINTS, Scoring
from ringside.plans.model_graph import Models
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.telemetry import at, event, fact, facts, make_complete_match


def make_match_variant(run_id, without=(), pending=(), corrected=(), more=()):
    events = [
        evt for evt in make_complete_match(run_id) if evt["event_id"] not in without
    ]
    rows = facts(
        events + [{**evt, "run_id": run_id} for evt in more], [*pending, *corrected]
    )
    return [
        {**row, "corrected_at": at(99) if row["event_id"] in corrected else None}
        for row in rows
    ]


def make_roster_event(event_id, sequence, *players):
    return event(
        "match_created",
        event_id,
        sequence=sequence,
        players=list(players),
        region="coast-2",
    )


MATCH_VARIANTS = {
    "whole": ("final", {}),
    "no-manifest": ("running", {"without": ["finished", "disconnected"]}),
    "manifest-pending": ("running", {"pending": ["finished"]}),
    "manifest-only": (
        "provisional",
        {"without": [f"g{index}" for index in range(1, 10)]},
    ),
    "hit-lost": ("provisional", {"without": ["g5"]}),
    "hit-pending": ("provisional", {"pending": ["g5"]}),
    "hit-corrected": ("corrected", {"corrected": ["g5"]}),
    "sample-corrected": ("corrected", {"corrected": ["sample"]}),
    "undeclared-event": (
        "provisional",
        {"more": [event("player_position_sample", "stray")]},
    ),
    "event-swapped": (
        "provisional",
        {"without": ["g1"], "more": [event("damage_dealt", "other")]},
    ),
    "roster-repeats": (
        "provisional",
        {"more": [make_roster_event("again", 9, "ada", "bo", "cy", "di", "di")]},
    ),
    "tie-lost": (
        "final",
        {"more": [make_roster_event("d-sorts-after-created", 1, "ada", "Ada")]},
    ),
    "tie-won": (
        "provisional",
        {"more": [make_roster_event("Z-sorts-first", 1, "ada", "Ada")]},
    ),
    "no-definition": (None, {"without": ["created"]}),
}


@pytest.fixture(scope="module")
def models(table):
    facts_df = table(
        "raw_events",
        (
            row
            for run_id, (_, variant_kwargs) in MATCH_VARIANTS.items()
            for row in make_match_variant(run_id, **variant_kwargs)
        ),
    )
    scoring = Scoring(
        table("placement_points", enumerate(DEFAULT_PLACEMENT_POINTS, 1)),
        table("score_settings", []),
    )
    return Models(facts_df, scoring).keep("settled_matches", "server_health")


def filter_by_run(df, run_id):
    return df.filter(df.run_id == run_id)


def test_match_status_for_each_variant(models):
    expected = {
        run_id: status for run_id, (status, _) in MATCH_VARIANTS.items() if status
    }
    assert (
        dict(collect_sorted_tuples(models.match_status, "run_id", "status")) == expected
    )


def test_leaderboard_for_final_match(models):
    columns = ["rank", "player_id", "kills", "damage", "placement", "wins", "score"]
    assert collect_sorted_tuples(
        filter_by_run(models.match_leaderboard, "whole"), *columns
    ) == [
        (1, "ada", 2, 200, 1, 1, 12),
        (2, "cy", 1, 100, 2, 0, 7),
        (3, "di", 0, 0, 3, 0, 5),
        (4, "bo", 0, 0, 4, 0, 2),
    ]


def test_survivor_placement_requires_manifest_and_win_requires_complete_match(models):
    survivor_df = models.match_leaderboard.filter(
        "player_id = 'ada' AND run_id IN ('no-manifest', 'hit-lost')"
    )
    assert collect_sorted_tuples(
        survivor_df, "run_id", "placement", "wins", "score", "rank"
    ) == [("hit-lost", 1, 0, 12, 1), ("no-manifest", None, 0, 2, 3)]


def test_dim_players_uses_deduplicated_current_roster(models):
    assert collect_sorted_tuples(
        filter_by_run(models.dim_players, "tie-won"), "player_id"
    ) == [("Ada",), ("ada",)]
    assert filter_by_run(models.dim_players, "roster-repeats").count() == 4


def test_completeness_counts_declared_ids_only(models):
    completeness_by_run = dict(
        collect_sorted_tuples(models.match_overview, "run_id", "completeness")
    )
    assert [
        completeness_by_run[run_id]
        for run_id in (
            "no-manifest",
            "manifest-only",
            "event-swapped",
            "undeclared-event",
        )
    ] == [None, 0, 8 / 9, 1]


def test_timeline_has_one_row_per_non_empty_window(models):
    columns = ["window_start", "alive_players", "eliminations"]
    assert collect_sorted_tuples(
        filter_by_run(models.match_timeline, "whole"), *columns
    ) == [(at(0), 2, 2), (at(10), 1, 1)]


def test_server_health_requires_match_definition_and_repeats_per_region(models):
    health_df = models.server_health.filter(
        "run_id IN ('no-definition', 'no-manifest', 'sample-corrected')"
    )
    assert collect_sorted_tuples(
        health_df,
        "run_id",
        "latency_p95_ms",
        "packet_loss_pct",
        "status",
        "current_online_players",
    ) == [
        ("no-manifest", pytest.approx(41), 5.0, "provisional", 1),
        ("sample-corrected", pytest.approx(41), 5.0, "corrected", 0),
    ]


def test_server_window_combines_latencies_and_computes_packet_loss_from_totals(table):
    samples = [
        event(
            "server_sample",
            "a",
            0,
            latency_ms=[100] * 19,
            packets_sent=10,
            packets_lost=10,
        ),
        event(
            "server_sample",
            "b",
            9.999999,
            latency_ms=[200, 300],
            packets_sent=2**33 - 10,
            packets_lost=2**31 - 10,
        ),
        event("server_sample", "next", 10),
    ]
    first_window, _ = collect_rows(
        Models(table("raw_events", facts(samples))).server_windows.orderBy(
            "window_start"
        )
    )
    assert (
        first_window["sample_count"],
        first_window["latency_p95_ms"],
        first_window["packet_loss_pct"],
    ) == (2, 200, 25)
    assert (
        first_window["window_key"]
        == hashlib.md5(b"live/run-1/gs-1/2026-03-11 12:00:00+00").hexdigest()
    )


def test_session_state_is_ordered_by_sequence_not_event_time(table):
    session_events = [
        event("player_disconnected", "a", 50, sequence=2),
        event("player_reconnected", "b", 10, sequence=2**40),
    ]
    assert collect_sorted_tuples(
        Models(table("raw_events", facts(session_events))).current_sessions,
        "sequence",
        "connected",
    ) == [(2**40, True)]


def test_freshness_counts_pending_facts_and_normalizes_time_zones(table):
    fact_rows = [
        fact(
            event("match_started", "a", event_time="2026-03-11T23:00:00+12:00"),
            processed_at=at(5),
        ),
        fact(
            event("match_started", "b", 1), processed_at=at(7.5), excessively_late=True
        ),
        fact(event("match_started", "a", run_id="run-2"), processed_at=at(7.5)),
        fact(event("match_started", "a"), namespace="Live", processed_at=at(10)),
    ]
    assert collect_sorted_tuples(
        Models(table("raw_events", fact_rows)).run_freshness
    ) == [
        ("Live", "run-1", at(0), at(10), 0, 0.0, True),
        ("live", "run-1", at(1), at(7.5), 1, 2.5, True),
        ("live", "run-2", at(0), at(7.5), 0, 2.5, False),
    ]
