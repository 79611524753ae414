"""Test reports, audits and analyses on small synthetic tables against hand-calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from ringside.catalog import discover_queries
from tests.support.compare import collect_sorted_tuples
from tests.support.telemetry import (
    at,
    event,
    fact,
    facts,
    record,
    make_complete_match,
    write_data_folder,
)

# Second place earns the most points. In the complete match, cy scores 2 + 9, ada 4 + 3, and the others 0.
SCORING_TABLES = {"placement_points": [(1, 3), (2, 9)], "score_settings": [(True, 2)]}
RUN_KEY_COLUMNS = ("namespace", "run_id")
MATCH_KEY_COLUMNS = (*RUN_KEY_COLUMNS, "match_id")


class Example(NamedTuple):
    """A query test case: input facts (`stored`), extra `tables` and expected sorted `rows` minus `left_out` columns."""

    stored: list[dict]
    rows: list[tuple]
    left_out: tuple[str, ...] = MATCH_KEY_COLUMNS
    tables: dict | None = None


def sample(event_id, seconds=0, **fields):
    return event("server_sample", event_id, seconds, **fields)


def make_damage_event(event_id, **fields):
    return event("damage_dealt", event_id, **fields)


def without(*event_ids, run_id="run-1"):
    return [
        match_event
        for match_event in make_complete_match(run_id)
        if match_event["event_id"] not in event_ids
    ]


def make_rejection_row(offset, reason, body):
    return "live", "gameplay.v1", 0, offset, reason, body, at(offset)


MATCH_CREATED = event("match_created", "created")
SECOND_MATCH = event(
    "match_created", "second", match_id="m-0", region="coast-2", players=["zed", "ada"]
)

# The facts match their manifest, but the damage required for the elimination is missing.
NO_DAMAGE_MATCH = [
    MATCH_CREATED,
    event("player_eliminated", "g1"),
    event(
        "match_finished",
        "finished",
        outcomes=[
            {"player_id": "ada", "kills": 1, "damage": 0, "placement": 1},
            {"player_id": "bo", "kills": 0, "damage": 0, "placement": 2},
        ],
        expected_gameplay_count=1,
        gameplay_sequence_max=1,
        expected_event_ids=["g1"],
    ),
]
EXTREME_NUMBERS_JSON = '{"a": [1e999, 0.12345678901234567890123]}'
WINDOW_OBSERVATIONS = {10: 1, 20: 1, 30: None, 50: 3}
EXPECTED_TILES = {
    "damage": (300, 0),
    "data_age_seconds": (0, 10),
    "eligible_matches": (1, 0),
    "eliminations": (3, 0),
    "reconciled_matches": (1, 0),
    "running_matches": (0, 0),
    "win_rate": (0.25, None),
    "winners": (1, 0),
}
METRICS = [
    (at(-3590), "committed_lag", "{}", 1.0),
    (at(0), "committed_lag", '{"p":"0"}', 3.0),
    (at(0), "committed_lag", '{"p":"1"}', 4.0),
    (at(5), "delay_p95_seconds", '{"p":"0"}', 0.5),
    (at(5), "delay_p95_seconds", '{"p":"1"}', 0.25),
    (at(7), "scrape_up", "{}", 1.0),
    (at(10), "committed_lag", '{"p":"0"}', 2.0),
]

EXAMPLES = {
    "curated_events": Example(
        [
            fact(
                MATCH_CREATED,
                envelope=f'{{"event_id": "{name}", "payload": {EXTREME_NUMBERS_JSON} }}',
            )
            for name in ("e", '\\"payload: {')
        ],
        [(EXTREME_NUMBERS_JSON,)] * 2,
        left_out=(*fact(MATCH_CREATED), *set(MATCH_CREATED) - {"payload"}, "event_key"),
    ),
    "manifest_outcomes": Example(
        facts(
            [
                event("match_created", "created", players=["ada", "Bo"]),
                event("match_finished", "finished"),
            ]
        ),
        [("ada", 1, 100, 1, True), ("bo", 0, 0, 2, False)],
    ),
    "check_server_dimension": Example(
        facts(
            [
                MATCH_CREATED,
                SECOND_MATCH,
                *(sample(f"s{time}", time, server_id="gs-9") for time in (0, 9, 10)),
            ]
        ),
        [
            ("gs-1", "several_regions", 2, 0, ["coast-2", "north-1"]),
            ("gs-9", "undefined", 0, 2, []),
        ],
    ),
    "check_placements_unique": Example(
        facts(
            [
                *without("g6"),
                event("player_eliminated", "g6", victim_id="di", placement=4),
            ]
        ),
        [(4, 2, ["bo", "di"])],
    ),
    "check_match_outcomes": Example(
        facts(NO_DAMAGE_MATCH + make_complete_match("sound")),
        [("reconciled_totals", 2, 1, 2, 1, 0)],
    ),
    "check_health_chain": Example(
        facts(without("g1"), pending=["g5"]),
        [
            ("g2", "bo", "damage_dealt", 2, 100, 50),
            ("g6", "di", "player_eliminated", 6, 50, 0),
        ],
    ),
    "sequence_gaps": Example(
        facts(
            [*without("g1", "g4", "g5"), sample("far", sequence=2**33)], pending=["g8"]
        ),
        [
            ("gameplay.v1", "m-1", 1, 1, 1),
            ("gameplay.v1", "m-1", 4, 5, 2),
            ("server.v1", "gs-1", 2, 2**33 - 1, 2**33 - 2),
        ],
    ),
    "payload_conflicts": Example(
        facts([sample("altered"), sample("reworded")]),
        [("altered", 2, 1, True), ("new", 2, 3, False)],
        tables={
            "wire_records": [
                *[record(sample("altered", cpu_pct=56), 0)] * 2,
                record(
                    json.dumps(
                        sample("reworded", cpu_pct=55.0, emitted_at=at(9).isoformat()),
                        indent=1,
                    ),
                    1,
                ),
                record(sample("reworded", cpu_pct=999), 2),
                *(
                    record(sample("new", latency_ms=values), 3 + n)
                    for n, values in enumerate([[1, 2], [2, 1], [1, 2]])
                ),
            ]
        },
    ),
    "window_observation_drift": Example(
        facts(sample(f"s{time}", time) for time in (0, 1, 10, 20, 30)),
        [
            (at(10), 1, 2, "under"),
            *((at(end), None, 1, "unobserved") for end in (30, 40)),
            (at(50), 3, 0, "over"),
        ],
        (*RUN_KEY_COLUMNS, "server_id"),
        {
            "window_observations": [
                ("live", "run-1", "gs-1", at(end), n)
                for end, n in WINDOW_OBSERVATIONS.items()
            ]
        },
    ),
    "rejection_summary": Example(
        facts([MATCH_CREATED], pending=["created"]),
        [("Bad", 1, 1, 0, at(9), at(9)), ("bad", 7, 2, 2, at(1), at(7))],
        ("namespace", "topic"),
        {
            "rejections": [
                make_rejection_row(
                    1, "bad: this: that", '{"run_id": "run-1", "event_id": "created"}'
                ),
                make_rejection_row(
                    2,
                    "bad",
                    '{"run_id": "run-1", "payload": {"x": 1, "x": 2}, "event_id": "created"}',
                ),
                make_rejection_row(
                    3, "bad", '{"run_id": "run-1", "event_id": "created", "cut": '
                ),
                make_rejection_row(
                    4, "bad", '{"run_id": "run-1", "event_id": "created"} trailing'
                ),
                make_rejection_row(
                    5, "bad", "{'run_id': 'run-1', 'event_id': 'created'}"
                ),
                make_rejection_row(
                    6, "bad", '{"run_id": "run-1", "event_id": "created"}, "more": 1'
                ),
                make_rejection_row(7, "bad", '{"run_id": "run-1", "event_id": 7}'),
                make_rejection_row(
                    9, "Bad:", '{"run_id": "run-1", "event_id": "other"}'
                ),
            ]
        },
    ),
    "provisional_match_diagnosis": Example(
        facts(make_complete_match("late"), pending=["g5", "sample"])
        + facts(
            [
                *without("g9", run_id="lost"),
                event("player_position_sample", "stray", run_id="lost"),
            ]
        ),
        [("late", 1, 0, True, 1, 2, True), ("lost", 1, 1, False, 2, 0, False)],
        ("namespace", "match_id"),
    ),
    "missing_manifest_events": Example(
        facts(without("g2", "g3", "g4"), pending=["g1"]),
        [
            ("g1", "pending_late"),
            ("g2", "in_backlog"),
            ("g3", "rejected"),
            ("g4", "unknown"),
        ],
        tables={
            "wire_records": [
                record(make_damage_event("g1"), 0),
                record(make_damage_event("g2"), 1),
                record(make_damage_event("g4", health_after=-5), 2),
            ],
            "rejections": [
                make_rejection_row(
                    n, "bad", f'{{"run_id":"run-1","event_id":"g{n}","x":1,"x":2}}'
                )
                for n in (2, 3)
            ],
        },
    ),
    "reconcile_impact": Example(
        facts(make_complete_match(), pending=["g9"])
        + facts(make_complete_match("status-only"), pending=["sample"]),
        [
            ("ada", 1, 2, 200, 200, 1, 1, 0, 1, 5, 7, 1, 2),
            ("cy", 1, 1, 100, 100, None, 2, 0, 0, 2, 11, 2, 1),
        ],
    ),
    "replay_round_trip": Example(
        facts(make_complete_match("late"), pending=["g9"])
        + facts(make_complete_match("sound")),
        [("late", 15, 15, 4, 4, 2, False), ("sound", 15, 15, 4, 4, 0, True)],
        (),
    ),
    "replay_comparison": Example(
        facts(make_complete_match())
        + facts(make_complete_match(), namespace="replay-same")
        + facts(
            [*without("g9"), SECOND_MATCH, *make_complete_match("orphan")],
            namespace="replay-other",
        ),
        [
            ("replay-other", "orphan", 15, 0, 4, 0, 0, False),
            ("replay-other", "run-1", 15, 15, 2, 0, 2, False),
            ("replay-same", "run-1", 15, 15, 0, 0, 0, True),
        ],
        (),
    ),
    "run_kpis": Example(
        facts(
            [
                *make_complete_match(),
                event("match_created", "c2", match_id="m-2"),
                sample("bad", 10, incident=True),
            ]
        )
        + facts([sample("alone", run_id="undefined", incident=True)]),
        [
            ("run-1", 3, 300, 1, 0.25, 2, 1, 1, 1),
            ("undefined", 0, 0, 0, None, 0, 0, 0, 0),
        ],
        (),
    ),
    "top_standings": Example(
        facts([*make_complete_match(), SECOND_MATCH])
        + facts([MATCH_CREATED], namespace="staging"),
        [
            (1, 1, "ada", "m-0", 0, 0, 0, 0, None, None, "running", None),
            (2, 1, "cy", "m-1", 1, 0, 11, 100, 2, 2, "final", at(10)),
            (3, 2, "zed", "m-0", 0, 0, 0, 0, None, None, "running", None),
            (4, 2, "ada", "m-1", 2, 1, 7, 200, 1, 1, "final", at(13)),
            (5, 3, "bo", "m-1", 0, 0, 0, 0, 4, 4, "final", None),
            (6, 4, "di", "m-1", 0, 0, 0, 0, 3, 3, "final", None),
        ],
        RUN_KEY_COLUMNS,
    ),
    "filtered_player_ranking": Example(
        facts(
            [
                *make_complete_match(),
                *make_complete_match("run-2"),
                event(
                    "match_created",
                    "last",
                    6 * 3600,
                    match_id="m-2",
                    players=["ada", "eve"],
                ),
                event("match_created", "too-late", 6 * 3600 + 1, match_id="m-3"),
                event("match_created", "other-map", match_id="m-4", map="glass delta"),
            ]
        ),
        [
            ("ada", 3, 4, 400, 2, 14, 2),
            ("bo", 2, 0, 0, 0, 0, 3),
            ("cy", 2, 2, 200, 0, 22, 1),
            ("di", 2, 0, 0, 0, 0, 4),
            ("eve", 1, 0, 0, 0, 0, 5),
        ],
    ),
    "leaderboard_rescore": Example(
        facts(make_complete_match()),
        [
            ("ada", 7, 12, 2, 1, -1),
            ("bo", 0, 2, 3, 4, 1),
            ("cy", 11, 7, 1, 2, 1),
            ("di", 0, 5, 4, 3, -1),
        ],
    ),
    "final_placements": Example(
        facts(without("g6")),
        [
            ("ada", 1, 1, 2, 200, "PROVISIONAL"),
            ("bo", 3, 4, 0, 0, "PROVISIONAL"),
            ("cy", 2, 2, 0, 100, "PROVISIONAL"),
            ("di", 4, None, 0, 0, "PROVISIONAL"),
        ],
    ),
    "server_current_state": Example(
        facts(
            [
                MATCH_CREATED,
                *(
                    event("player_connected", name, session_id=name)
                    for name in ("phone", "desk")
                ),
                *[
                    sample("old"),
                    sample("a", 20, latency_ms=[0]),
                    sample("b", 29, latency_ms=[100], packets_lost=12),
                ],
                *[sample("pending", 30), sample("undefined", server_id="gs-9")],
            ],
            pending=["pending"],
        ),
        [("gs-1", "north-1", 2, 1, at(20), 95, 10)],
    ),
    "dashboard_tiles": Example(
        facts([*make_complete_match(), sample("alone", 4, run_id="undefined")]),
        [
            (run_id, tile, EXPECTED_TILES[tile][index])
            for index, run_id in enumerate(["run-1", "undefined"])
            for tile in EXPECTED_TILES
        ],
        (),
    ),
    "dashboard_trends": Example(
        facts([MATCH_CREATED, event("player_eliminated", "g1", 12), sample("s")]),
        [
            (None, None, at(0), "committed_lag", 7),
            (None, None, at(5), "delay_p95_seconds", 0.5),
            (None, None, at(10), "committed_lag", 2),
            ("run-1", "gs-1", at(0), "cpu_pct", 55),
            ("run-1", "gs-1", at(0), "latency_p95_ms", 41),
            ("run-1", "gs-1", at(0), "memory_pct", 62.5),
            ("run-1", "gs-1", at(0), "packet_loss_pct", 5),
            ("run-1", "gs-1", at(0), "tick_ms", 18),
            ("run-1", "m-1", at(10), "alive_players", 1),
            ("run-1", "m-1", at(10), "eliminations_per_window", 1),
        ],
        (),
        {"metric_samples": METRICS},
    ),
    "delay_by_minute": Example(
        [
            fact(sample("ahead", 32), processed_at=at(30)),
            fact(
                sample("old", -148, emitted_at=at(32).isoformat()),
                processed_at=at(50),
                excessively_late=True,
            ),
            fact(sample("next", 59)),
        ],
        [(at(0), 2, 1, 17, 188), (at(60), 1, 0, 1, 1)],
    ),
    "reliability_series": Example(
        [],
        [
            (at(0), 7, None, None, None, None),
            (at(5), None, None, 0.5, None, None),
            (at(10), 2, None, None, None, None),
        ],
        tables={"metric_samples": METRICS},
    ),
    "reliability_extremes": Example(
        [],
        [
            ("committed_lag", 3, 1, 7, at(0), 2),
            ("delay_p95_seconds", 1, 0.5, 0.5, at(5), 0.5),
        ],
        tables={"metric_samples": METRICS},
    ),
    "region_health_rollup": Example(
        facts(
            [
                MATCH_CREATED,
                sample("a", latency_ms=[10] * 10, packets_lost=0),
                sample(
                    "b",
                    3599,
                    server_id="gs-2",
                    latency_ms=[50],
                    packets_sent=20,
                    cpu_pct=65,
                    incident=True,
                ),
                sample("next", 3600),
                sample("undefined", match_id="m-9"),
            ]
        ),
        [
            ("north-1", at(0), 2, 2, 1, 30, 4, 60),
            ("north-1", at(3600), 1, 1, 0, 41, 5, 55),
        ],
    ),
    "server_capacity_model": Example(
        facts(
            [
                *[
                    MATCH_CREATED,
                    SECOND_MATCH,
                    sample("alone", match_id="m-0"),
                    sample("incident", cpu_pct=1, incident=True),
                ],
                *(
                    sample(f"s{cpu}", online_players=n, cpu_pct=cpu)
                    for n, cpu in [(0, 7), (0, 13), (20, 47), (20, 53)]
                ),
            ]
        ),
        [("coast-2", 1, None, None, None, None), ("north-1", 4, 10, 2, 3, 210)],
    ),
    "incident_episodes": Example(
        facts(
            [
                *[
                    sample("a", 0, incident=True),
                    sample("calm", 1, latency_ms=[44] * 20, packets_lost=16),
                ],
                *[
                    sample("b", 10, incident=True),
                    sample("healthy", 20),
                    sample("c", 30, incident=True),
                ],
                *(
                    event("player_disconnected", f"d{time}", time)
                    for time in (0, 19, 20)
                ),
            ]
        ),
        [
            ("gs-1", at(0), at(20), 2, 44, 10, 2, 1),
            ("gs-1", at(30), at(40), 1, 41, 5, 0, 0),
        ],
    ),
    "zone_phase_combat": Example(
        facts(
            [
                *make_complete_match(),
                *(
                    event("zone_changed", f"z{n}", 7, phase=n, sequence=9 - n)
                    for n in (2, 3)
                ),
            ]
        ),
        [(0, 2, 100, 1, 1), (2, 4, 200, 2, 2)],
    ),
    "position_heatmap": Example(
        facts(
            [
                MATCH_CREATED,
                *(
                    event("player_position_sample", f"p{x}", x=x, player_id=player)
                    for x, player in zip((0, 9, 49.9), "aAa")
                ),
                event("player_position_sample", "corner", x=1000, y=50),
                event("player_position_sample", "undefined", match_id="m-9"),
            ]
        ),
        [("Glass Delta", 0, 0, 3, 2, 0.75), ("Glass Delta", 19, 1, 1, 1, 0.25)],
    ),
    "session_concurrency": Example(
        facts(
            [
                event("player_connected", "a"),
                event("player_connected", "b", 9, player_id="bo"),
                event("player_reconnected", "c", 10, sequence=3),
                event("player_disconnected", "outdated", 30, sequence=2),
                event("player_disconnected", "d", 40, player_id="bo", sequence=2),
            ]
        ),
        [
            (at(0), 2, 0, 0, 2),
            (at(10), 0, 0, 1, 2),
            (at(30), 0, 1, 0, 2),
            (at(40), 0, 1, 0, 1),
        ],
        (*RUN_KEY_COLUMNS, "server_id"),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a result future per selected example. Small queries leave most cores idle, so they run concurrently."""

    def run_example(name, tmp_dir):
        example = EXAMPLES[name]
        data_dir = write_data_folder(
            tmp_dir,
            raw_events=example.stored,
            **SCORING_TABLES,
            **(example.tables or {}),
        )
        return collect_sorted_tuples(
            discover_queries()[name](spark.newSession(), data_dir).drop(
                *example.left_out
            )
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    rounded_rows = [
        tuple(round(x, 9) if isinstance(x, float) else x for x in row)
        for row in results[name].result()
    ]
    assert rounded_rows == EXAMPLES[name].rows
