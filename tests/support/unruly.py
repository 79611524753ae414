"""Random synthetic tables that follow the event format but guarantee no other invariants.

Values are drawn from small pools, so ties, duplicates and boundary values are common. The data is
skewed toward one run, match, server and partition.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone

from ringside.event_format import EVENT_TYPES, TOPICS
from tests.support.telemetry import at, event, fact, record, make_complete_match

_PLAYERS = [
    "ada",
    "Ada",
    "ada ",
    "bo",
    "",
    'q"u,o\\te',
    "a/b",
    "café",
    "cafe\u0301",
    "\U0001f98a",
    "\uff5e",
    "two\nlines",
]
_NAMESPACES = ["live"] * 6 + ["Live", "replay-1"]
_RUNS = ["hot"] * 4 + ["run-1", "run.2", "whole-0"]


class _RandomDataGenerator(random.Random):
    def moment(self) -> float:
        return (
            self.choice([0, 0, 0, 100, -3600, -100_000])
            + self.choice([0, 0.000001, 5, 9.999999])
            + 10 * self.randrange(9)
        )

    def spelled(self, value: dict) -> str:
        shuffled = dict(self.sample(list(value.items()), len(value)))
        text = json.dumps(
            shuffled,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1]),
        )
        return text.replace("_", r"\u005f") if self.random() < 0.1 else text

    def event(self, event_id: str) -> dict:
        event_type = self.choice(
            [*EVENT_TYPES, *["server_sample", "player_eliminated", "damage_dealt"] * 2]
        )
        health_before = self.choice([100, 60, 1])
        damage = self.choice([1, health_before])
        ranked_players = self.sample(_PLAYERS, 3)
        payload = {
            "players": self.choices(_PLAYERS, k=6),
            "region": self.choice(["north-1", "coast-2", "North-1"]),
            "map": self.choice(["Cinder Flats", "Glass Delta", "cinder flats"]),
            "alive": self.randint(2, 9),
            "phase": self.randint(1, 4),
            "outcomes": [
                {
                    "player_id": player,
                    "kills": int(placement < 3),
                    "damage": 100,
                    "placement": placement,
                }
                for placement, player in enumerate(ranked_players, 1)
            ],
            "expected_event_ids": [f"e{i}" for i in self.sample(range(1200), 2)],
            "victim_id": self.choice(_PLAYERS[1:]),
            "damage": damage,
            "health_before": health_before,
            "health_after": health_before - damage,
            "placement": self.randint(2, 12),
            "x": self.choice([0, 49.999, 50, 1000]),
            "y": self.uniform(0, 1000),
            "session_id": self.choice(["s-1", "s-2"]),
            "cpu_pct": self.uniform(0, 100),
            "latency_ms": [
                self.choice([0, 25, self.uniform(1, 300)])
                for _ in range(self.randint(1, 12))
            ],
            "packets_sent": self.choice([9, 2**40]),
            "packets_lost": self.randrange(10),
            "tick_ms": self.choice([10, 16.667, 30.5]),
            "online_players": self.randrange(3),
            "incident": self.random() < 0.4,
        }
        seconds = self.moment()
        tz = timezone(timedelta(minutes=self.choice([0, 330, -480])))
        envelope = event(
            event_type,
            event_id,
            seconds + self.choice([0, 2.5]),
            event_time=at(seconds).astimezone(tz).isoformat(),
            run_id=self.choice(_RUNS),
            match_id=self.choice(["m-1"] * 5 + ["m-2", "M-1"]),
            server_id=self.choice(["gs-1"] * 5 + ["gs-2", "gs/3"]),
            sequence=self.choice(
                [self.randint(1, 3), self.randint(1, 60), 2**33 + self.randrange(3)]
            ),
            player_id=self.choice(_PLAYERS),
        )
        envelope["payload"] = {
            name: payload.get(name, default)
            for name, default in envelope["payload"].items()
        }
        return envelope

    def fact(self, stored: dict, namespace: str, late_share: float) -> dict:
        is_late = self.random() < late_share
        return fact(
            stored,
            namespace=namespace,
            envelope=self.spelled(stored),
            partition_id=self.randrange(2),
            kafka_offset=self.randrange(40),
            excessively_late=is_late,
            corrected_at=at(self.moment()) if is_late and self.random() < 0.5 else None,
        )

    def record(self, envelope: dict, offset: int) -> dict:
        body = self.spelled(envelope)
        body = self.choice(
            [body] * 16
            + [body[:-9], body.replace("true", "false"), None, b"\xff" + body.encode()]
        )
        namespaces = self.choice(
            [[]] * 6
            + [[b"Live"], [b"no good"], [b"replay-1", None], [b"live", b"replay-1"]]
        )
        return record(
            body,
            offset,
            self.choice([60, 100, 105, 120, 200]) + self.randrange(40),
            topic=record(envelope, offset)["topic"],
            partition_id=self.choice([0, 0, 1]),
            headers=[
                {"key": "namespace", "value": namespace} for namespace in namespaces
            ],
        )

    def maybe(self, value):
        return None if self.random() < 0.15 else value


def _deduplicate_by_key(rows: list, *key_fields: str | int) -> list:
    return list(
        {tuple(row[field] for field in key_fields): row for row in rows}.values()
    )


def _generate_event_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    random_events = [rng.event(f"e{i}") for i in range(900)]
    fact_rows = [
        rng.fact(envelope, rng.choice(_NAMESPACES), late_share=0.15)
        for envelope in random_events
    ]
    for i in range(8):
        for namespace in ["live", "replay-1"][: 1 + i % 2]:
            fact_rows += [
                rng.fact(envelope, namespace, late_share=0.06)
                for envelope in make_complete_match(f"whole-{i}")
            ]
    # This match has no winner but counts as complete, because every rostered player matches their declared outcome.
    partial_roster_event = event(
        "match_created", "again", run_id="no-winner", sequence=9, players=["bo", "cy"]
    )
    fact_rows += [
        rng.fact(envelope, "live", late_share=0)
        for envelope in [*make_complete_match("no-winner"), partial_roster_event]
    ]

    sent_events = [
        *rng.choices(random_events, k=80),
        *(rng.event(f"e{rng.randrange(800, 1200)}") for _ in range(500)),
    ]
    records = [
        rng.record(envelope, offset) for offset, envelope in enumerate(sent_events)
    ]
    rejections = [
        (
            "live",
            wire_record["topic"],
            wire_record["partition_id"],
            wire_record["kafka_offset"],
            reason,
            wire_record["body"].decode(errors="replace"),
            at(i),
        )
        for i, wire_record in enumerate(records[::7])
        if wire_record["body"]
        for reason in [rng.choice(["bad: one", "bad: two", "Bad", ":", ""])]
    ]
    observations = [
        (
            "live",
            rng.choice(_RUNS),
            "gs-1",
            at(10 * rng.randrange(20)),
            rng.maybe(rng.randrange(4)),
        )
        for _ in range(40)
    ]
    return {
        "raw_events": fact_rows,
        "wire_records": records + records[::20],
        "rejections": rejections,
        "window_observations": _deduplicate_by_key(observations, 1, 3),
    }


def _generate_operational_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    labels = [{}, {"job": "a"}, *[{"job": "b", "instance": 'x"\\é'}] * 3]
    series = [
        "exporter_committed_lag",
        "up",
        "Up",
        "operator_duplicate_events",
        "operator_input_watermark",
    ]
    series += ["producer_delivered_total", *["exporter_canonical_events"] * 4]
    values = [0.0, 1.0, 7.5, 60.0, 61.0, 900.0]
    metrics = [
        "committed_lag",
        "checkpoint_age_seconds",
        "delay_p95_seconds",
        "scrape_up",
    ]
    labels_json = [
        json.dumps(label_set, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for label_set in labels
    ]
    offsets = [
        (at(rng.moment()), rng.choice(TOPICS[:3]), rng.choice([0, 0, 0, 1]))
        + tuple(
            rng.maybe(rng.choice(pool))
            for pool in ([0, 250], [200, 300], [-1001, 100, 300, 301])
        )
        for _ in range(400)
    ]
    checkpoints = [
        (
            at(rng.moment()),
            rng.choice("aab"),
            rng.choice("xy"),
            rng.choice(["RUNNING", "RUNNING", "running"]),
        )
        + tuple(
            rng.maybe(value) for value in (3, 0, rng.randrange(900), at(rng.moment()))
        )
        for _ in range(200)
    ]
    step_results = {
        "archive": "somewhere",
        "reconcile": {},
        "models": {"returncode": 0},
        "export": False,
    }
    details = [
        {"run_id": run_id, **dict(list(step_results.items())[:num_steps])}
        for run_id in ("hot", "gone")
        for num_steps in range(5)
    ]
    details += [
        {"run_id": "run-1", **step_results, **overrides}
        for overrides in ({"reconcile": None}, {"models": {"returncode": 1}})
    ]
    return {
        "scrape_samples": [
            (
                at(rng.moment()),
                rng.choice(series),
                rng.spelled(rng.choice(labels)),
                rng.choice([*values, math.nan, math.inf]),
            )
            for _ in range(700)
        ],
        "metric_samples": _deduplicate_by_key(
            [
                (
                    at(rng.moment()),
                    rng.choice(metrics),
                    rng.choice(labels_json),
                    rng.choice(values),
                )
                for _ in range(300)
            ],
            0,
            1,
            2,
        ),
        "offset_polls": _deduplicate_by_key(offsets, 0, 1, 2) * 2,
        "checkpoint_polls": _deduplicate_by_key(checkpoints, 0, 1, 2) * 2,
        "batch_runs": [
            (f"{status}-{i}", at(0), None, status, text)
            for i, text in enumerate(
                [
                    *map(json.dumps, details),
                    '{"run_id": 7}',
                    '{"run_id": "hot"',
                    "[]",
                    "{}",
                ]
            )
            for status in ("running", "failed", "success", "Success")
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    scoring = {
        "placement_points": [(1, 3), (2, 3), (4, -2), (0, 9), (500, 9)],
        "score_settings": [(False, 50), (True, 2)],
    }
    return {
        **_generate_event_tables(rng),
        **_generate_operational_tables(rng),
        **scoring,
    }
