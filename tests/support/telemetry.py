"""Builders for events, fact rows and broker records. All IDs and measurements are synthetic."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringside.event_format import TOPIC_BY_EVENT_TYPE
from ringside.schemas import INPUT_TABLES

START = datetime(2026, 3, 11, 12, tzinfo=timezone.utc)

_PAYLOADS = {
    "match_created": {
        "players": ["ada", "bo"],
        "region": "north-1",
        "map": "Glass Delta",
        "duration_seconds": 60,
    },
    "match_started": {"alive": 4},
    "zone_changed": {"phase": 1, "radius_m": 900.0},
    "match_finished": {
        "outcomes": [
            {"player_id": "ada", "kills": 1, "damage": 100, "placement": 1},
            {"player_id": "bo", "kills": 0, "damage": 0, "placement": 2},
        ],
        "expected_gameplay_count": 2,
        "gameplay_sequence_max": 2,
        "expected_event_ids": ["g1", "g2"],
    },
    "damage_dealt": {
        "victim_id": "bo",
        "damage": 50,
        "health_before": 100,
        "health_after": 50,
    },
    "player_eliminated": {"victim_id": "bo", "placement": 2, "alive": 1},
    "player_position_sample": {"x": 10.5, "y": 20, "alive": 2},
    "player_connected": {"session_id": "s-1", "connected": True},
    "player_disconnected": {"session_id": "s-1", "connected": False},
    "player_reconnected": {"session_id": "s-1", "connected": True},
    "server_sample": {
        "cpu_pct": 55,
        "memory_pct": 62.5,
        "latency_ms": [8, 16.0, 24, 44],
        "packets_sent": 80,
        "packets_lost": 4,
        "tick_ms": 18,
        "target_tick_ms": 25.0,
        "online_players": 7,
        "incident": False,
    },
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def event(event_type: str, event_id: str, seconds: float = 0, **overrides) -> dict:
    """Build a valid event at `seconds` after `START`. `overrides` replace envelope or payload fields."""
    has_actor = TOPIC_BY_EVENT_TYPE[event_type] in ("gameplay.v1", "session.v1")
    payload = {
        name: overrides.pop(name, default)
        for name, default in _PAYLOADS[event_type].items()
    }
    return {
        "event_id": event_id,
        "schema_version": 1,
        "run_id": "run-1",
        "producer_id": "test",
        "event_time": at(seconds).isoformat(),
        "emitted_at": at(seconds).isoformat(),
        "sequence": 1,
        "match_id": "m-1",
        "server_id": "gs-1",
        "player_id": "ada" if has_actor else None,
        "simulated": True,
        "simulation_elapsed_seconds": 1.5,
        "event_type": event_type,
        "payload": payload,
        **overrides,
    }


def make_complete_match(run_id: str = "run-1") -> list[dict]:
    """Build the 15 events of a complete, valid match: ada eliminates bo, cy eliminates di, and ada eliminates cy."""
    gameplay_events = []
    for actor, victim, placement in (
        ("ada", "bo", 4),
        ("cy", "di", 3),
        ("ada", "cy", 2),
    ):
        for event_type, fields in (
            ("damage_dealt", {"health_before": 100, "health_after": 50}),
            ("damage_dealt", {"health_before": 50, "health_after": 0}),
            ("player_eliminated", {"placement": placement, "alive": placement - 1}),
        ):
            sequence = len(gameplay_events) + 1
            participants = {"player_id": actor, "victim_id": victim}
            gameplay_events.append(
                event(
                    event_type,
                    f"g{sequence}",
                    3 + sequence,
                    sequence=sequence,
                    **participants,
                    **fields,
                )
            )
    outcomes = [
        {
            "player_id": player,
            "kills": kills,
            "damage": 100 * kills,
            "placement": placement,
        }
        for player, kills, placement in (
            ("ada", 2, 1),
            ("cy", 1, 2),
            ("di", 0, 3),
            ("bo", 0, 4),
        )
    ]
    manifest = {
        "outcomes": outcomes,
        "expected_gameplay_count": 9,
        "gameplay_sequence_max": 9,
        "expected_event_ids": [envelope["event_id"] for envelope in gameplay_events],
    }
    events = [
        event("match_created", "created", 0, players=["ada", "bo", "cy", "di"]),
        event("match_started", "started", 1, sequence=2),
        event("player_connected", "connected", 2),
        event("server_sample", "sample", 3),
        *gameplay_events,
        event("match_finished", "finished", 13, sequence=3, **manifest),
        event("player_disconnected", "disconnected", 14, sequence=2),
    ]
    return [{**envelope, "run_id": run_id} for envelope in events]


def fact(stored: dict, **overrides) -> dict:
    """Convert an event to a fact table row, processed one second after its event time."""
    processed_at = datetime.fromisoformat(stored["event_time"]) + timedelta(seconds=1)
    return {
        "namespace": "live",
        "run_id": stored["run_id"],
        "event_id": stored["event_id"],
        "envelope": json.dumps(stored),
        "topic": TOPIC_BY_EVENT_TYPE[stored["event_type"]],
        "partition_id": 0,
        "kafka_offset": 0,
        "ingested_at": processed_at,
        "processed_at": processed_at,
        "excessively_late": False,
        "corrected_at": None,
        **overrides,
    }


def facts(
    events: Iterable[dict], pending: Collection[str] = (), **overrides
) -> list[dict]:
    """Convert events to fact rows, marking those with an ID in `pending` as late and awaiting reconciliation."""
    return [
        fact(
            envelope,
            **{
                "kafka_offset": offset,
                "excessively_late": envelope["event_id"] in pending,
                **overrides,
            },
        )
        for offset, envelope in enumerate(events)
    ]


def record(
    message: dict | str | bytes | None, offset: int, arrives: float = 100, **overrides
) -> dict:
    """Build a broker record from an event or raw body, ingested `arrives` seconds after `START`."""
    is_event = isinstance(message, dict)
    body = json.dumps(message) if is_event else message
    return {
        "topic": (
            TOPIC_BY_EVENT_TYPE.get(str(message.get("event_type")), "server.v1")
            if is_event
            else "server.v1"
        ),
        "partition_id": 0,
        "kafka_offset": offset,
        "ingested_at": at(arrives),
        "record_key": None,
        "body": body.encode() if isinstance(body, str) else body,
        "headers": None,
        **overrides,
    }


def write_table(folder: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), folder / f"{name}.parquet")


def write_data_folder(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to `folder` and return its path. Tables not given in `tables` are written empty."""
    for name in INPUT_TABLES:
        write_table(folder, name, tables.get(name, ()))
    return str(folder)
