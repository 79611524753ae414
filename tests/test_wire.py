"""Tests for decoding and validation. All invalid message bodies are synthetic and intentionally corrupted."""

import copy
import json
import random

import pytest

from ringside.event_format import EVENT_TYPES
from ringside.plans.sql_text import statement
from ringside.wire import queries
from ringside.wire.decode import decode
from tests.support.compare import collect_sorted_tuples
from tests.support.telemetry import at, event, record


def sample(**fields):
    return event("server_sample", **{"event_id": "e1", **fields})


def outcomes(*rows):
    entries = [
        {"player_id": player, "kills": kills, "damage": 0, "placement": place}
        for player, kills, place in rows
    ]
    return event("match_finished", "e1", outcomes=entries)


SAMPLE_TEXT = json.dumps(sample())
SCHEMA_ERROR = "schema validation failed"

VALIDATION_CASES = {
    **{event_type: (event(event_type, "e1"), None) for event_type in EVENT_TYPES},
    "any spacing": ("\n " + json.dumps(sample(), indent="\t") + "\r\n", None),
    "escaped keys and values": (SAMPLE_TEXT.replace("_", r"\u005f"), None),
    "no actor": (SAMPLE_TEXT.replace('"player_id": null, ', ""), None),
    "exponent in a number": (SAMPLE_TEXT.replace("62.5", "6.25E+1"), None),
    "greatest sequence": (sample(sequence=2**63 - 1), None),
    "nanoseconds and an offset": (
        sample(event_time="2026-03-11T17:30:00.123456789+05:30"),
        None,
    ),
    "exactly 30 seconds ahead": (sample(seconds=130), None),
    "long in bytes but not in characters": (
        json.dumps(sample(match_id="é" * 200_000), ensure_ascii=False),
        None,
    ),
    "many escapes": (sample(match_id="\n" * 100_000), None),
    "long manifest": (
        event(
            "match_finished",
            "e1",
            expected_event_ids=[f"g{number}" for number in range(20_000)],
            expected_gameplay_count=20_000,
            gameplay_sequence_max=20_000,
        ),
        None,
    ),
    "one character too long": (SAMPLE_TEXT.ljust(262_145), "event exceeds 256 KiB"),
    "just short enough": (SAMPLE_TEXT.ljust(262_144), None),
    "empty": ("", "malformed json"),
    "blank": (" " * 200_000, "malformed json"),
    "cut off": (SAMPLE_TEXT[:-1], "malformed json"),
    "cut off in a long text": ('{"match_id": "' + "a" * 200_000, "malformed json"),
    "single quotes": (SAMPLE_TEXT.replace('"', "'"), "malformed json"),
    "trailing comma": (SAMPLE_TEXT[:-1] + ", }", "malformed json"),
    "trailing text": (SAMPLE_TEXT + "]", "malformed json"),
    "two values": (f"{SAMPLE_TEXT},{SAMPLE_TEXT}", "malformed json"),
    "leading zero": (SAMPLE_TEXT.replace(": 55", ": 055"), "malformed json"),
    "not a number": (sample(cpu_pct=float("nan")), "malformed json"),
    "raw control character": (SAMPLE_TEXT.replace("m-1", "m\t1"), "malformed json"),
    "not UTF-8": (b"\xff\xfe" + SAMPLE_TEXT.encode(), "malformed json"),
    "bottomless": ("[" * 100_000, "malformed json"),
    "null body": (None, SCHEMA_ERROR),
    "array of events": (f"[{SAMPLE_TEXT}]", SCHEMA_ERROR),
    "deeply nested": ("[" * 900 + "]" * 900, SCHEMA_ERROR),
    "other version": (sample(schema_version=2), SCHEMA_ERROR),
    "not simulated": (sample(simulated=False), SCHEMA_ERROR),
    "unknown field": (sample(extra=1), SCHEMA_ERROR),
    "whole number with a fraction": (sample(sequence=1.0), SCHEMA_ERROR),
    "whole number beyond 64 bits": (sample(sequence=2**63), SCHEMA_ERROR),
    "quoted number": (sample(cpu_pct="30"), SCHEMA_ERROR),
    "space in an id": (sample(run_id="run 1"), "invalid source identity"),
    "line break after an id": (sample(event_id="e1\n"), "invalid source identity"),
    "other topic": (json.dumps(event("match_started", "e1")), "wrong source topic"),
    "health": (event("damage_dealt", "e1", health_after=49), "inconsistent health"),
    "two faults": (sample(packets_lost=101, latency_ms=[-1]), "invalid packet counts"),
    "latency": (sample(latency_ms=[1, -0.5]), "negative latency"),
    "connected while leaving": (
        event("player_disconnected", "e1", connected=True),
        "invalid session transition payload",
    ),
    "gone while returning": (
        event("player_reconnected", "e1", connected=False),
        "invalid session transition payload",
    ),
    "repeated player": (outcomes(("ada", 1, 1), ("ada", 0, 2)), "invalid outcomes"),
    "repeated placement": (outcomes(("ada", 1, 1), ("bo", 0, 1)), "invalid outcomes"),
    "placement beyond the lobby": (
        outcomes(("ada", 1, 1), ("bo", 0, 3)),
        "invalid outcomes",
    ),
    "kills that overflow": (
        outcomes(("ada", 2**63 - 1, 1), ("bo", 2**63 - 1, 2)),
        "invalid manifest",
    ),
    "repeated id": (
        event("match_finished", "e1", expected_event_ids=["g1", "g1"]),
        "invalid manifest",
    ),
    "wrong last sequence": (
        event("match_finished", "e1", gameplay_sequence_max=3),
        "invalid manifest",
    ),
    "no zone": (sample(event_time="2026-03-11T12:00:00"), "invalid timestamp"),
    "no such day": (sample(emitted_at="2026-02-30T12:00:00Z"), "invalid timestamp"),
    "no such second": (sample(event_time="2026-03-10T23:59:60Z"), "invalid timestamp"),
    "happens ahead": (
        sample(event_time=at(130.000001).isoformat()),
        "clock ahead by more than 30s",
    ),
    "emitted ahead": (
        sample(emitted_at="9999-12-31T23:59:59Z"),
        "clock ahead by more than 30s",
    ),
}


def _generate_mutations(base_event):
    """Yield JSON variants of an event, each with one value replaced or removed, or one field added."""
    replacements = [
        None,
        True,
        "",
        "7",
        [],
        [None],
        ["x"] * 101,
        {},
        -1,
        0,
        1,
        2,
        0.5,
        9,
        10,
        11,
        99,
        100,
        101,
        301,
        601,
        1001,
        2**31,
    ]

    def iter_containers(value):
        if isinstance(value, dict | list):
            yield value
            for child in value.values() if isinstance(value, dict) else value:
                yield from iter_containers(child)

    for container in list(iter_containers(base_event)):
        original = copy.copy(container)
        is_object = isinstance(container, dict)
        for key in [*original, "alive", "other"] if is_object else range(len(original)):
            for replacement in replacements:
                container[key] = replacement
                yield json.dumps(base_event)
            del container[key]
            yield json.dumps(base_event)
            container.clear()
            (container.update if is_object else container.extend)(original)


def test_decoding_arbitrary_bytes_matches_python(table):
    rng = random.Random(1)
    byte_values = [
        0x00,
        0x41,
        0x80,
        0x9F,
        0xA0,
        0xBF,
        0xC0,
        0xC3,
        0xE0,
        0xE2,
        0xED,
        0xF0,
        0xF4,
        0xFF,
    ]
    bodies = [bytes(rng.choices(byte_values, k=rng.randrange(7))) for _ in range(2_000)]
    decoded_df = decode(
        table(
            "wire_records", (record(body, offset) for offset, body in enumerate(bodies))
        )
    )
    assert [
        body for _, body in collect_sorted_tuples(decoded_df, "kafka_offset", "body")
    ] == [body.decode(errors="replace") for body in bodies]
