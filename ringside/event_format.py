"""Version 1 of the event schema: envelope and payload fields with their types and constraints.

Both validation and the typed parsing of stored envelopes derive from these definitions, so new
fields and event types only need to be declared here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

NAMESPACE_PATTERN = "[a-zA-Z0-9_-]{1,64}"
IDENTITY_PATTERN = "[a-zA-Z0-9_.-]{1,128}"
MAX_BODY_CHARACTERS = 262_144
MAX_CLOCK_AHEAD_SECONDS = 30
MAX_LOBBY_SIZE = 100
FULL_HEALTH = 100
MAP_SIZE = 1000

MATCH_TOPIC = "match.v1"
GAMEPLAY_TOPIC = "gameplay.v1"
SESSION_TOPIC = "session.v1"
SERVER_TOPIC = "server.v1"

EVENT_TYPES_BY_TOPIC = {
    MATCH_TOPIC: ["match_created", "match_started", "zone_changed", "match_finished"],
    GAMEPLAY_TOPIC: ["damage_dealt", "player_eliminated", "player_position_sample"],
    SESSION_TOPIC: ["player_connected", "player_disconnected", "player_reconnected"],
    SERVER_TOPIC: ["server_sample"],
}
TOPICS = list(EVENT_TYPES_BY_TOPIC)
TOPIC_BY_EVENT_TYPE = {
    event_type: topic
    for topic, types in EVENT_TYPES_BY_TOPIC.items()
    for event_type in types
}
EVENT_TYPES = list(TOPIC_BY_EVENT_TYPE)
SESSION_TYPES = EVENT_TYPES_BY_TOPIC[SESSION_TOPIC]
COMBAT_TYPES = ["damage_dealt", "player_eliminated"]


@dataclass(frozen=True)
class Field:
    """The type and constraints of a JSON value.

    `low` and `high` are inclusive bounds on a number, or on the length of a string or array.
    `above` is an exclusive lower bound, and `only` restricts the field to a single value.
    """

    data_type: DataType
    low: int | None = None
    high: int | None = None
    above: int | None = None
    only: int | bool | None = None
    optional: bool = False
    item: Field | None = None
    members: Mapping[str, Field] | None = None


def integer(low: int, high: int | None = None) -> Field:
    """Define a JSON integer field (no fraction or exponent). It is 64-bit if there is no upper bound."""
    return Field(LongType() if high is None else IntegerType(), low, high)


def number(
    low: int | None = None, high: int | None = None, above: int | None = None
) -> Field:
    """Define a JSON number field with optional bounds."""
    return Field(DoubleType(), low, high, above)


def array(item: Field, min_length: int, max_length: int | None = None) -> Field:
    """Define a JSON array field whose elements match `item`."""
    return Field(ArrayType(item.data_type), min_length, max_length, item=item)


def record(members: Mapping[str, Field]) -> Field:
    """Define a JSON object field with exactly the given members."""
    struct = StructType(
        [StructField(name, member.data_type) for name, member in members.items()]
    )
    return Field(struct, members=members)


TEXT = Field(StringType())
NAME = Field(StringType(), low=1)
OPTIONAL_TEXT = Field(StringType(), optional=True)
FLAG = Field(BooleanType())

ENVELOPE_FIELDS = {
    "event_id": NAME,
    "schema_version": Field(IntegerType(), only=1),
    "run_id": NAME,
    "producer_id": NAME,
    "event_time": TEXT,
    "emitted_at": TEXT,
    "sequence": integer(1),
    "match_id": NAME,
    "server_id": NAME,
    "player_id": TEXT,
    "simulated": Field(BooleanType(), only=True),
    "simulation_elapsed_seconds": number(0),
    "event_type": TEXT,
}
TIMESTAMP_FIELDS = ["event_time", "emitted_at"]

_OUTCOME = record(
    {
        "player_id": TEXT,
        "kills": integer(0),
        "damage": integer(0),
        "placement": integer(1, MAX_LOBBY_SIZE),
    }
)

PAYLOADS = {
    "match_created": {
        "players": array(TEXT, 2, MAX_LOBBY_SIZE),
        "region": TEXT,
        "map": TEXT,
        "duration_seconds": integer(10, 600),
    },
    "match_started": {"alive": integer(2, MAX_LOBBY_SIZE)},
    "zone_changed": {"phase": integer(1, 10), "radius_m": number(above=0)},
    "match_finished": {
        "outcomes": array(_OUTCOME, 2, MAX_LOBBY_SIZE),
        "expected_gameplay_count": integer(1),
        "gameplay_sequence_max": integer(1),
        "expected_event_ids": array(TEXT, 1),
    },
    "damage_dealt": {
        "victim_id": TEXT,
        "damage": integer(1, FULL_HEALTH),
        "health_before": integer(1, FULL_HEALTH),
        "health_after": integer(0, FULL_HEALTH - 1),
    },
    "player_eliminated": {
        "victim_id": TEXT,
        "placement": integer(2, MAX_LOBBY_SIZE),
        "alive": integer(1, MAX_LOBBY_SIZE - 1),
    },
    "player_position_sample": {
        "x": number(0, MAP_SIZE),
        "y": number(0, MAP_SIZE),
        "alive": integer(1, MAX_LOBBY_SIZE),
    },
    **{
        event_type: {"session_id": TEXT, "connected": FLAG}
        for event_type in SESSION_TYPES
    },
    "server_sample": {
        "cpu_pct": number(0, 100),
        "memory_pct": number(0, 100),
        "latency_ms": array(number(), 1, 100),
        "packets_sent": integer(1),
        "packets_lost": integer(0),
        "tick_ms": number(above=0),
        "target_tick_ms": number(above=0),
        "online_players": integer(0, 300),
        "incident": FLAG,
    },
}

# A field name has the same type in every payload that uses it, so one struct can hold any payload.
PAYLOAD_FIELDS = {
    name: field for payload in PAYLOADS.values() for name, field in payload.items()
}
ANY_EVENT = record(
    {**ENVELOPE_FIELDS, "player_id": OPTIONAL_TEXT, "payload": record(PAYLOAD_FIELDS)}
)


def get_event_schema(event_type: str) -> Field:
    """Return the full schema for `event_type`. Only gameplay and session events require `player_id`."""
    requires_player_id = TOPIC_BY_EVENT_TYPE[event_type] in (
        GAMEPLAY_TOPIC,
        SESSION_TOPIC,
    )
    player_id_field = TEXT if requires_player_id else OPTIONAL_TEXT
    return record(
        {
            **ENVELOPE_FIELDS,
            "player_id": player_id_field,
            "payload": record(PAYLOADS[event_type]),
        }
    )
