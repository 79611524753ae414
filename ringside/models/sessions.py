"""Player sessions. A session's state is that of its greatest sequence, whenever and in whatever order it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.event_format import SESSION_TYPES
from ringside.functions.text import surrogate_key
from ringside.models.events import revision_order, typed_events
from ringside.operators.grouping import first_per_key
from ringside.schemas import SERVER_KEY, SESSION_KEY

OCCUPANCY_COLUMNS = ["current_connections", "current_online_players"]


def session_events(facts: DataFrame) -> DataFrame:
    """Return the visible connect, disconnect and reconnect events."""
    fields = ["sequence", "connected", "event_time"]
    events = typed_events(
        facts, SESSION_TYPES, "server_id", "player_id", "session_id", *fields
    )
    return events.select(
        *SESSION_KEY, "event_id", "event_type", *fields, "processed_at"
    )


def current_sessions(facts: DataFrame) -> DataFrame:
    """Return the latest state of each session. On a streaming DataFrame this is a stateful aggregation."""
    return first_per_key(
        session_events(facts).drop("event_type"), SESSION_KEY, revision_order()
    ).select(
        *SESSION_KEY,
        surrogate_key(*SESSION_KEY).alias("session_key"),
        "sequence",
        "connected",
        F.col("event_time").alias("source_last_event_at"),
        "processed_at",
    )


def server_occupancy(sessions: DataFrame) -> DataFrame:
    """Count current sessions, connected sessions and distinct connected players per server."""
    return sessions.groupBy(*SERVER_KEY).agg(
        F.count("*").alias("sessions"),
        F.count_if("connected").alias("current_connections"),
        F.count_distinct(F.when(F.col("connected"), F.col("player_id"))).alias(
            "current_online_players"
        ),
    )
