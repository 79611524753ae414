"""Match declarations sent by producers: a definition when a match is created and a manifest when it ends.

Either can be resent with different content; the revision with the highest sequence number is current.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions.text import surrogate_key
from ringside.models.events import is_type, revision_order, typed_events
from ringside.operators.joins import join_skewed
from ringside.schemas import MATCH_KEY, PLAYER_MATCH_KEY, SERVER_KEY

DEFINITION = "match_created"
MANIFEST = "match_finished"

_DEFINITION_FIELDS = ["server_id", "region", "map", "players"]
_MANIFEST_FIELDS = [
    "expected_gameplay_count",
    "gameplay_sequence_max",
    "expected_event_ids",
    "outcomes",
]
DECLARATION_FIELDS = [
    "match_id",
    "sequence",
    "event_time",
    *_DEFINITION_FIELDS,
    *_MANIFEST_FIELDS,
]


@cache
def player_match_key() -> Column:
    return surrogate_key(*PLAYER_MATCH_KEY).alias("player_match_key")


@cache
def server_key() -> Column:
    return surrogate_key(*SERVER_KEY).alias("server_key")


@cache
def _latest_declaration(event_type: str) -> Column:
    """Return an aggregate expression that selects a match's latest declaration of the given type."""
    struct_by_type = {
        DEFINITION: F.struct(
            *_DEFINITION_FIELDS, F.col("event_time").alias("started_at")
        ),
        MANIFEST: F.struct(F.col("event_time").alias("finished_at"), *_MANIFEST_FIELDS),
    }
    return F.min_by(
        struct_by_type[event_type],
        F.when(is_type(event_type), F.struct(*revision_order())),
    )


def current_declarations(events: DataFrame) -> DataFrame:
    """Return each match's latest `definition` and `manifest` structs from parsed events, null if not yet received."""
    return (
        events.filter(is_type(DEFINITION) | is_type(MANIFEST))
        .groupBy(*MATCH_KEY)
        .agg(
            _latest_declaration(DEFINITION).alias("definition"),
            _latest_declaration(MANIFEST).alias("manifest"),
        )
    )


def _read_declarations(facts: DataFrame, *event_types: str) -> DataFrame:
    return current_declarations(typed_events(facts, event_types, *DECLARATION_FIELDS))


def declarations_from_facts(facts: DataFrame) -> DataFrame:
    """Compute `current_declarations` directly from stored facts."""
    return _read_declarations(facts, DEFINITION, MANIFEST)


def match_definitions(facts: DataFrame) -> DataFrame:
    """Return each match's server, region, map, roster and start time."""
    return _read_declarations(facts, DEFINITION).select(*MATCH_KEY, "definition.*")


def match_manifests(facts: DataFrame) -> DataFrame:
    """Return the producer's manifest of sent events for each finished match, even if it has no definition."""
    manifests = _read_declarations(facts, MANIFEST).select(*MATCH_KEY, "manifest.*")
    return manifests.withColumn("outcome_count", F.array_size("outcomes")).drop(
        "outcomes"
    )


def manifest_outcomes(facts: DataFrame) -> DataFrame:
    """Return each player's declared result and whether the player is on the roster."""
    outcomes = declarations_from_facts(facts).select(
        *MATCH_KEY, "definition.players", F.inline("manifest.outcomes")
    )
    return outcomes.select(
        *PLAYER_MATCH_KEY,
        *(
            F.col(name).alias(f"expected_{name}")
            for name in ("kills", "damage", "placement")
        ),
        F.array_contains("players", F.col("player_id"))
        .eqNullSafe(True)
        .alias("on_roster"),
    )


def dim_players(definitions: DataFrame) -> DataFrame:
    """Build the player dimension: one row per match and player, with roster entries deduplicated."""
    players = definitions.select(
        *MATCH_KEY, F.explode(F.array_distinct("players")).alias("player_id")
    )
    return players.select("*", player_match_key())


def dim_servers(definitions: DataFrame) -> DataFrame:
    """Build the server dimension: one row per distinct server and region in the match definitions."""
    return (
        definitions.select(*SERVER_KEY, "region").distinct().select("*", server_key())
    )


def with_definition(events: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    """Join `column` from the match definition onto each event, dropping events whose match has no definition."""
    return join_skewed(
        events, match_definitions(facts).select(*MATCH_KEY, column), MATCH_KEY
    )
