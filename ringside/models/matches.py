"""Hold each match's facts against its declarations to get player results and the match's status.

The work is two aggregations and no join. Current declarations and facts are both broken into *mentions*
of a subject: a player, a gameplay event or the match itself. The first aggregation settles each
subject, which spreads even a huge match over all tasks. The second gathers a match's subjects
into one row; it keeps only rostered players, of whom the event format allows at most 100.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.event_format import FULL_HEALTH, GAMEPLAY_TOPIC, MATCH_TOPIC
from ringside.functions import struct_of
from ringside.models.declarations import (
    DECLARATION_FIELDS,
    current_declarations,
    declarations_from_facts,
    player_match_key,
)
from ringside.models.events import (
    WINDOW_SECONDS,
    is_type,
    typed_events,
    filter_visible,
    window_start,
    with_fields,
)
from ringside.operators.grouping import union_all
from ringside.operators.joins import prune_to_runs
from ringside.schemas import EVENT_KEY, MATCH_KEY, PLAYER_MATCH_KEY

STATUSES = ["running", "provisional", "final", "corrected"]

_GAMEPLAY_FIELDS = [
    "event_type",
    "match_id",
    "sequence",
    "event_time",
    "player_id",
    "victim_id",
    "damage",
    "placement",
]
_MATCH_ATTRIBUTES = ["server_id", "region", "map", "started_at"]

# The mentions that a fact makes: of itself, of the players involved, or else only of its match.
_ROLES_EXPR = f"""CASE
    WHEN event_type = 'player_eliminated' THEN array('received', 'actor', 'victim')
    WHEN topic = '{GAMEPLAY_TOPIC}' THEN array('received', 'actor')
    ELSE array('other') END"""

# What the mentions of a player add up to.
_PLAYER_RESULT_AGGS = {
    "kills": "count_if(role = 'actor' AND event_type = 'player_eliminated')",
    "damage": "coalesce(sum(damage) FILTER (WHERE role = 'actor'), 0)",
    "placement": "coalesce(min(placement) FILTER (WHERE role = 'victim'), IF(min(outcome.placement) = 1, 1, NULL))",
    "expected_kills": "min(outcome.kills)",
    "expected_damage": "min(outcome.damage)",
    "expected_placement": "min(outcome.placement)",
    "source_last_event_at": "max(event_time) FILTER (WHERE role = 'actor')",
    "processed_at": "max(processed_at) FILTER (WHERE role = 'actor')",
}

# What the mentions of any subject tell about its match.
_EVIDENCE_AGGS = {
    "rostered": "bool_or(role = 'rostered')",
    "expected": "bool_or(role = 'expected')",
    "received": "bool_or(role = 'received')",
    "sequence": "max(sequence) FILTER (WHERE role = 'received')",
    "last_processed_at": "max(processed_at)",
    "corrected": "bool_or(corrected_at IS NOT NULL)",
}

# What the subjects of a match add up to.
_MATCH_AGGS = {
    "actual_gameplay_count": "count_if(received)",
    "sequence_max": "max(sequence)",
    "matched_ids": "count_if(received AND expected)",
    "matched_players": """count_if(
        rostered AND kills = expected_kills AND damage = expected_damage AND placement = expected_placement)""",
    "corrected": "bool_or(corrected)",
    "processed_at": "max(last_processed_at)",
}

_STATUS_EXPR = """CASE
    WHEN expected_gameplay_count IS NULL THEN 'running'
    WHEN actual_gameplay_count = expected_gameplay_count AND actual_gameplay_count = matched_ids
        AND sequence_max = gameplay_sequence_max AND matched_players = roster_size
        THEN IF(corrected, 'corrected', 'final')
    ELSE 'provisional' END"""


@cache
def is_complete() -> Column:
    """Whether a match's facts equal its manifest, so that its result counts."""
    return F.col("status").isin("final", "corrected")


def _filter_topics_or_corrected(facts: DataFrame, *topics: str) -> DataFrame:
    return facts.filter(F.col("topic").isin(*topics) | F.isnotnull("corrected_at"))


def filter_result_facts(facts: DataFrame) -> DataFrame:
    """The facts that can change a result or a status. The others only move a match's `processed_at`."""
    return _filter_topics_or_corrected(facts, MATCH_TOPIC, GAMEPLAY_TOPIC)


def _build_agg_exprs(formulas: dict[str, str]) -> list[Column]:
    return [F.expr(f"{formula} AS {name}") for name, formula in formulas.items()]


@cache
def _declared_references() -> Column:
    """The array of all mentions that a match's `definition` and `manifest` make."""
    blank = dict.fromkeys(["player_id", "event_id", "outcome", "header"], F.lit(None))

    def mention(role: str, **subject: Column) -> Column:
        return struct_of(role=F.lit(role), **(blank | subject))

    header = F.struct(
        *(f"definition.{name}" for name in _MATCH_ATTRIBUTES),
        F.size("definition.players").alias("roster_size"),
        "manifest.finished_at",
        "manifest.expected_gameplay_count",
        "manifest.gameplay_sequence_max",
    )
    lists = [
        F.array(mention("header", header=header)),
        F.transform(
            "definition.players", lambda player: mention("rostered", player_id=player)
        ),
        F.transform(
            "manifest.outcomes",
            lambda one: mention("outcome", player_id=one["player_id"], outcome=one),
        ),
        F.transform(
            "manifest.expected_event_ids",
            lambda event: mention("expected", event_id=event),
        ),
    ]
    return F.concat(*(F.coalesce(one, F.array()) for one in lists))


def _observed_references(events: DataFrame) -> DataFrame:
    measures = [
        "event_type",
        "sequence",
        "damage",
        "placement",
        "event_time",
        "processed_at",
        "corrected_at",
    ]
    return events.withColumn("role", F.explode(F.expr(_ROLES_EXPR))).selectExpr(
        *MATCH_KEY,
        "role",
        "CASE role WHEN 'actor' THEN player_id WHEN 'victim' THEN victim_id END AS player_id",
        "IF(role = 'received', event_id, NULL) AS event_id",
        *measures,
    )


def _reconcile_entities(declared: DataFrame, events: DataFrame) -> DataFrame:
    """One row per subject, with what was declared about it next to what was observed."""
    defined = declared.filter("definition IS NOT NULL")
    mentions = union_all(
        [
            defined.select(*MATCH_KEY, F.inline(_declared_references())),
            _observed_references(events),
        ]
    )
    # The header travels as part of the key, which leaves only fixed-width measures and so a hash aggregation.
    return mentions.groupBy(*PLAYER_MATCH_KEY, "event_id", "header").agg(
        *_build_agg_exprs(_PLAYER_RESULT_AGGS | _EVIDENCE_AGGS)
    )


def _aggregate_matches(subjects: DataFrame) -> DataFrame:
    gathered = subjects.groupBy(*MATCH_KEY).agg(
        F.any_value("header", True).alias("header"),
        F.collect_list(
            F.when(F.col("rostered"), F.struct("player_id", *_PLAYER_RESULT_AGGS))
        ).alias("results"),
        *_build_agg_exprs(_MATCH_AGGS),
    )
    defined = gathered.filter(F.isnotnull("header")).select(
        *MATCH_KEY, "header.*", "results", *_MATCH_AGGS
    )
    return defined.withColumn("status", F.expr(_STATUS_EXPR))


def settled_matches(facts: DataFrame) -> DataFrame:
    """One row per defined match: its setting, the figures of its completeness, its `status` and player `results`."""
    return _aggregate_matches(
        _reconcile_entities(
            declarations_from_facts(facts),
            with_fields(filter_visible(facts), *_GAMEPLAY_FIELDS),
        )
    )


def _reconcile_result_entities(
    facts: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    facts = facts if only is None else prune_to_runs(facts, only)
    sides = [
        declarations_from_facts(facts),
        with_fields(
            filter_visible(_filter_topics_or_corrected(facts, GAMEPLAY_TOPIC)),
            *_GAMEPLAY_FIELDS,
        ),
    ]
    return _reconcile_entities(
        *(
            side if only is None else side.join(only, MATCH_KEY, "semi")
            for side in sides
        )
    )


def compute_match_results(facts: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """`settled_matches` without `processed_at`, the one column for which every fact of every topic has to be parsed.

    `only` limits the work to the matches it lists. It is read several times and should be cheap to read.
    """
    return _aggregate_matches(_reconcile_result_entities(facts, only)).drop(
        "processed_at"
    )


def match_events(facts: DataFrame) -> DataFrame:
    """The visible facts, parsed and reduced to what `settle_events` needs."""
    fields = list(dict.fromkeys([*_GAMEPLAY_FIELDS, *DECLARATION_FIELDS]))
    return with_fields(filter_visible(facts), *fields).select(
        *EVENT_KEY, "topic", *fields, "processed_at", "corrected_at"
    )


def settle_events(events: DataFrame) -> DataFrame:
    """`settled_matches` from `match_events`, for jobs that keep those in order to parse each fact only once."""
    return _aggregate_matches(_reconcile_entities(current_declarations(events), events))


def player_results(matches: DataFrame, *match_columns: str) -> DataFrame:
    """One row per rostered player of settled matches: observed and declared results, then `match_columns`."""
    players = matches.select(
        *MATCH_KEY, *_MATCH_ATTRIBUTES, *match_columns, F.inline("results")
    )
    return players.select(
        *PLAYER_MATCH_KEY,
        player_match_key(),
        *_MATCH_ATTRIBUTES,
        *_PLAYER_RESULT_AGGS,
        *match_columns,
    )


def player_match_facts(facts: DataFrame) -> DataFrame:
    """`player_results` for callers that need no status, which saves shuffling the ids of gameplay events."""
    return player_results(
        _aggregate_matches(
            _reconcile_result_entities(facts).filter(F.isnull("event_id"))
        )
    )


def match_status(matches: DataFrame) -> DataFrame:
    """Each settled match's status with the figures that decided it."""
    return matches.select(
        *MATCH_KEY,
        "expected_gameplay_count",
        "gameplay_sequence_max",
        *_MATCH_AGGS,
        "status",
    )


def match_overview(matches: DataFrame) -> DataFrame:
    """Each settled match's setting, status and the share of its declared gameplay that has arrived."""
    return matches.select(
        *MATCH_KEY,
        "region",
        "map",
        "server_id",
        "started_at",
        "finished_at",
        "status",
        "actual_gameplay_count",
        "matched_ids",
        "expected_gameplay_count",
        F.try_divide("matched_ids", "expected_gameplay_count").alias("completeness"),
        "processed_at",
    )


def outcome_totals(matches: DataFrame) -> DataFrame:
    """Each settled match's status and totals, and whether they are what the rules of the game make of a finished one.

    Everyone but the winner is eliminated once, after losing all health, and takes a place of their own.
    """

    def total(values: str) -> Column:
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda so_far, value: so_far + value
        )

    totals = matches.select(
        *MATCH_KEY,
        "status",
        F.size("results").cast("long").alias("players"),
        F.size(F.filter("results.placement", lambda placement: placement == 1))
        .cast("long")
        .alias("winners"),
        F.size(F.array_distinct(F.array_compact("results.placement")))
        .cast("long")
        .alias("placements"),
        total("results.kills").alias("kills"),
        total("results.damage").alias("damage"),
    )
    return totals.selectExpr(
        "*",
        "winners = 1 AS one_winner",
        f"kills = players - 1 AND damage = {FULL_HEALTH} * (players - 1) AND placements = players AS reconciled_totals",
    )


def match_timeline(facts: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Players alive and eliminations per match and window. Windows without a fact have no row."""
    types = ["match_started", "player_position_sample", "player_eliminated"]
    return (
        typed_events(facts, types, "match_id", "event_time", "alive")
        .groupBy(*MATCH_KEY, window_start(window_seconds))
        .agg(
            F.min("alive").alias("alive_players"),
            F.count_if(is_type("player_eliminated")).alias("eliminations"),
            F.max("processed_at").alias("processed_at"),
        )
    )
