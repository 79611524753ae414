"""Typed access to the stored facts.

Parsing JSON is the dominant cost of every model, so callers specify the event types and fields they
need: the types become filters that run before parsing, and each envelope is parsed once.
Jobs that build many models call `parse_once` so that all models share the parsed columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.event_format import (
    ENVELOPE_FIELDS,
    GAMEPLAY_TOPIC,
    TIMESTAMP_FIELDS,
    MATCH_TOPIC,
    PAYLOAD_FIELDS,
    TOPIC_BY_EVENT_TYPE,
    EVENT_TYPES_BY_TOPIC,
    record,
)
from ringside.functions import ColumnOrName
from ringside.functions.json import extract_inner_object, with_parsed
from ringside.functions.logic import any_of
from ringside.functions.text import surrogate_key
from ringside.functions.time import floor_time, parse_timestamp
from ringside.operators.skew import repartition_if_small
from ringside.schemas import EVENT_KEY, LIVE_NAMESPACE, MATCH_KEY, OFFSET_KEY
from ringside.sources.scratch import stage

WINDOW_SECONDS = 10


@cache
def is_pending() -> Column:
    """Return whether a fact arrived too late and is excluded from all models until it is reconciled."""
    return F.expr("excessively_late AND corrected_at IS NULL")


def is_live() -> Column:
    """Return whether a row comes from live gameplay rather than a replay or a trial."""
    return F.col("namespace") == LIVE_NAMESPACE


@cache
def is_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def revision_order() -> list[ColumnOrName]:
    """Ascending order that puts the current revision first: the greatest sequence, then the least event id."""
    return [F.negate("sequence"), "event_id"]


def entity_id() -> Column:
    """Return the id that an event's topic is keyed and sequenced by: its match id or server id."""
    return F.when(
        F.col("topic").isin(MATCH_TOPIC, GAMEPLAY_TOPIC), F.col("match_id")
    ).otherwise(F.col("server_id"))


@cache
def window_start(seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start of the tumbling event-time window that contains an event."""
    return floor_time("event_time", seconds).alias("window_start")


def filter_visible(facts: DataFrame) -> DataFrame:
    """Filter out late facts that are pending reconciliation."""
    return facts.filter(~is_pending())


@cache
def _parse_envelope(*names: str) -> Column:
    envelope_fields = {
        name: ENVELOPE_FIELDS[name] for name in names if name in ENVELOPE_FIELDS
    }
    payload_fields = {
        name: PAYLOAD_FIELDS[name] for name in names if name in PAYLOAD_FIELDS
    }
    if payload_fields:
        envelope_fields["payload"] = record(payload_fields)
    return F.from_json("envelope", record(envelope_fields).data_type)


@cache
def _field_column(name: str) -> ColumnOrName:
    path = f"parsed.payload.{name}" if name in PAYLOAD_FIELDS else f"parsed.{name}"
    return (
        parse_timestamp(F.col(path)).alias(name) if name in TIMESTAMP_FIELDS else path
    )


def parse_once(facts: DataFrame) -> DataFrame:
    """Parse all envelopes and materialize the result, which every model accepts in place of the stored facts."""
    # The event key fields already exist as columns.
    field_names = (name for name in ENVELOPE_FIELDS if name not in EVENT_KEY)
    parsed_cols = {
        "parsed": _parse_envelope(*field_names, *PAYLOAD_FIELDS),
        "payload": extract_inner_object("envelope"),
    }
    return stage(
        repartition_if_small(facts, "event_id")
        .withColumns(parsed_cols)
        .drop("envelope")
    )


def _is_parsed(facts: DataFrame) -> bool:
    return "envelope" not in facts.columns


def with_fields(facts: DataFrame, *names: str) -> DataFrame:
    """Add the named envelope and payload fields as typed columns. Missing or malformed values become null."""
    parsed = (
        facts
        if _is_parsed(facts)
        else with_parsed(
            repartition_if_small(facts, "event_id"), parsed=_parse_envelope(*names)
        )
    )
    return parsed.select("*", *map(_field_column, names)).drop("parsed", "payload")


def count_pending_per_match(facts: DataFrame) -> DataFrame:
    """Count pending facts per match as `pending_late`. Matches with none are omitted."""
    pending = with_fields(facts.filter(is_pending()), "match_id")
    return pending.groupBy(*MATCH_KEY).agg(F.count("*").alias("pending_late"))


def simulate_reconciliation(facts: DataFrame) -> DataFrame:
    """Mark pending facts as reconciled, using `processed_at` in place of the actual correction time."""
    return facts.withColumn(
        "corrected_at",
        F.coalesce("corrected_at", F.when(is_pending(), F.col("processed_at"))),
    )


@cache
def _event_type_prefilter(*event_types: str) -> Column:
    """Build a predicate that drops most facts of other types before parsing. The topic filter is pushed down."""
    topics = sorted({TOPIC_BY_EVENT_TYPE[event_type] for event_type in event_types})
    in_topics = F.col("topic").isin(topics)
    if len(event_types) == sum(len(EVENT_TYPES_BY_TOPIC[topic]) for topic in topics):
        return in_topics
    # JSON can encode a letter or an underscore only literally or as a Unicode escape with this prefix.
    substrings = [*event_types, r"\u00"]
    return in_topics & any_of(
        F.contains("envelope", F.lit(substring)) for substring in substrings
    )


def typed_events(
    facts: DataFrame, event_types: Sequence[str], *names: str
) -> DataFrame:
    """Return visible facts of the given types, replacing the envelope with `event_type` and the named fields."""
    prefiltered = (
        facts
        if _is_parsed(facts)
        else facts.filter(_event_type_prefilter(*event_types))
    )
    events = with_fields(filter_visible(prefiltered), "event_type", *names)
    return events.filter(F.col("event_type").isin(*event_types)).drop("envelope")


def curated_events(facts: DataFrame) -> DataFrame:
    """Flatten each visible fact's envelope and add a surrogate key. Only fields that are read get parsed."""
    names = [
        "event_type",
        "match_id",
        "server_id",
        "player_id",
        "sequence",
        "event_time",
        "emitted_at",
    ]
    parsed = filter_visible(facts)
    if not _is_parsed(facts):
        parsed = repartition_if_small(parsed, "event_id").withColumns(
            {
                "parsed": _parse_envelope(*names),
                "payload": extract_inner_object("envelope"),
            }
        )
    return parsed.select(
        *EVENT_KEY,
        surrogate_key(*EVENT_KEY).alias("event_key"),
        *map(_field_column, names),
        "payload",
        *OFFSET_KEY,
        "ingested_at",
        "processed_at",
        "corrected_at",
    )
