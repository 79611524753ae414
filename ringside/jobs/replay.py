"""Replay: re-ingest archived facts into a separate namespace.

IDs and event times are preserved, so a replay must produce the same results as the original run.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.errors import InvalidReplayTargetError
from ringside.functions import struct_of
from ringside.functions.time import utc_now
from ringside.jobs.archive import Archives, archive_runs
from ringside.jobs.reconcile import admit_pending
from ringside.jobs.scope import Scope
from ringside.models.events import entity_id, is_live, with_fields
from ringside.models.leaderboard import match_leaderboard
from ringside.models.scoring import Scoring
from ringside.operators.grouping import sum_by_key
from ringside.operators.joins import in_runs
from ringside.operators.running import with_rank_by_serial
from ringside.schemas import TOPIC_PARTITION_KEY, RUN_KEY
from ringside.sources.brokers import Broker, TopicFolder
from ringside.sources.files import unique_folder_name
from ringside.sources.scratch import stage
from ringside.sources.warehouse import Warehouse
from ringside.streaming.ingest import Ingest

REPLAY_PREFIX = "replay-"
REPLAY_PATTERN = "replay-[a-zA-Z0-9_-]{1,57}"

# Status is excluded: replayed events are inherently late, so a final match is reported as corrected.
_COMPARISON_COLUMNS = ["kills", "damage", "placement", "score", "wins"]


def to_replay_records(
    archived_facts: DataFrame, namespace: str, now: datetime
) -> DataFrame:
    """Convert archived facts to wire records in `namespace`, with emission and ingestion times set to `now`.

    Offsets restart at 0 in each partition and preserve the archived order, which determines which records are late.
    """
    emitted_at = now.isoformat(timespec="microseconds")
    # Archived envelopes are compact JSON with sorted keys, so `emitted_at` is always the first field.
    body = F.regexp_replace(
        "envelope", r'\A\{"emitted_at":"[^"]*"', f'{{"emitted_at":"{emitted_at}"'
    )
    ranked = with_rank_by_serial(
        archived_facts, TOPIC_PARTITION_KEY, "kafka_offset", ties=["event_id", *RUN_KEY]
    )
    return with_fields(ranked, "match_id", "server_id").select(
        *TOPIC_PARTITION_KEY,
        (F.col("rank") - 1).alias("kafka_offset"),
        F.lit(now).alias("ingested_at"),
        F.concat_ws(":", F.lit(namespace), "run_id", entity_id())
        .cast("binary")
        .alias("record_key"),
        body.cast("binary").alias("body"),
        F.array(
            struct_of(key=F.lit("namespace"), value=F.lit(namespace.encode()))
        ).alias("headers"),
    )


def replay(
    archives: Archives,
    namespace: str,
    facts: DataFrame,
    broker: Broker,
    now: datetime | None = None,
) -> None:
    """Publish `archives` to `broker` under `namespace`, which must be a replay namespace not present in `facts`.

    Nothing is published unless every archive passes verification.
    """
    if not re.fullmatch(REPLAY_PATTERN, namespace):
        raise InvalidReplayTargetError(
            f"the namespace {namespace!r} does not match {REPLAY_PATTERN}"
        )
    if not facts.filter(Scope(namespace).condition()).isEmpty():
        raise InvalidReplayTargetError(f"the namespace {namespace} already holds facts")
    archives.require_intact()
    broker.deliver(
        broker.after_last(
            to_replay_records(archives.facts(), namespace, now or utc_now())
        )
    )


def run_round_trip(
    warehouse: Warehouse, namespace: str, now: datetime | None = None
) -> None:
    """Archive the live runs, replay them into `namespace`, ingest the records and reconcile that namespace."""
    facts = warehouse.facts.read()
    stream_name = f"replay-{unique_folder_name()}"
    broker = TopicFolder(
        warehouse.spark, f"{warehouse.stream_folder(stream_name)}/topics"
    )
    replay(
        archive_runs(facts.filter(is_live()), warehouse.archive_root),
        namespace,
        facts,
        broker,
        now,
    )
    Ingest(warehouse, broker, name=stream_name).job().catch_up()
    admit_pending(warehouse.facts, Scope(namespace).condition())


def _compare_with_live(facts: DataFrame, scoring: Scoring) -> DataFrame:
    """Count each run's `events` and leaderboard `players`, and the players `paired` with or `differing` from live rows."""
    join_keys = ["run_id", "match_id", "player_id"]
    leaderboard = match_leaderboard(facts, scoring)
    results = stage(
        leaderboard.select(
            "namespace", *join_keys, F.struct(*_COMPARISON_COLUMNS).alias("result")
        )
    )
    live_results = results.filter(is_live()).select(
        *join_keys, F.col("result").alias("original")
    )
    paired_results = results.filter(~is_live()).join(live_results, join_keys)
    return stage(
        sum_by_key(
            RUN_KEY,
            facts.selectExpr(*RUN_KEY, "true AS events"),
            results.selectExpr(*RUN_KEY, "true AS players"),
            paired_results.selectExpr(
                *RUN_KEY,
                "true AS paired",
                "result IS DISTINCT FROM original AS differing",
            ),
        )
    )


def compare_replays(facts: DataFrame, scoring: Scoring) -> DataFrame:
    """Compare the player results of each stored replay with those of the live run that has the same `run_id`."""
    is_replay = F.col("namespace").startswith(REPLAY_PREFIX)
    replayed_runs = facts.filter(is_replay).select("run_id")
    run_counts = _compare_with_live(
        facts.filter(is_replay | is_live()).filter(in_runs(replayed_runs)), scoring
    )
    live_counts = run_counts.filter(is_live()).selectExpr(
        "run_id", "events AS live_events", "players AS live_players"
    )
    comparison = (
        run_counts.filter(is_replay).join(live_counts, "run_id", "left").fillna(0)
    )
    return comparison.selectExpr(
        *RUN_KEY,
        "events AS replay_events",
        "live_events",
        "players - paired AS only_replay",
        "live_players - paired AS only_live",
        "differing",
        "events = live_events AND players = paired AND live_players = paired AND differing = 0 AS equivalent",
    )


def compare_round_trip(facts: DataFrame, scoring: Scoring, namespace: str) -> DataFrame:
    """Compare each live run with its replay in `namespace`. A player missing from either side counts as differing."""
    is_replay = Scope(namespace).condition()
    run_counts = _compare_with_live(facts.filter(is_replay | is_live()), scoring)
    live_counts = run_counts.filter(is_live()).selectExpr(
        "run_id", "events AS archived", "players AS original_players"
    )
    comparison = (
        live_counts.join(run_counts.filter(is_replay), "run_id", "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "archived",
            "events AS ingested",
            "original_players",
            "players AS replayed_players",
            "differing + (original_players - paired) + (players - paired) AS differing",
        )
    )
    return comparison.selectExpr(
        "*", "archived = ingested AND differing = 0 AS equivalent"
    )
