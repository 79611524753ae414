"""Incrementally updated marts that tolerate out-of-order and duplicate facts.

Any fact can update a result at any time: a roster may arrive after its gameplay, and reconciliation accepts
samples that are days old. Results are therefore never finalized by a watermark. Sessions reduce to one row each
and are kept in Spark's state store. Matches and windows need all of their facts, which could be too large for a
state entry; these are parsed once into a journal table, and each batch recomputes only the affected keys
using the same code as the batch models. The journal and marts are partitioned by run, so each batch
reads and writes only the partitions for its own runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.models.leaderboard import player_totals, rank_players, rank_totals
from ringside.models.matches import (
    filter_result_facts,
    match_events,
    match_status,
    settle_events,
)
from ringside.models.scoring import Scoring
from ringside.models.servers import server_samples, server_windows
from ringside.models.sessions import current_sessions, server_occupancy
from ringside.operators.joins import measured
from ringside.schemas import (
    EVENT_KEY,
    MATCH_KEY,
    RUN_KEY,
    SERVER_KEY,
    SESSION_KEY,
    WINDOW_KEY,
)
from ringside.sources.layout import Layout
from ringside.sources.scratch import stage
from ringside.sources.table import Table
from ringside.sources.warehouse import Warehouse
from ringside.streaming.runner import BatchKey, StreamJob

UpdateCallback = Callable[[DataFrame, DataFrame], None]


def _build_journaled_job(
    checkpoint_dir: str,
    events_df: DataFrame,
    keys: list[str],
    update_mart: UpdateCallback,
    *output_tables: Table,
) -> StreamJob:
    """Build a job that calls `update_mart` with the `keys` affected by each batch and their full event history."""
    schema = events_df.schema.toNullable().add("batch_id", "long")
    journal = Table(
        events_df.sparkSession,
        f"{checkpoint_dir}/journal",
        schema,
        Layout("run_id", order=keys),
    )

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        deduplicated_df = stage(
            batch_df.dropDuplicates(EVENT_KEY[::-1]), reader=events_df.sparkSession
        )
        existing_df = journal.matching(deduplicated_df, EVENT_KEY)
        affected_keys_df = stage(
            deduplicated_df.join(
                existing_df.filter(batch_key.follows()), EVENT_KEY, "anti"
            )
            .select(*keys)
            .distinct()
        )
        journal.append(
            batch_key.stamped(deduplicated_df.join(existing_df, EVENT_KEY, "anti"))
        )
        update_mart(affected_keys_df, journal.matching(affected_keys_df, keys))

    return StreamJob(
        events_df,
        process_batch,
        checkpoint_dir,
        upkeep=[table.compact for table in (journal, *output_tables)],
    )


def live_match_status(warehouse: Warehouse, facts: DataFrame) -> StreamJob:
    """Build the job that maintains `live_match_status`: each defined match's status and supporting metrics."""
    status_table = warehouse.table("live_match_status")

    def update_mart(match_keys_df: DataFrame, events_df: DataFrame) -> None:
        status_table.replace(
            match_keys_df, match_status(settle_events(events_df)).drop("processed_at")
        )

    checkpoint_dir = warehouse.stream_folder("live_match_status")
    return _build_journaled_job(
        checkpoint_dir,
        match_events(filter_result_facts(facts)),
        MATCH_KEY,
        update_mart,
        status_table,
    )


def live_standings(warehouse: Warehouse, facts: DataFrame) -> StreamJob:
    """Build the job that maintains `live_leaderboard` (per match) and `live_standings` (per run) with current scoring."""
    leaderboard_table = warehouse.table("live_leaderboard")
    standings_table = warehouse.table("live_standings")

    def update_mart(match_keys_df: DataFrame, events_df: DataFrame) -> None:
        leaderboard_table.replace(
            match_keys_df,
            rank_players(settle_events(events_df), Scoring.in_warehouse(warehouse)),
        )
        # Recompute totals only for players ever rostered in these matches. Other players are only re-ranked.
        players_df = stage(
            events_df.select(
                *RUN_KEY, F.explode("players").alias("player_id")
            ).distinct()
        )
        totals_df = player_totals(
            leaderboard_table.matching(players_df, players_df.columns), RUN_KEY
        )
        if standings_table.exists:
            unaffected_df = standings_table.matching(players_df, RUN_KEY).join(
                players_df, players_df.columns, "anti"
            )
            totals_df = totals_df.unionByName(unaffected_df.drop("rank"))
        standings_table.replace(
            players_df.select(*RUN_KEY), rank_totals(totals_df, RUN_KEY)
        )

    checkpoint_dir = warehouse.stream_folder("live_standings")
    return _build_journaled_job(
        checkpoint_dir,
        match_events(filter_result_facts(facts)),
        MATCH_KEY,
        update_mart,
        leaderboard_table,
        standings_table,
    )


def live_server_windows(warehouse: Warehouse, facts: DataFrame) -> StreamJob:
    """Build the job that maintains `live_server_windows`. The p95 stays exact when samples span multiple batches."""
    windows_table = warehouse.table("live_server_windows")

    def update_mart(window_keys_df: DataFrame, samples_df: DataFrame) -> None:
        windows_table.replace(window_keys_df, server_windows(samples_df))

    return _build_journaled_job(
        warehouse.stream_folder("live_server_windows"),
        server_samples(facts),
        WINDOW_KEY,
        update_mart,
        windows_table,
    )


def live_occupancy(warehouse: Warehouse, facts: DataFrame) -> StreamJob:
    """Build the job that maintains `live_sessions` and `live_occupancy`: connections and online players per server."""
    sessions_table = warehouse.table("live_sessions")
    occupancy_table = warehouse.table("live_occupancy")

    def process_batch(updates_df: DataFrame, _: BatchKey) -> None:
        # Adaptive query execution is disabled for stateful queries, so switch to the warehouse's SparkSession.
        updates_df = stage(updates_df, reader=warehouse.spark)
        sessions_table.replace(updates_df.select(*SESSION_KEY), updates_df)
        server_keys_df = measured(updates_df.select(*SERVER_KEY).distinct())
        occupancy_table.replace(
            server_keys_df,
            server_occupancy(sessions_table.matching(server_keys_df, SERVER_KEY)),
        )

    checkpoint_dir = warehouse.stream_folder("live_occupancy")
    maintenance_tasks = [sessions_table.compact, occupancy_table.compact]
    return StreamJob(
        current_sessions(facts),
        process_batch,
        checkpoint_dir,
        output_mode="update",
        upkeep=maintenance_tasks,
    )


LIVE_MARTS = {
    mart.__name__: mart
    for mart in (live_match_status, live_standings, live_server_windows, live_occupancy)
}
