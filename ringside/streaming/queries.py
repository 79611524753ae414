"""Predefined queries that run the streaming jobs over a data directory.

Each query streams the directory's records or facts into a new warehouse in the shared scratch directory, stops
once all input is processed, and returns the output. The data directory is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.event_format import SERVER_TOPIC, SESSION_TOPIC
from ringside.models.leaderboard import TOTAL_COLUMNS
from ringside.models.matches import filter_result_facts
from ringside.models.scoring import SCORING_TABLES
from ringside.schemas import ARRIVAL_ORDER, MATCH_KEY, RUN_KEY, WINDOW_KEY
from ringside.sources.inputs import read_facts, read_input, read_records
from ringside.sources.spool import Backlog
from ringside.sources.warehouse import Warehouse
from ringside.streaming.live_marts import LIVE_MARTS
from ringside.streaming.traffic import topic_traffic, create_traffic_monitor


def stream_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records and return total and rejected counts per topic over a one-minute sliding window."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    backlog = Backlog(read_records(spark, data_dir), ARRIVAL_ORDER)
    create_traffic_monitor(warehouse, backlog.stream()).catch_up(backlog)
    return topic_traffic(warehouse)


def _run_streaming_mart(
    mart_name: str, warehouse: Warehouse, facts_df: DataFrame
) -> DataFrame:
    backlog = Backlog(facts_df, ["processed_at", "event_id"])
    LIVE_MARTS[mart_name](warehouse, backlog.stream()).catch_up(backlog)
    return warehouse.read(mart_name)


def stream_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return the status of each match."""
    facts_df = filter_result_facts(read_facts(spark, data_dir))
    return _run_streaming_mart(
        "live_match_status", Warehouse.copy_of(spark, data_dir), facts_df
    ).select(
        *MATCH_KEY,
        "status",
        "actual_gameplay_count",
        "matched_ids",
        "matched_players",
        "expected_gameplay_count",
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return the player standings for each run."""
    facts_df = filter_result_facts(read_facts(spark, data_dir))
    standings_df = _run_streaming_mart(
        "live_standings", Warehouse.copy_of(spark, data_dir, *SCORING_TABLES), facts_df
    )
    return standings_df.select(*RUN_KEY, "player_id", "matches", *TOTAL_COLUMNS, "rank")


def stream_online_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return session, connection and online player counts per server."""
    facts_df = read_facts(spark, data_dir).filter(F.col("topic") == SESSION_TOPIC)
    return _run_streaming_mart(
        "live_occupancy", Warehouse.copy_of(spark, data_dir), facts_df
    )


def stream_server_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return server statistics per ten-second window."""
    facts_df = read_facts(spark, data_dir).filter(F.col("topic") == SERVER_TOPIC)
    return _run_streaming_mart(
        "live_server_windows", Warehouse.copy_of(spark, data_dir), facts_df
    ).select(
        *WINDOW_KEY,
        "sample_count",
        "cpu_pct",
        "tick_ms",
        "latency_p95_ms",
        "packet_loss_pct",
        "incident",
        "status",
    )
