"""Predefined queries for each model over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringside.models import (
    declarations,
    events,
    freshness,
    leaderboard,
    matches,
    servers,
    sessions,
)
from ringside.models.scoring import Scoring
from ringside.sources.inputs import read_facts, read_metrics


def curated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored envelopes into typed facts, excluding late facts pending reconciliation."""
    return events.curated_events(read_facts(spark, data_dir))


def match_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current server, region, map and roster of each match."""
    return declarations.match_definitions(read_facts(spark, data_dir))


def match_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current manifest of each finished match."""
    return declarations.match_manifests(read_facts(spark, data_dir))


def manifest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's result as declared in the current manifest."""
    return declarations.manifest_outcomes(read_facts(spark, data_dir))


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension: one row per match and rostered player, with a surrogate key."""
    return declarations.dim_players(match_definitions(spark, data_dir))


def dim_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the server dimension: each run's servers and their regions, with a surrogate key."""
    return declarations.dim_servers(match_definitions(spark, data_dir))


def player_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and declared kills, damage and placement of each rostered player."""
    return matches.player_match_facts(read_facts(spark, data_dir))


def match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's status (running, provisional, final or corrected) and the metrics that determine it."""
    return matches.match_status(matches.settled_matches(read_facts(spark, data_dir)))


def match_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match with its status and completeness."""
    return matches.match_overview(matches.settled_matches(read_facts(spark, data_dir)))


def match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players alive and eliminations per match and ten-second window."""
    return matches.match_timeline(read_facts(spark, data_dir))


def match_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the players within each match using the scoring tables in `data_dir`."""
    return leaderboard.match_leaderboard(
        read_facts(spark, data_dir), Scoring.in_folder(spark, data_dir)
    )


def current_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each player session."""
    return sessions.current_sessions(read_facts(spark, data_dir))


def server_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-second statistics per server, with exact p95 latency and packet loss as a ratio of sums."""
    return servers.server_windows(servers.server_samples(read_facts(spark, data_dir)))


def server_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return server windows enriched with the server's region, current connections and online players."""
    return servers.server_health(
        server_windows(spark, data_dir),
        dim_servers(spark, data_dir),
        current_sessions(spark, data_dir),
    )


def run_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's data freshness and number of facts pending reconciliation."""
    return freshness.run_freshness(read_facts(spark, data_dir))


def recent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last hour of operational metrics."""
    return freshness.recent_metrics(read_metrics(spark, data_dir))
