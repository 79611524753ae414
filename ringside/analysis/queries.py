"""Predefined analysis queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.analysis import combat, players, servers
from ringside.analysis.incidents import score_incidents
from ringside.functions.time import DAY, add_seconds
from ringside.models.matches import compute_match_results
from ringside.models.servers import server_samples
from ringside.operators.grouping import clock
from ringside.sources.inputs import read_facts, read_live_facts


def region_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live server health by region and hour, including exact p95 latency."""
    return servers.hourly_region_health(
        servers.regional_samples(read_live_facts(spark, data_dir))
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency of live servers per region."""
    return servers.daily_latency_percentiles(
        servers.regional_samples(read_live_facts(spark, data_dir))
    )


def server_capacity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress live server CPU load on online players per region, and predict the load of a full lobby."""
    return servers.fit_capacity_model(
        servers.regional_samples(read_live_facts(spark, data_dir))
    )


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each server's consecutive incident windows into episodes and count the disconnects in each."""
    return servers.incident_episodes(read_facts(spark, data_dir))


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the incident probability of each live server sample from the last day, training on earlier samples."""
    is_last_day = F.col("event_time") > add_seconds(
        clock(read_facts(spark, data_dir), "processed_at"), -DAY
    )
    return score_incidents(
        server_samples(read_live_facts(spark, data_dir)), held_out=is_last_day
    )


def zone_phase_combat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate damage and eliminations by match and zone phase."""
    return combat.combat_by_zone_phase(read_facts(spark, data_dir))


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grid heatmap of live player positions for each map."""
    return combat.position_heatmap(read_live_facts(spark, data_dir))


def elimination_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's killer, root survivor and depth in the match's elimination tree."""
    return combat.elimination_chains(read_facts(spark, data_dir))


def session_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concurrent connections per server over time, with connect, disconnect and reconnect counts."""
    return players.session_concurrency(read_facts(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct live players who connected per hour and over the trailing 24 hours."""
    return players.estimate_active_players(read_live_facts(spark, data_dir))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate live players with PageRank, so that eliminating stronger opponents carries more weight."""
    return players.compute_player_strength(read_live_facts(spark, data_dir))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster live players into four play styles by kills, damage and win rate in complete matches."""
    return players.cluster_player_styles(
        compute_match_results(read_live_facts(spark, data_dir))
    )
