"""Data tests based on the game's rules. Each returns the violating rows, so an empty result means the test passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import add_seconds
from ringside.models.matches import is_complete, outcome_totals
from ringside.operators.grouping import union_all
from ringside.operators.joins import join_skewed
from ringside.schemas import MATCH_KEY, RUN_KEY, SERVER_KEY, SESSION_KEY

OUTCOME_RULES = ["one_winner", "reconciled_totals"]
QUIET_SECONDS = 30


def open_sessions(
    sessions: DataFrame,
    matches: DataFrame,
    now: Column,
    quiet_seconds: int = QUIET_SECONDS,
) -> DataFrame:
    """Return sessions still connected after all matches in their run are complete and inactive for `quiet_seconds`."""
    active_matches = matches.filter(
        ~is_complete() | (F.col("processed_at") > add_seconds(now, -quiet_seconds))
    )
    stale_sessions = join_skewed(
        sessions.filter("connected"),
        active_matches.select(*RUN_KEY).distinct(),
        RUN_KEY,
        "anti",
    )
    return stale_sessions.select(*SESSION_KEY, "sequence", "source_last_event_at")


def find_duplicate_placements(players: DataFrame) -> DataFrame:
    """Return placements shared by multiple players in a match. Each collected list is bounded by the roster size."""
    return (
        players.filter(F.isnotnull("placement"))
        .groupBy(*MATCH_KEY, "placement")
        .agg(
            F.count("*").alias("player_count"),
            F.sort_array(F.collect_list("player_id")).alias("player_ids"),
        )
        .filter("player_count > 1")
    )


def find_invalid_outcomes(matches: DataFrame) -> DataFrame:
    """Return one row per complete match and violated `rule`: not exactly one winner, or invalid totals."""
    metric_cols = ["players", "winners", "placements", "kills", "damage"]
    rule_results = outcome_totals(matches.filter(is_complete())).unpivot(
        [*MATCH_KEY, *metric_cols], OUTCOME_RULES, "rule", "holds"
    )
    return rule_results.filter("NOT holds").select(*MATCH_KEY, "rule", *metric_cols)


def find_out_of_bounds_windows(windows: DataFrame) -> DataFrame:
    """Return server windows with a metric outside its valid range."""
    return windows.filter(
        "packet_loss_pct NOT BETWEEN 0 AND 100 OR latency_p95_ms < 0 OR tick_ms <= 0 OR packets_sent <= 0"
    )


def find_invalid_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions with more than one current state or a sequence number below 1."""
    session_stats = sessions.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("states"), F.min("sequence").alias("sequence")
    )
    return session_stats.filter("states > 1 OR sequence < 1")


def find_invalid_servers(servers: DataFrame, windows: DataFrame) -> DataFrame:
    """Return servers with multiple regions (`several_regions`), or with samples but no dimension row (`undefined`)."""
    server_stats = (
        union_all(
            [
                servers.select(*SERVER_KEY, "region"),
                windows.select(*SERVER_KEY, "window_start"),
            ]
        )
        .groupBy(*SERVER_KEY)
        .agg(
            F.count("region").alias("region_count"),
            F.count("window_start").alias("window_count"),
            F.sort_array(F.collect_list("region")).alias("regions"),
        )
    )
    problem_expr = "IF(region_count = 0, 'undefined', 'several_regions') AS problem"
    return server_stats.filter("region_count != 1").selectExpr(
        *SERVER_KEY, problem_expr, "region_count", "window_count", "regions"
    )
