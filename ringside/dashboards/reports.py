"""Reports that combine several dashboard metrics in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.dashboards.charts import STANDINGS_COLUMNS
from ringside.dashboards.filters import NO_FILTERS, Filters
from ringside.models.declarations import dim_servers, match_definitions
from ringside.models.leaderboard import (
    TOTAL_COLUMNS,
    badge,
    eligible_placement,
    match_leaderboard,
    row_number_in_match,
    standing_order,
    standings,
)
from ringside.models.matches import (
    compute_match_results,
    is_complete,
    outcome_totals,
    player_results,
)
from ringside.models.scoring import DEFAULT_KILL_POINTS, Scoring, default_points
from ringside.models.servers import (
    with_occupancy,
    server_samples,
    server_windows,
    window_counts,
)
from ringside.models.sessions import OCCUPANCY_COLUMNS, current_sessions
from ringside.operators.grouping import sum_by_key
from ringside.operators.joins import join_skewed
from ringside.schemas import (
    MATCH_KEY,
    PLAYER_MATCH_KEY,
    RUN_KEY,
    SERVER_KEY,
    WINDOW_KEY,
)
from ringside.sources.scratch import stage

STANDINGS_ROWS = 100


def run_kpis(facts: DataFrame) -> DataFrame:
    """Compute the KPIs for each run. `facts` must come from a single namespace."""
    is_completed = is_complete()
    matches = outcome_totals(compute_match_results(facts)).select(
        "run_id",
        F.col("kills").alias("eliminations"),
        "damage",
        F.when(is_completed, F.col("winners")).alias("winners"),
        F.when(is_completed, F.col("players")).alias("eligible_players"),
        F.lit(True).alias("matches"),
        (F.col("status") == "running").alias("running_matches"),
        is_completed.alias("completed_matches"),
    )
    incidents = (
        window_counts(server_samples(facts))
        .groupBy(*SERVER_KEY)
        .agg(F.count_if("incident").alias("incident_windows"))
        .join(dim_servers(match_definitions(facts)), SERVER_KEY)
    )
    return sum_by_key(
        ["run_id"],
        facts.select("run_id"),
        matches,
        incidents.select("run_id", "incident_windows"),
    ).select(
        "run_id",
        "eliminations",
        "damage",
        "winners",
        F.try_divide("winners", "eligible_players").alias("win_rate"),
        "matches",
        "running_matches",
        "completed_matches",
        "incident_windows",
    )


def top_standings(leaderboard: DataFrame, row_limit: int = STANDINGS_ROWS) -> DataFrame:
    """Return the top `row_limit` leaderboard rows per run, ordered by in-match rank and then match ID.

    Spark applies the per-run limit in each task before the shuffle, so large runs stay cheap.
    """
    position = F.row_number().over(
        Window.partitionBy(*RUN_KEY).orderBy("rank", "match_id")
    )
    top_rows = leaderboard.withColumn("position", position).filter(
        F.col("position") <= row_limit
    )
    return top_rows.withColumn("average_placement", eligible_placement()).select(
        "run_id", "position", *STANDINGS_COLUMNS
    )


def rank_filtered_players(
    facts: DataFrame, scoring: Scoring, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Rank players globally across the selected matches, computing results only for those matches."""
    facts = filters.apply(facts)
    match_keys = stage(filters.apply(match_definitions(facts)).select(*MATCH_KEY))
    ranking = standings(match_leaderboard(facts, scoring, only=match_keys), within=[])
    return ranking.select("player_id", "matches", *TOTAL_COLUMNS, "rank")


def compare_with_default_scoring(leaderboard: DataFrame) -> DataFrame:
    """Return scores and ranks under the configured and default rules, with the rank gain over the default."""
    default_score = F.col("kills") * DEFAULT_KILL_POINTS + default_points()
    return (
        leaderboard.withColumn("default_score", default_score)
        .withColumn(
            "default_rank", row_number_in_match(standing_order("default_score"))
        )
        .selectExpr(
            *PLAYER_MATCH_KEY,
            "score",
            "default_score",
            "rank",
            "default_rank",
            "default_rank - rank AS rank_gain",
        )
    )


def final_placements(match_results: DataFrame) -> DataFrame:
    """Rank the players in each match by placement, nulls last."""
    return player_results(match_results, "status").select(
        "run_id",
        "match_id",
        "player_id",
        row_number_in_match([F.asc_nulls_last("placement"), "player_id"]).alias(
            "position"
        ),
        "placement",
        "kills",
        "damage",
        badge(is_complete(), F.col("status") == "corrected"),
    )


def server_current_state(facts: DataFrame) -> DataFrame:
    """Return each defined server's current session counts, with latency and packet loss from its latest window."""
    measures = ["latency_p95_ms", "packet_loss_pct"]
    samples = server_samples(facts)
    latency_samples = samples.filter(F.size("latency_ms") > 0)
    latest_window_keys = latency_samples.groupBy(*SERVER_KEY).agg(
        F.max("window_start").alias("window_start")
    )
    latest_windows = server_windows(
        join_skewed(samples, latest_window_keys, WINDOW_KEY, "semi")
    )
    servers = with_occupancy(
        dim_servers(match_definitions(facts)), current_sessions(facts)
    )
    return servers.join(latest_windows, SERVER_KEY).select(
        "run_id",
        "server_id",
        "region",
        *OCCUPANCY_COLUMNS,
        F.col("window_start").alias("latest_window_start"),
        *measures,
    )


def server_health_series(facts: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return one row per selected server and window, even for multi-region servers, with tick overruns flagged."""
    facts = filters.apply(facts)
    servers = (
        filters.apply(match_definitions(facts).select(*SERVER_KEY, "region"))
        .select(*SERVER_KEY)
        .distinct()
    )
    windows = join_skewed(
        filters.apply(server_windows(server_samples(facts))), servers, SERVER_KEY
    )
    tick_budget_ratio = F.try_divide("tick_ms", "target_tick_ms")
    return windows.select(
        "run_id",
        "server_id",
        "window_start",
        "latency_p95_ms",
        "packet_loss_pct",
        "cpu_pct",
        "memory_pct",
        "tick_ms",
        tick_budget_ratio.alias("tick_budget_ratio"),
        # Round so that floating-point error from averaging does not flag a tick that exactly meets its target.
        (F.round(tick_budget_ratio, 9) > 1).eqNullSafe(True).alias("over_budget"),
        "incident",
    )
