"""Player scores and rankings, per match and across matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import ColumnOrName
from ringside.models.matches import compute_match_results, is_complete, player_results
from ringside.models.scoring import Scoring
from ringside.operators.joins import measured
from ringside.operators.running import with_rank
from ringside.schemas import MATCH_KEY, PLAYER_MATCH_KEY

TOTAL_COLUMNS = ["kills", "damage", "wins", "score"]


def standing_order(score_col: str = "score") -> list[ColumnOrName]:
    """Return ascending sort keys that put the best player first, with `player_id` as the final tiebreaker."""
    return [F.negate(score_col), F.negate("wins"), F.negate("kills"), "player_id"]


def eligible_placement() -> Column:
    """Return a row's placement, or null if its match is incomplete so that averages exclude it."""
    return F.when(is_complete(), F.col("placement").cast("double"))


def badge(complete: Column, corrected: Column) -> Column:
    """Return the result status label shown on dashboards: PROVISIONAL, CORRECTED or FINAL."""
    return (
        F.when(~complete, "PROVISIONAL")
        .when(corrected, "CORRECTED")
        .otherwise("FINAL")
        .alias("badge")
    )


def row_number_in_match(order: Sequence[ColumnOrName]) -> Column:
    """Number each match's players from 1. Rosters have at most 100 players, so a plain window is safe from skew."""
    return F.row_number().over(Window.partitionBy(*MATCH_KEY).orderBy(*order))


def rank_players(match_results: DataFrame, scoring: Scoring) -> DataFrame:
    """Score and rank the players in each match. All matches are ranked, but only complete ones award a win."""
    complete = is_complete()
    scored = scoring.with_score(player_results(match_results, "status")).select(
        *PLAYER_MATCH_KEY,
        "region",
        "map",
        "started_at",
        "kills",
        "damage",
        "placement",
        "processed_at",
        "status",
        complete.cast("int").alias("completed_eligible_matches"),
        (complete & F.col("placement").eqNullSafe(1)).cast("int").alias("wins"),
        "score",
    )
    return scored.withColumn("rank", row_number_in_match(standing_order()))


def match_leaderboard(
    facts: DataFrame, scoring: Scoring, only: DataFrame | None = None
) -> DataFrame:
    """Compute `rank_players` directly from stored facts, optionally restricted to the matches in `only`."""
    return rank_players(compute_match_results(facts, only), scoring)


def player_totals(leaderboard: DataFrame, within: Sequence[str]) -> DataFrame:
    """Aggregate leaderboard rows into totals, grouped by player and the `within` columns."""
    eligible_matches = F.sum("completed_eligible_matches")
    return leaderboard.groupBy(*within, "player_id").agg(
        F.count("*").alias("matches"),
        eligible_matches.alias("eligible_matches"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        F.try_divide(F.sum("wins"), eligible_matches).alias("win_rate"),
        F.avg(eligible_placement()).alias("average_placement"),
        badge(F.bool_and(is_complete()), F.bool_or(F.col("status") == "corrected")),
    )


def rank_totals(totals: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add a `rank` to `player_totals`, partitioned by `within`. An empty `within` gives one global ranking."""
    return with_rank(measured(totals), within, standing_order())


def standings(leaderboard: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return ranked totals for all players on a leaderboard."""
    return rank_totals(player_totals(leaderboard, within), within)
