"""Incrementally refresh the stored leaderboard by recomputing only the matches whose facts have changed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import EPOCH, utc_now
from ringside.models.events import with_fields
from ringside.models.leaderboard import match_leaderboard
from ringside.models.scoring import Scoring
from ringside.operators.grouping import max_timestamp
from ringside.schemas import MATCH_KEY
from ringside.sources.scratch import stage
from ringside.sources.table import Table

# Lookback window. Facts are timestamped at batch start but only visible at commit, so the last refresh may have missed some.
OVERLAP = timedelta(hours=1)


def find_changed_matches(facts: DataFrame, since: datetime) -> DataFrame:
    """Return the matches with `new_rows` processed after `since`, or older `corrected_rows` admitted after it."""
    is_new = F.col("processed_at") > since
    changed_facts = with_fields(
        facts.filter(is_new | (F.col("corrected_at") > since)), "match_id"
    )
    return changed_facts.groupBy(*MATCH_KEY).agg(
        F.count_if(is_new).alias("new_rows"),
        F.count_if(~is_new).alias("corrected_rows"),
    )


def store_leaderboard(
    leaderboard: Table, facts: DataFrame, scoring: Scoring, now: datetime | None = None
) -> None:
    """Overwrite the entire leaderboard. Use for the initial load or after the scoring rules change."""
    leaderboard.overwrite(
        match_leaderboard(facts, scoring).withColumn(
            "mart_updated_at", F.lit(now or utc_now())
        )
    )


def refresh_leaderboard(
    leaderboard: Table,
    facts: DataFrame,
    scoring: Scoring,
    since: datetime | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Replace the rows of matches that changed after `since`, which defaults to the last update minus `OVERLAP`.

    Returns the changed matches, each with its stored status and total score before and after.
    """
    since = (
        since
        or (max_timestamp(leaderboard.read(), "mart_updated_at") or EPOCH) - OVERLAP
    )
    changed_matches = stage(find_changed_matches(facts, since))

    def summarize_stored_matches(suffix: str) -> DataFrame:
        aggregations = [
            F.max("status").alias(f"status_{suffix}"),
            F.sum("score").alias(f"score_{suffix}"),
        ]
        return stage(
            leaderboard.matching(changed_matches, MATCH_KEY)
            .groupBy(*MATCH_KEY)
            .agg(*aggregations)
        )

    summary_before = summarize_stored_matches("before")
    updated_rows = match_leaderboard(facts, scoring, only=changed_matches).withColumn(
        "mart_updated_at", F.lit(now or utc_now())
    )
    leaderboard.replace(changed_matches.select(*MATCH_KEY), updated_rows)
    report = changed_matches.join(summary_before, MATCH_KEY, "left").join(
        summarize_stored_matches("after"), MATCH_KEY, "left"
    )
    return report.select(
        *changed_matches.columns,
        "status_before",
        "status_after",
        "score_before",
        "score_after",
    )
