"""Run status reporting, and the smoke check for runs that should have finished."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.event_format import TOPICS
from ringside.jobs.scope import ALL_RUNS, Scope
from ringside.models.freshness import latest_runs, run_progress
from ringside.models.matches import compute_match_results, is_complete, outcome_totals
from ringside.models.sessions import current_sessions
from ringside.operators.grouping import sum_by_key, union_all
from ringside.operators.joins import matching
from ringside.plans.parallel import stage_all
from ringside.schemas import MATCH_KEY, RUN_KEY
from ringside.sources.scratch import stage

_MATCH_COLUMNS = [
    "status",
    "actual_gameplay_count",
    "matched_ids",
    "expected_gameplay_count",
]


def build_status_report(facts: DataFrame, scope: Scope = ALL_RUNS) -> DataFrame:
    """Report the matches and freshness of each namespace's latest run in `scope`. A run without matches gets one row."""
    scoped_facts = scope.select(facts)
    latest_run_facts = matching(scoped_facts, stage(latest_runs(scoped_facts)), RUN_KEY)
    matches = compute_match_results(latest_run_facts).select(
        *MATCH_KEY, *_MATCH_COLUMNS
    )
    # Spark cannot split a skewed key on the nullable side of an outer join, so union in runs without matches separately.
    runs, matches = stage_all(run_progress(latest_run_facts), matches)
    report = union_all(
        [
            matches.join(runs, RUN_KEY),
            runs.join(matches.select(*RUN_KEY).distinct(), RUN_KEY, "anti"),
        ]
    )
    return report.select(
        *MATCH_KEY,
        *_MATCH_COLUMNS,
        "source_last_event_at",
        "processed_at",
        "pending_late",
    )


def run_smoke_check(facts: DataFrame, scope: Scope = ALL_RUNS) -> DataFrame:
    """Report whether each run `passed`: all four topics seen, all matches complete and consistent, all sessions closed.

    The `smoke` command exits with an error if any run fails.
    """
    facts = scope.select(facts)
    is_known_topic = F.col("topic").isin(TOPICS)
    run_counts = sum_by_key(
        RUN_KEY,
        facts.select(*RUN_KEY, "topic")
        .distinct()
        .select(
            *RUN_KEY,
            is_known_topic.alias("topics"),
            (~is_known_topic).alias("strange_topics"),
        ),
        outcome_totals(compute_match_results(facts)).select(
            *RUN_KEY,
            F.lit(True).alias("matches"),
            (~is_complete()).alias("unfinished_matches"),
            F.expr("NOT (one_winner AND reconciled_totals) AS bad_matches"),
        ),
        current_sessions(facts).selectExpr(*RUN_KEY, "connected AS open_sessions"),
    )
    return run_counts.withColumn(
        "topics_ok", F.expr(f"topics = {len(TOPICS)} AND strange_topics = 0")
    ).selectExpr(
        *RUN_KEY,
        "topics_ok",
        "matches",
        "unfinished_matches",
        "bad_matches",
        "open_sessions",
        "topics_ok AND matches > 0 AND unfinished_matches + bad_matches + open_sessions = 0 AS passed",
    )
