"""Reconciliation: admit late-arriving facts that were stored at ingestion but excluded from the models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import utc_now
from ringside.jobs.scope import ALL_RUNS, Scope
from ringside.models.events import (
    simulate_reconciliation,
    is_pending,
    count_pending_per_match,
)
from ringside.models.leaderboard import match_leaderboard
from ringside.models.matches import compute_match_results
from ringside.models.scoring import Scoring
from ringside.schemas import MATCH_KEY, PLAYER_MATCH_KEY
from ringside.sources.scratch import stage
from ringside.sources.table import Table

_PREVIEW_COLUMNS = ["kills", "damage", "placement", "wins", "score", "rank"]


def admit_pending(facts: Table, scope: Column, now: datetime | None = None) -> int:
    """Atomically set `corrected_at` on the pending facts in `scope`. Returns the updated row count, 0 on a rerun."""
    return facts.update(scope & is_pending(), {"corrected_at": F.lit(now or utc_now())})


def reconcile(
    facts: Table, scope: Scope = ALL_RUNS, now: datetime | None = None
) -> DataFrame:
    """Admit the pending facts in `scope`, and report each match's corrections and its status before and after."""
    facts_before = scope.select(facts.read())
    corrections = stage(count_pending_per_match(facts_before))
    # Only matches with corrections can change status, so compute the previous status just for those.
    results_before = stage(
        compute_match_results(facts_before, only=corrections).select(
            *MATCH_KEY, F.col("status").alias("earlier")
        )
    )
    admit_pending(facts, scope.condition(), now)
    results_after = compute_match_results(facts.read().filter(scope.condition()))
    return results_after.join(
        corrections.join(results_before, MATCH_KEY, "left"), MATCH_KEY, "full"
    ).select(
        *MATCH_KEY,
        F.zeroifnull("pending_late").alias("late_rows_corrected"),
        F.nvl2("pending_late", "earlier", "status").alias("status_before"),
        F.col("status").alias("status_after"),
        "matched_ids",
        "expected_gameplay_count",
    )


def reconcile_impact(facts: DataFrame, scoring: Scoring) -> DataFrame:
    """Dry run: return the leaderboard rows reconciliation would add, remove or change, with before and after values."""
    affected_matches = stage(count_pending_per_match(facts))
    before, after = (
        match_leaderboard(snapshot, scoring, only=affected_matches).select(
            *PLAYER_MATCH_KEY, F.struct(*_PREVIEW_COLUMNS).alias(side)
        )
        for side, snapshot in (
            ("before", facts),
            ("after", simulate_reconciliation(facts)),
        )
    )
    changed_rows = before.join(after, PLAYER_MATCH_KEY, "full").filter(
        "before IS DISTINCT FROM after"
    )
    metric_exprs = (
        f"{side}.{name} AS {name}_{side}"
        for name in _PREVIEW_COLUMNS
        for side in ("before", "after")
    )
    return changed_rows.selectExpr(*PLAYER_MATCH_KEY, *metric_exprs)
