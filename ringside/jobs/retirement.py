"""Move old runs from the fact table to verified archives, and restore them on demand."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.logic import first_match
from ringside.functions.time import add_seconds
from ringside.jobs.archive import Archives, archive_runs
from ringside.jobs.isolation import run_with_failure_isolation
from ringside.jobs.scope import ALL_RUNS, Scope
from ringside.models.events import is_pending
from ringside.operators.grouping import clock
from ringside.operators.sieve import drop_sparse_duplicates
from ringside.schemas import EVENT_KEY, RUN_KEY
from ringside.sources.scratch import stage
from ringside.sources.table import Table
from ringside.sources.warehouse import Warehouse

DEFAULT_AGE = timedelta(hours=24)


def retire_runs(
    warehouse: Warehouse,
    scope: Scope = ALL_RUNS,
    age: timedelta = DEFAULT_AGE,
    now: datetime | None = None,
) -> DataFrame:
    """Archive, verify and then delete the runs in `scope` with no facts processed within `age` of `now`.

    `now` defaults to the latest `processed_at`. Returns each run's `state`, either `retired` or the reason it was
    retained: it is `recent`, it has `pending_late` facts, or it could not be archived (`archive_failed`).
    """
    facts = warehouse.facts.read()
    is_recent = F.col("newest") >= add_seconds(
        clock(facts, "processed_at", now), -age.total_seconds()
    )
    aggregations = F.max("processed_at").alias("newest"), F.bool_or(is_pending()).alias(
        "late"
    )
    retention_reason = first_match(
        [(is_recent, "recent"), (F.col("late"), "pending_late")]
    )
    run_states = stage(
        scope.select(facts)
        .groupBy(*RUN_KEY)
        .agg(*aggregations)
        .select(*RUN_KEY, retention_reason.alias("state"))
    )

    def archive_and_delete(runs: DataFrame) -> DataFrame:
        archives = archive_runs(
            warehouse.facts.matching(runs, RUN_KEY), warehouse.archive_root
        )
        verified_archives = archives.verify().filter("verdict = 'ok'")
        # Compare row counts so that nothing is deleted from a run that received new facts after it was archived.
        stored_counts = (
            warehouse.facts.matching(runs, RUN_KEY)
            .groupBy(*RUN_KEY)
            .agg(F.count("*").alias("manifest_rows"))
        )
        deletable_runs = stage(
            stored_counts.join(verified_archives, [*RUN_KEY, "manifest_rows"])
        )
        warehouse.facts.replace(archives.intact_facts(deletable_runs, *EVENT_KEY))
        state = F.nvl2("manifest_rows", F.lit("retired"), F.lit("archive_failed"))
        return runs.join(deletable_runs, RUN_KEY, "left").select(
            *RUN_KEY, state.alias("state")
        )

    eligible_runs = run_states.filter(F.isnull("state")).select(*RUN_KEY)
    outcomes = run_with_failure_isolation(
        eligible_runs,
        archive_and_delete,
        lambda run, _: run.withColumn("state", F.lit("archive_failed")),
    )
    return run_states.filter(F.isnotnull("state")).unionByName(outcomes)


def restore_runs(
    facts: Table, archives: Archives, scope: Scope = ALL_RUNS
) -> DataFrame:
    """Atomically insert the facts of the intact `archives` in `scope`, and return each archive's verification result.

    Existing facts are never overwritten. If a fact was archived both before and after correction, the corrected one is used.
    """
    verification_results = stage(archives.verify().filter(scope.condition()))
    deduplicated_facts = drop_sparse_duplicates(
        archives.intact_facts(verification_results),
        EVENT_KEY,
        [F.isnull("corrected_at"), "processed_at"],
    )
    facts.insert_new(deduplicated_facts, EVENT_KEY, balanced=True)
    return verification_results
