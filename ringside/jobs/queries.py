"""Entry points that run the batch jobs against a data folder.

Jobs that write use a new warehouse in the shared folder, initialized from the data folder's tables,
and return their output. The data folder is never modified.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.errors import InvalidReplayTargetError
from ringside.functions.time import utc_now
from ringside.jobs import (
    archive,
    build,
    export,
    quarantine,
    reconcile,
    replay,
    retirement,
    status,
)
from ringside.jobs.backfill import backfill_leaderboard
from ringside.jobs.maintenance import Maintenance
from ringside.jobs.migrate import migrate
from ringside.jobs.scope import Scope
from ringside.models.events import is_live
from ringside.models.scoring import SCORING_TABLES, Scoring
from ringside.operators.grouping import summarize_relations, max_timestamp, sum_by_key
from ringside.schemas import LIVE_NAMESPACE, PLAYER_MATCH_KEY, RUN_KEY
from ringside.sources.inputs import read_facts, read_records
from ringside.sources.warehouse import Warehouse
from ringside.wire.decode import describe_records

log = logging.getLogger(__name__)

AUDIT_NAMESPACE = "replay-audit"
MODEL_INPUTS = ["raw_events", "metric_samples", *SCORING_TABLES]


def warehouse_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed missing scoring defaults, preserving the administrator's entries, and return the scoring rules."""
    return migrate(Warehouse.copy_of(spark, data_dir, *SCORING_TABLES))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all twelve model tables, and return the row and run counts of each."""
    warehouse = Warehouse.copy_of(spark, data_dir, *MODEL_INPUTS)
    build.check_models(warehouse, build.build_models(warehouse))
    return summarize_relations(build.model_tables(warehouse), "model")


def wire_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all unprocessed records, admit all late facts, and return the published leaderboard."""
    warehouse = Warehouse.copy_of(
        spark,
        data_dir,
        "raw_events",
        "rejections",
        "window_observations",
        *SCORING_TABLES,
    )
    leaderboard = backfill_leaderboard(warehouse, read_records(spark, data_dir))
    return leaderboard.select(
        *PLAYER_MATCH_KEY,
        "status",
        "kills",
        "damage",
        "placement",
        "wins",
        "score",
        "rank",
    )


def maintenance_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new maintenance batch for the latest live run and return the outcome of each step."""
    return Maintenance(
        Warehouse.copy_of(spark, data_dir, "batch_runs", *MODEL_INPUTS)
    ).run()


def maintenance_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume unfinished batches and return every batch with the step it resumed at and its final status."""
    return Maintenance(
        Warehouse.copy_of(spark, data_dir, "batch_runs", *MODEL_INPUTS)
    ).resume()


def quarantine_failing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine runs that fail data tests, run maintenance on the rest, and return the outcome per run."""
    return quarantine.quarantine_and_maintain(
        Warehouse.copy_of(spark, data_dir, "batch_runs", *MODEL_INPUTS)
    )


def reconcile_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit all pending late facts and return the effect on each match."""
    return reconcile.reconcile(Warehouse.copy_of(spark, data_dir, "raw_events").facts)


def reconcile_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players whose results would change if all pending late facts were admitted."""
    return reconcile.reconcile_impact(
        read_facts(spark, data_dir), Scoring.in_folder(spark, data_dir)
    )


def archive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every run and return a summary of each new archive."""
    return archive.archive_warehouse(
        Warehouse.copy_of(spark, data_dir, "raw_events")
    ).summary()


def retire_old_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire old runs and return per-run row counts in the archives, after removal, and after restoring to a copy."""
    warehouse = Warehouse.copy_of(spark, data_dir, "raw_events")
    run_states = retirement.retire_runs(warehouse)
    archives = archive.Archives(spark, warehouse.archive_root)
    restored = Warehouse.scratch(spark, raw_events=warehouse.facts.source).facts
    retirement.restore_runs(restored, archives)
    count_inputs = {
        "archived_rows": archives.facts(),
        "rows_after_removal": warehouse.facts.read(),
        "rows_after_restore": restored.read(),
    }
    return run_states.join(
        sum_by_key(
            RUN_KEY,
            *(
                df.selectExpr(*RUN_KEY, f"true AS {name}")
                for name, df in count_inputs.items()
            ),
        ),
        RUN_KEY,
    )


def _get_audit_time(facts: DataFrame) -> datetime:
    """Return the latest `processed_at` plus one hour, so that no stored event appears future-dated."""
    return (max_timestamp(facts, "processed_at") or utc_now()) + timedelta(hours=1)


def replay_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether archiving, replaying, ingesting and reconciling reproduces each live run's leaderboard."""
    warehouse = Warehouse.copy_of(spark, data_dir, "raw_events")
    try:
        replay.run_round_trip(
            warehouse, AUDIT_NAMESPACE, _get_audit_time(warehouse.facts.read())
        )
    except InvalidReplayTargetError as error:
        log.warning("nothing was replayed: %s", error)
    return replay.compare_round_trip(
        warehouse.facts.read(), Scoring.in_folder(spark, data_dir), AUDIT_NAMESPACE
    )


def replay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored replay with its original live run."""
    return replay.compare_replays(
        read_facts(spark, data_dir), Scoring.in_folder(spark, data_dir)
    )


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a CSV snapshot of all live runs and return the row and run counts of each source."""
    snapshot = export.export_snapshot(
        Warehouse.copy_of(spark, data_dir, *MODEL_INPUTS), Scope(LIVE_NAMESPACE)
    )
    return snapshot.contents.withColumn(
        "snapshot_generated_at", F.lit(snapshot.generated_at)
    )


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches and freshness of the most recently processed run in each namespace."""
    return status.build_status_report(read_facts(spark, data_dir))


def smoke_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each run passes the smoke check, with the reason for any failure."""
    return status.run_smoke_check(read_facts(spark, data_dir))
