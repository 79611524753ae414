"""Backfill the published leaderboard from stored broker records in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringside.jobs.reconcile import admit_pending
from ringside.jobs.refresh import store_leaderboard
from ringside.jobs.scope import ALL_RUNS
from ringside.models.scoring import Scoring
from ringside.sources.files import unique_folder_name
from ringside.sources.warehouse import Warehouse
from ringside.streaming.ingest import Ingest


def backfill_leaderboard(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Ingest `records`, admit all late facts, then write and return the `match_leaderboard` table."""
    Ingest(warehouse, name=f"backfill-{unique_folder_name()}").backfill(
        records, min_deliveries=1
    )
    admit_pending(warehouse.facts, ALL_RUNS.condition())
    leaderboard = warehouse.table("match_leaderboard")
    store_leaderboard(
        leaderboard, warehouse.facts.read(), Scoring.in_warehouse(warehouse)
    )
    return leaderboard.read()
