"""Full build: materialize every model as a table from one snapshot of the facts, then run the data tests."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import utc_now
from ringside.jobs.history import HISTORY_TABLE, update_history
from ringside.plans.model_graph import Models, with_update_time
from ringside.plans.parallel import run_concurrently
from ringside.quality.suite import run_suite
from ringside.sources.warehouse import Warehouse

CORE_MODELS = [
    "curated_events",
    "current_sessions",
    "server_windows",
    "dim_players",
    "dim_servers",
    "player_match_facts",
]
PRESENTATION_MODELS = [
    "match_timeline",
    "recent_metrics",
    "match_leaderboard",
    "match_overview",
    "server_health",
]
MODEL_TABLES = [*CORE_MODELS, *PRESENTATION_MODELS, HISTORY_TABLE]
RESULTS_TABLE = "quality_results"


def build_models(warehouse: Warehouse, now: datetime | None = None) -> Models:
    """Write the twelve model tables and return the materialized models. Each table is updated atomically."""
    now = now or utc_now()

    def publish(name: str, df: DataFrame) -> DataFrame:
        return warehouse.table(name).overwrite(
            with_update_time(df, now) if name in PRESENTATION_MODELS else df
        )

    models = Models.of(warehouse).parse_once().keep("settled_matches")
    model_names = [*CORE_MODELS, *PRESENTATION_MODELS]
    for name in model_names:
        models.keep(name, store=partial(publish, name))
    run_concurrently(
        warehouse.spark,
        [
            lambda: update_history(
                warehouse.table(HISTORY_TABLE), models.settled_matches, now
            ),
            lambda: models.prepare(*model_names),
        ],
    )
    return models


def check_models(warehouse: Warehouse, models: Models) -> DataFrame:
    """Run the data tests, append the results to `quality_results`, and return them."""
    return warehouse.table(RESULTS_TABLE).append(
        run_suite(models).withColumn("tested_at", F.current_timestamp())
    )


def model_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the existing model tables, keyed by name."""
    return {
        name: warehouse.read(name)
        for name in MODEL_TABLES
        if warehouse.table(name).exists
    }
