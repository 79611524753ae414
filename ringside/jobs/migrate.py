"""Initialize a warehouse. The migration is idempotent and preserves an administrator's edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.event_format import MAX_LOBBY_SIZE
from ringside.models.scoring import (
    DEFAULT_KILL_POINTS,
    SCORING_TABLES,
    Scoring,
    default_points,
)
from ringside.sources.warehouse import Warehouse

BASE_TABLES = [
    "raw_events",
    "rejections",
    "metric_samples",
    "batch_runs",
    "window_observations",
    *SCORING_TABLES,
]


def migrate(warehouse: Warehouse) -> DataFrame:
    """Create missing tables and seed scoring defaults. Returns the scoring rules, flagging new placements `added`."""
    for name in BASE_TABLES:
        warehouse.table(name).create()
    existing_points = warehouse.read("placement_points")

    placements = warehouse.spark.range(1, MAX_LOBBY_SIZE + 1, numPartitions=1).toDF(
        "placement"
    )
    settings = warehouse.spark.sql(
        f"SELECT true AS singleton, {DEFAULT_KILL_POINTS} AS kill_points"
    )
    for name, key, defaults in (
        (
            "placement_points",
            "placement",
            placements.withColumn("points", default_points()),
        ),
        ("score_settings", "singleton", settings),
    ):
        missing = defaults.join(warehouse.read(name), key, "anti")
        if not missing.isEmpty():
            warehouse.table(name).append(missing)

    scoring = Scoring.in_warehouse(warehouse)
    return scoring.placement_points.join(
        existing_points.withColumnRenamed("points", "given"), "placement", "left"
    ).select(
        "placement",
        "points",
        F.isnull("given").alias("added"),
        scoring.kill_points().alias("kill_points"),
    )
