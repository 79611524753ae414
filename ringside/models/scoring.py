"""Scoring rules: points per kill and points per placement, both editable by an administrator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.event_format import MAX_LOBBY_SIZE
from ringside.sources.inputs import read_input
from ringside.sources.warehouse import Warehouse

SCORING_TABLES = ["placement_points", "score_settings"]

DEFAULT_KILL_POINTS = 1
# Default points for placements 1 to 10; all other placements score 0.
DEFAULT_PLACEMENT_POINTS = [10, 6, 5, 2, 2, 2, 2, 2, 2, 2]


def default_points() -> Column:
    """Return the default points for the `placement` column, or 0 if it is null."""
    return F.zeroifnull(
        F.get(F.lit(DEFAULT_PLACEMENT_POINTS), F.col("placement").cast("int") - 1)
    )


@dataclass(frozen=True)
class Scoring:
    """The placement points lookup table and the score settings table."""

    placement_points: DataFrame
    settings: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Scoring:
        return cls(*(read_input(spark, data_dir, name) for name in SCORING_TABLES))

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> Scoring:
        return cls(*map(warehouse.read, SCORING_TABLES))

    def kill_points(self) -> Column:
        """Return the configured points per kill, or the default if none are configured."""
        configured_points = (
            self.settings.filter("singleton").select(F.max("kill_points")).scalar()
        )
        return F.coalesce(configured_points, F.lit(DEFAULT_KILL_POINTS))

    def with_score(self, results: DataFrame) -> DataFrame:
        """Add `score`, computed from `kills` and `placement`. A placement missing from the lookup table adds 0."""
        # Placements are unique in the table, so this filter bounds the broadcast to one row per possible placement.
        points = F.broadcast(
            self.placement_points.filter(F.col("placement").between(1, MAX_LOBBY_SIZE))
        )
        score = F.col("kills") * self.kill_points() + F.zeroifnull("points")
        return (
            results.join(points, "placement", "left")
            .withColumn("score", score)
            .drop("points")
        )
