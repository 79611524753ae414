"""The eight dashboard datasets. Run-scoped datasets contain only live data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.models.events import is_live
from ringside.models.leaderboard import eligible_placement
from ringside.models.scoring import Scoring
from ringside.models.sessions import OCCUPANCY_COLUMNS
from ringside.monitoring.series import metric_current
from ringside.plans.model_graph import Models, with_update_time
from ringside.plans.parallel import run_concurrently
from ringside.schemas import SERVER_KEY
from ringside.sources.warehouse import Warehouse

_DEFINITIONS: dict[str, Callable[[Models], DataFrame]] = {
    "leaderboard": lambda models: models.match_leaderboard.withColumn(
        "average_placement", eligible_placement()
    ),
    "match_overview": lambda models: models.match_overview,
    "match_timeline": lambda models: models.match_timeline,
    "server_health": lambda models: models.server_health,
    "server_sessions": lambda models: models.server_health.select(
        *SERVER_KEY, "region", *OCCUPANCY_COLUMNS[::-1]
    ).distinct(),
    "freshness": lambda models: models.run_freshness,
    "recent_metrics": lambda models: models.recent_metrics,
    "metric_current": lambda models: metric_current(models.recent_metrics),
}
DATASET_NAMES = list(_DEFINITIONS)
METRIC_DATASETS = ["recent_metrics", "metric_current"]


class Datasets:
    """Dashboard datasets over one snapshot of the tables, looked up by name.

    Pass `runs` to restrict processing to those runs' facts. Each dataset is computed on read, which suits
    a single chart; use `precomputed` when querying many charts.
    """

    def __init__(
        self,
        facts: DataFrame,
        scoring: Scoring,
        metrics: DataFrame,
        runs: Sequence[str] = (),
    ):
        self._spark = facts.sparkSession
        self._models = Models(
            facts,
            scoring,
            metrics,
            is_live() & F.col("run_id").isin(*runs) if runs else is_live(),
        )

    @classmethod
    def of(cls, warehouse: Warehouse, runs: Sequence[str] = ()) -> Datasets:
        return cls(
            warehouse.facts.read(),
            Scoring.in_warehouse(warehouse),
            warehouse.read("metric_samples"),
            runs,
        )

    def precomputed(self) -> Datasets:
        """Mark the models shared by several datasets to be materialized once, on first use."""
        self._models.keep("settled_matches", "server_health")
        return self

    def runs(self) -> DataFrame:
        """Return every distinct `run_id` in scope, including runs with no rows in some datasets."""
        return self._models.facts.select("run_id").distinct()

    def __getitem__(self, name: str) -> DataFrame:
        return _DEFINITIONS[name](self._models)

    def publish(self) -> None:
        """Register each dataset as a temp view under its name, replacing any existing view."""

        def register_view(name: str) -> None:
            with_update_time(self[name]).createOrReplaceTempView(name)

        run_concurrently(
            self._spark, [partial(register_view, name) for name in DATASET_NAMES]
        )
