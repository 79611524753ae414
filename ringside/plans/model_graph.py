"""The model dependency graph over one snapshot of the tables, for jobs that need several models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import utc_now
from ringside.models import (
    declarations,
    events,
    freshness,
    leaderboard,
    matches,
    servers,
    sessions,
)
from ringside.models.scoring import Scoring
from ringside.plans.parallel import run_concurrently
from ringside.schemas import MATCH_KEY
from ringside.sources.scratch import stage
from ringside.sources.warehouse import Warehouse

Materializer = Callable[[DataFrame], DataFrame]

# User-facing models, which include an update timestamp to show their freshness.
MARTS = [
    "match_timeline",
    "recent_metrics",
    "match_leaderboard",
    "match_overview",
    "server_health",
    "run_freshness",
]


def with_update_time(mart: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add `mart_updated_at` unless the column already exists."""
    return (
        mart
        if "mart_updated_at" in mart.columns
        else mart.withColumn("mart_updated_at", F.lit(now or utc_now()))
    )


def _model(define: Callable[[Models], DataFrame]) -> property:
    return property(lambda models: models._get(define.__name__, define))


class Models:
    """A graph of models, each exposed as a lazily built DataFrame property that may depend on the others.

    `scope` is a predicate on `namespace` and `run_id` that restricts the models to a subset of runs.
    `scoring` and `metrics` are needed only by the models that read them.
    """

    def __init__(
        self,
        facts: DataFrame,
        scoring: Scoring | None = None,
        metrics: DataFrame | None = None,
        scope: Column | str = "true",
        now: datetime | None = None,
    ):
        self.all_facts = facts
        self.facts = facts.filter(scope)
        self.scoring = scoring
        self.metrics = metrics
        self.scope = scope
        self.now = now
        self._stores: dict[str, Materializer] = {}
        self._models: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        scope: Column | str = "true",
        now: datetime | None = None,
    ) -> Models:
        """Create the models from the current snapshot of the warehouse tables."""
        scoring = Scoring.in_warehouse(warehouse)
        metrics = warehouse.read("metric_samples")
        return cls(warehouse.facts.read(), scoring, metrics, scope, now)

    def parse_once(self) -> Models:
        """Parse all envelopes in scope up front, instead of in each model that reads them."""
        self.facts = events.parse_once(self.facts)
        return self

    def reuse(self, unscoped_models: Models, *names: str) -> Models:
        """Reuse the parsed facts and named models from `unscoped_models`, which covers all runs of the same facts.

        Each row of the named models must depend only on facts from its own run.
        """
        self.all_facts, self.facts = (
            unscoped_models.facts,
            unscoped_models.facts.filter(self.scope),
        )
        self._models.update(
            {name: getattr(unscoped_models, name).filter(self.scope) for name in names}
        )
        return self

    def keep(self, *names: str, store: Materializer = stage) -> Models:
        """Mark the named models for materialization on first access, so that all consumers share the result.

        `store` writes a model and returns the materialized DataFrame. By default it writes to scratch space.
        """
        self._stores.update(dict.fromkeys(names, store))
        return self

    def prepare(self, *names: str) -> list[DataFrame]:
        """Return the named models, running any required computation concurrently."""
        return run_concurrently(
            self.facts.sparkSession, [partial(getattr, self, name) for name in names]
        )

    def publish(self, *names: str) -> None:
        """Register the named models (all by default) as temporary views for `spark.sql`."""
        names = names or tuple(MODEL_NAMES)
        for name, df in zip(names, self.prepare(*names), strict=True):
            (
                with_update_time(df, self.now) if name in MARTS else df
            ).createOrReplaceTempView(name)

    def _get(self, name: str, define: Callable[[Models], DataFrame]) -> DataFrame:
        with self._locks[name]:
            if name not in self._models:
                df = define(self)
                self._models[name] = (
                    self._stores[name](df) if name in self._stores else df
                )
        return self._models[name]

    @_model
    def curated_events(self) -> DataFrame:
        return events.curated_events(self.facts)

    @_model
    def match_definitions(self) -> DataFrame:
        return declarations.match_definitions(self.facts)

    @_model
    def match_manifests(self) -> DataFrame:
        return declarations.match_manifests(self.facts)

    @_model
    def settled_matches(self) -> DataFrame:
        return matches.settled_matches(self.facts)

    @_model
    def current_sessions(self) -> DataFrame:
        return sessions.current_sessions(self.facts)

    @_model
    def server_windows(self) -> DataFrame:
        return servers.server_windows(servers.server_samples(self.facts))

    @_model
    def match_timeline(self) -> DataFrame:
        return matches.match_timeline(self.facts)

    @_model
    def run_freshness(self) -> DataFrame:
        return freshness.run_freshness(self.all_facts, self.now, self.scope)

    @_model
    def recent_metrics(self) -> DataFrame:
        return freshness.recent_metrics(self.metrics, self.now)

    @_model
    def dim_players(self) -> DataFrame:
        rosters = self.settled_matches.select(
            *MATCH_KEY, F.col("results.player_id").alias("players")
        )
        return declarations.dim_players(rosters)

    @_model
    def dim_servers(self) -> DataFrame:
        return declarations.dim_servers(self.settled_matches)

    @_model
    def player_match_facts(self) -> DataFrame:
        return matches.player_results(self.settled_matches)

    @_model
    def match_status(self) -> DataFrame:
        return matches.match_status(self.settled_matches)

    @_model
    def match_overview(self) -> DataFrame:
        return matches.match_overview(self.settled_matches)

    @_model
    def match_leaderboard(self) -> DataFrame:
        return leaderboard.rank_players(self.settled_matches, self.scoring)

    @_model
    def server_health(self) -> DataFrame:
        return servers.server_health(
            self.server_windows, self.dim_servers, self.current_sessions
        )


MODEL_NAMES = [
    name for name, attribute in vars(Models).items() if isinstance(attribute, property)
]
