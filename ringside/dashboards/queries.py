"""Predefined dashboard queries over a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ringside.dashboards import charts, reports
from ringside.dashboards.datasets import DATASET_NAMES, Datasets
from ringside.dashboards.filters import NO_FILTERS, Filters
from ringside.models.leaderboard import match_leaderboard, standings
from ringside.models.matches import compute_match_results
from ringside.models.scoring import Scoring
from ringside.operators.grouping import summarize_relations
from ringside.schemas import RUN_KEY
from ringside.sources.inputs import read_facts, read_live_facts, read_metrics

FEATURED_MATCHES = Filters(
    region=["north-1", "coast-2"],
    map=["Cinder Flats", "Glass Delta"],
    started_at=(
        datetime(2026, 3, 9, tzinfo=timezone.utc),
        datetime(2026, 3, 11, 18, tzinfo=timezone.utc),
    ),
)


def _load_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    scoring = Scoring.in_folder(spark, data_dir)
    return Datasets(
        read_facts(spark, data_dir), scoring, read_metrics(spark, data_dir)
    ).precomputed()


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight datasets as temp views and return the row and run counts for each."""
    _load_datasets(spark, data_dir).publish()
    return summarize_relations(
        {name: spark.table(name) for name in DATASET_NAMES}, "dataset"
    )


def dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of every single-value chart for each live run."""
    return charts.compute_all_tiles(_load_datasets(spark, data_dir))


def dashboard_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all line chart points, per live run and match or server, and for the last hour's metrics."""
    return charts.compute_all_trends(_load_datasets(spark, data_dir))


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each live run."""
    return reports.run_kpis(read_live_facts(spark, data_dir))


def top_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 leaderboard rows for each live run."""
    leaderboard = match_leaderboard(
        read_live_facts(spark, data_dir), Scoring.in_folder(spark, data_dir)
    )
    return reports.top_standings(leaderboard)


def overall_player_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's players across its matches, with win rate, average placement and a result badge."""
    return standings(
        match_leaderboard(
            read_facts(spark, data_dir), Scoring.in_folder(spark, data_dir)
        ),
        RUN_KEY,
    )


def filtered_player_ranking(
    spark: SparkSession, data_dir: str, filters: Filters = FEATURED_MATCHES
) -> DataFrame:
    """Rank players globally across the live matches selected by `filters`."""
    return reports.rank_filtered_players(
        read_live_facts(spark, data_dir), Scoring.in_folder(spark, data_dir), filters
    )


def leaderboard_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores and ranks under the scoring tables in `data_dir` with those under the default rules."""
    return reports.compare_with_default_scoring(
        match_leaderboard(
            read_facts(spark, data_dir), Scoring.in_folder(spark, data_dir)
        )
    )


def final_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finishing order of each live match."""
    return reports.final_placements(
        compute_match_results(read_live_facts(spark, data_dir))
    )


def server_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live server's current session counts and latest latency and packet loss."""
    return reports.server_current_state(read_live_facts(spark, data_dir))


def server_health_series(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return latency, packet loss, load and tick budget time series for live servers."""
    return reports.server_health_series(read_live_facts(spark, data_dir), filters)
