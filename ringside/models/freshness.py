"""Data freshness: per run for facts, and deployment-wide for operational metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import HOUR, newest_first, seconds_between, add_seconds
from ringside.models.events import is_pending, with_fields
from ringside.operators.grouping import clock, first_per_key
from ringside.schemas import RUN_KEY


def latest_runs(facts: DataFrame) -> DataFrame:
    """Return the most recently processed run in each namespace, without reading envelopes."""
    runs = facts.groupBy(*RUN_KEY).agg(F.max("processed_at").alias("processed_at"))
    return first_per_key(
        runs, ["namespace"], [newest_first("processed_at"), "run_id"]
    ).select(*RUN_KEY)


def run_progress(facts: DataFrame) -> DataFrame:
    """Return each run's latest event time, latest processing time and count of pending late facts."""
    return (
        with_fields(facts, "event_time")
        .groupBy(*RUN_KEY)
        .agg(
            F.max("event_time").alias("source_last_event_at"),
            F.max("processed_at").alias("processed_at"),
            F.count_if(is_pending()).alias("pending_late"),
        )
    )


def run_freshness(
    facts: DataFrame, now: datetime | None = None, run_filter: Column | str = "true"
) -> DataFrame:
    """Extend `run_progress` with each run's age and whether it is the latest in its namespace (the dashboard default).

    `run_filter` selects the runs to report on. Freshness is still evaluated against all runs.
    """
    runs = run_progress(facts.filter(run_filter))
    return runs.join(
        latest_runs(facts).withColumn("is_latest", F.lit(True)), RUN_KEY, "left"
    ).select(
        *runs.columns,
        seconds_between("processed_at", clock(facts, "processed_at", now)).alias(
            "data_age_seconds"
        ),
        F.isnotnull("is_latest").alias("is_latest"),
    )


def recent_metrics(
    metrics: DataFrame, now: datetime | None = None, lookback_seconds: int = HOUR
) -> DataFrame:
    """Return samples less than `lookback_seconds` old as of `now`, which defaults to the latest sample time."""
    timestamped = metrics.withColumn(
        "mart_updated_at", clock(metrics, "sampled_at", now)
    )
    return timestamped.filter(
        F.col("sampled_at") > add_seconds("mart_updated_at", -lookback_seconds)
    )
