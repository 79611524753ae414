"""Time series over the metric table. Values are never summed across timestamps, and gaps are not filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import seconds_between
from ringside.monitoring.polls import STALE_CHECKPOINT_SECONDS

STALE_COLLECTION_SECONDS = 20

# How each metric is aggregated across labels at a single timestamp.
_RELIABILITY_METRICS = {
    "committed_lag": F.sum,
    "persisted_events_per_second": F.max,
    "delay_p95_seconds": F.max,
    "event_age_p95_seconds": F.max,
    "checkpoint_duration_ms": F.max,
}


def metric_current(recent_samples: DataFrame) -> DataFrame:
    """Return the latest sample of each series in `recent_metrics`, with flags for stale collection and checkpoints."""
    latest = recent_samples.groupBy("metric", "labels").agg(
        F.max("sampled_at").alias("sampled_at"),
        F.max_by("value", "sampled_at").alias("value"),
        seconds_between(F.max("sampled_at"), F.max("mart_updated_at")).alias(
            "age_seconds"
        ),
    )
    is_checkpoint_age = F.col("metric") == "checkpoint_age_seconds"
    return latest.withColumns(
        {
            "collection_stale": F.col("age_seconds") > STALE_COLLECTION_SECONDS,
            "checkpoint_stale": F.when(
                is_checkpoint_age, F.col("value") > STALE_CHECKPOINT_SECONDS
            ),
        }
    )


def reliability_series(metrics: DataFrame) -> DataFrame:
    """Pivot total lag, throughput, delays and checkpoint duration into one row per sample timestamp."""
    metric = F.col("metric")
    columns = (
        agg_fn(F.when(metric == name, F.col("value"))).alias(name)
        for name, agg_fn in _RELIABILITY_METRICS.items()
    )
    return (
        metrics.filter(metric.isin(*_RELIABILITY_METRICS))
        .groupBy("sampled_at")
        .agg(*columns)
    )


def reliability_extremes(metrics: DataFrame) -> DataFrame:
    """Return each reliability metric's first, peak and last value, to summarize a load test or an outage."""
    readings = (
        reliability_series(metrics)
        .unpivot("sampled_at", None, "metric", "value")
        .filter(F.isnotnull("value"))
    )
    return readings.groupBy("metric").agg(
        F.count("*").alias("instants"),
        F.min_by("value", "sampled_at").alias("first_value"),
        F.max("value").alias("peak_value"),
        F.min_by("sampled_at", F.struct(F.negate("value"), "sampled_at")).alias(
            "peak_at"
        ),
        F.max_by("value", "sampled_at").alias("last_value"),
    )
