"""Convert raw scrapes into named samples and store them in the metric table with six-hour retention.

A missing or invalid reading produces no sample. It is never stored as zero.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.json import normalize_labels
from ringside.functions.logic import first_match
from ringside.functions.numbers import is_finite
from ringside.functions.time import MICROS_PER_SECOND, MINUTE, seconds_between, utc_now
from ringside.monitoring.delays import store_gauges
from ringside.operators.grouping import max_timestamp, union_all
from ringside.operators.running import RunningAggregate, with_trailing_aggregates
from ringside.schemas import NO_LABELS, SAMPLE_KEY
from ringside.sources.scratch import stage
from ringside.sources.table import Table

RETENTION = timedelta(hours=6)

EXPORTER_PREFIX = "exporter_"
FACT_COUNT_SERIES = "exporter_canonical_events"

# Series reported for the whole deployment: series name -> (metric name, aggregation across labels).
_COMBINED_SERIES = {
    "operator_duplicate_events": ("duplicate_events", F.sum),
    "producer_delivered_total": ("producer_deliveries", F.sum),
    "operator_input_watermark": ("watermark_ms", F.min),
}


def _normalize_readings(scrapes: DataFrame) -> DataFrame:
    """Filter to finite readings, normalize their labels and deduplicate, keeping the maximum value."""
    return (
        scrapes.filter(is_finite("value"))
        .groupBy(
            F.col("scraped_at").alias("sampled_at"),
            "series",
            normalize_labels("labels").alias("labels"),
        )
        .agg(F.max("value").alias("value"))
    )


def gauge_rate(
    scrapes: DataFrame, series: str = FACT_COUNT_SERIES, window_seconds: int = MINUTE
) -> DataFrame:
    """Compute a counter-like gauge's per-second rate over each trailing window that has at least two readings.

    A decrease is treated as a counter reset to zero. The rate is the slope between the first and last reading,
    without extrapolation to the window boundaries.
    """
    micros = F.unix_micros("sampled_at")
    window_micros = window_seconds * MICROS_PER_SECOND
    readings = _normalize_readings(scrapes.filter(F.col("series") == series)).drop(
        "series"
    )
    next_reading = RunningAggregate(
        "min", F.struct("sampled_at", "value"), include_current=False
    )
    reading_pairs = with_trailing_aggregates(
        readings, ["labels"], -micros, window_micros, next=next_reading
    )
    increase = F.expr("IF(next.value < value, next.value, next.value - value)")
    windows = with_trailing_aggregates(
        reading_pairs,
        ["labels"],
        micros,
        window_micros,
        increase=RunningAggregate("sum", increase, include_current=False),
        first_at=RunningAggregate("min", "sampled_at", include_current=False),
    )
    rate = F.greatest(
        F.col("increase") / seconds_between("first_at", "sampled_at"), F.lit(0.0)
    )
    return windows.filter(F.isnotnull("first_at")).select(
        "sampled_at", "labels", rate.alias("events_per_second")
    )


def scrapes_to_samples(scrapes: DataFrame) -> DataFrame:
    """Convert `scrapes` to one sample per timestamp, metric and label set. Unused series are dropped."""
    series = F.col("series")
    is_exported = series.startswith(EXPORTER_PREFIX) & (series != FACT_COUNT_SERIES)
    metric_name = F.when(series == "up", "scrape_up").when(
        is_exported, F.substr(series, F.lit(len(EXPORTER_PREFIX) + 1))
    )
    renamed = _normalize_readings(scrapes.filter(metric_name.isNotNull())).withColumn(
        "metric", metric_name
    )
    rates = gauge_rate(scrapes).selectExpr(
        "*", "'persisted_events_per_second' AS metric", "events_per_second AS value"
    )
    combined = (
        _normalize_readings(scrapes.filter(series.isin(*_COMBINED_SERIES)))
        .groupBy("sampled_at", "series")
        .agg(
            first_match(
                (series == name, metric)
                for name, (metric, _) in _COMBINED_SERIES.items()
            ).alias("metric"),
            first_match(
                (series == name, agg_fn("value"))
                for name, (_, agg_fn) in _COMBINED_SERIES.items()
            ).alias("value"),
            F.lit(NO_LABELS).alias("labels"),
        )
    )
    samples = union_all(
        df.select(*SAMPLE_KEY, "value") for df in (renamed, rates, combined)
    )
    return (
        samples.filter(is_finite("value"))
        .groupBy(*SAMPLE_KEY)
        .agg(F.max("value").alias("value"))
    )


def store_samples(
    metric_table: Table,
    samples: DataFrame,
    now: datetime,
    retention: timedelta = RETENTION,
) -> None:
    """Insert new `samples` into the table and delete rows older than `retention` as of `now`."""
    is_expired = F.col("sampled_at") < now - retention
    metric_table.insert_new(stage(samples.filter(~is_expired)), SAMPLE_KEY)
    metric_table.delete(is_expired)


def collect(
    metric_table: Table, scrapes: DataFrame, now: datetime | None = None
) -> None:
    """Idempotently store the samples from `scrapes` as of `now`, which defaults to the latest scrape time."""
    now = now or max_timestamp(scrapes, "scraped_at")
    if now:
        store_samples(metric_table, scrapes_to_samples(scrapes), now)


def collect_store_gauges(
    metric_table: Table,
    facts: DataFrame,
    rejections: DataFrame,
    now: datetime | None = None,
) -> None:
    """Store one sample of each gauge computed directly from the tables, for deployments without an exporter."""
    now = now or utc_now()
    gauges = store_gauges(facts, rejections, now)
    store_samples(
        metric_table,
        gauges.withColumns({"sampled_at": F.lit(now), "labels": F.lit(NO_LABELS)}),
        now,
    )
