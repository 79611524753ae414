"""Predefined pipeline health queries over a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringside.models.freshness import recent_metrics
from ringside.monitoring import collector, delays, health, series
from ringside.sources.files import FileSystemClient
from ringside.sources.inputs import input_path, read_facts, read_input, read_metrics
from ringside.sources.warehouse import Warehouse


def collect_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the metric table with the scrapes in `data_dir` added and expired samples removed."""
    metric_table = Warehouse.copy_of(spark, data_dir, "metric_samples").table(
        "metric_samples"
    )
    collector.collect(metric_table, read_input(spark, data_dir, "scrape_samples"))
    return metric_table.read()


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gauges and availability of the broker, processor, store and monitor."""
    path = input_path(data_dir, "metric_samples")
    warehouse = Warehouse.scratch(
        spark,
        metric_samples=path if FileSystemClient(spark, path).exists(path) else None,
    )
    return health.collect_health(
        warehouse.table("metric_samples"), partial(read_input, spark, data_dir)
    )


def persist_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events stored per second over the trailing minute, from the fact table's scraped row count."""
    return collector.gauge_rate(read_input(spark, data_dir, "scrape_samples"))


def store_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of facts, pending late facts and rejections, and the last minute's p95 delay and event age."""
    return delays.store_gauges(
        read_facts(spark, data_dir), read_input(spark, data_dir, "rejections")
    )


def delay_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p95 processing delay and event age per minute over the full history."""
    return delays.delay_by_minute(read_facts(spark, data_dir))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's event count, processing duration, p95 delay and peak one-minute rate."""
    return delays.run_throughput(read_facts(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p95 and p99 processing delay, per topic and overall."""
    return delays.delay_percentiles(read_facts(spark, data_dir))


def metric_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric series in the last hour, with staleness flags."""
    return series.metric_current(recent_metrics(read_metrics(spark, data_dir)))


def reliability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total lag, throughput, delays and checkpoint duration per sample timestamp in the last hour."""
    return series.reliability_series(recent_metrics(read_metrics(spark, data_dir)))


def reliability_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, peak and last lag, throughput, delays and checkpoint duration over all stored samples."""
    return series.reliability_extremes(read_metrics(spark, data_dir))
