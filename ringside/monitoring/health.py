"""Collect gauges from the pipeline's dependencies and record the availability of each."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import ColumnOrName
from ringside.functions.json import json_object
from ringside.functions.time import utc_now
from ringside.monitoring.collector import collect
from ringside.monitoring.delays import store_gauges
from ringside.monitoring.polls import checkpoint_health, partition_lag
from ringside.operators.grouping import max_timestamp, values_to_df, union_all
from ringside.plans.parallel import run_concurrently
from ringside.schemas import SAMPLE_KEY
from ringside.sources.scratch import stage
from ringside.sources.table import Table

log = logging.getLogger(__name__)

DEPENDENCY_UP_METRIC = "dependency_up"


def _unpivot_gauges(
    polls: DataFrame, target: ColumnOrName, **metrics: Column
) -> DataFrame:
    values = {name: value.cast("double") for name, value in metrics.items()}
    readings = polls.select("polled_at", target, *values.values()).toDF(
        "sampled_at", "target", *values
    )
    return readings.unpivot(["sampled_at", "target"], None, "metric", "value").filter(
        F.isnotnull("value")
    )


def broker_gauges(polls: DataFrame) -> DataFrame:
    """Return each responding partition's lag and end offset. The broker is up if all partitions respond to a poll."""
    lags = partition_lag(polls)
    lag = F.col("committed_lag")
    partitions = lags.filter(lag.isNotNull())
    availability = lags.groupBy("polled_at").agg(
        F.bool_and(lag.isNotNull()).alias(DEPENDENCY_UP_METRIC)
    )
    target = F.concat_ws("/", "topic", "partition_id")
    return _unpivot_gauges(
        partitions, target, committed_lag=lag, broker_end_offset=F.col("end_offset")
    ).union(
        _unpivot_gauges(
            availability, F.lit(""), dependency_up=F.col(DEPENDENCY_UP_METRIC)
        )
    )


def processor_gauges(polls: DataFrame) -> DataFrame:
    """Return each cluster's checkpoint metrics. A cluster is up while it has exactly one running job."""
    health = checkpoint_health(polls)
    metrics = (
        name
        for name in health.columns
        if name == DEPENDENCY_UP_METRIC or name.startswith("checkpoint_")
    )
    return _unpivot_gauges(
        health, "cluster_name", **{name: F.col(name) for name in metrics}
    )


def collect_health(
    metric_table: Table,
    read_table: Callable[[str], DataFrame],
    now: datetime | None = None,
) -> DataFrame:
    """Probe the broker, processor, store and monitor, insert their samples into `metric_table`, and return the samples.

    `read_table` loads a table by name. The store and monitor are sampled at `now`, by default the latest poll time.
    A dependency that cannot be read reports only `dependency_up` = 0 and does not fail the other probes.
    """
    spark, results = metric_table.spark, {}

    def run_probe(dependency: str, probe: Callable[[], DataFrame]) -> None:
        try:
            results[dependency] = stage(probe())
        except Exception as error:
            log.warning(
                "the %s could not be read: %s", dependency, type(error).__name__
            )

    def build_samples(is_up: bool, *gauges: DataFrame) -> DataFrame:
        up_gauge = values_to_df(spark, "metric", [DEPENDENCY_UP_METRIC]).withColumn(
            "value", F.lit(float(is_up))
        )
        return union_all([up_gauge, *gauges]).withColumns(
            {"sampled_at": F.lit(now), "target": F.lit("")}
        )

    def probe_monitor() -> DataFrame:
        collect(metric_table, read_table("scrape_samples"))
        return build_samples(True)

    poll_probes = {
        "broker": lambda: broker_gauges(read_table("offset_polls")),
        "processor": lambda: processor_gauges(read_table("checkpoint_polls")),
    }
    snapshot_probes = {
        "store": lambda: build_samples(
            True, store_gauges(read_table("raw_events"), read_table("rejections"))
        ),
        "monitor": probe_monitor,
    }
    run_concurrently(spark, [partial(run_probe, *item) for item in poll_probes.items()])
    now = (
        now
        or (results and max_timestamp(union_all(results.values()), "sampled_at"))
        or utc_now()
    )
    run_concurrently(
        spark, [partial(run_probe, *item) for item in snapshot_probes.items()]
    )

    sample_dfs = (
        results.get(name, build_samples(False)).withColumn("dependency", F.lit(name))
        for name in poll_probes | snapshot_probes
    )
    samples = union_all(sample_dfs).select(
        "sampled_at", "dependency", "target", "metric", "value"
    )
    metric_table.insert_new(
        samples.withColumn(
            "labels", json_object(dependency="dependency", target="target")
        ),
        SAMPLE_KEY,
    )
    return samples
