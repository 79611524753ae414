"""Ingestion volume and latency metrics. Pending late facts are included, as they are stored like any other fact.

*Delay* is the time from an event's emission to its processing and measures delivery latency. *Age* is
measured from event time, so a replay of old events has a high age but a low delay.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    seconds_between,
    add_seconds,
)
from ringside.models.events import is_pending, with_fields
from ringside.operators.grouping import clock, union_all
from ringside.operators.quantiles import aggregate_with_quantiles, sketched_percentiles
from ringside.operators.running import RunningAggregate, with_trailing_aggregates
from ringside.schemas import RUN_KEY

_P95_SOURCE_COLUMNS = {"delay_p95_seconds": "delay", "event_age_p95_seconds": "age"}


def _compute_delays(facts: DataFrame) -> DataFrame:
    start_columns = {"delay": "emitted_at", "age": "event_time"}
    parsed = with_fields(facts, *start_columns.values())
    return parsed.withColumns(
        {
            name: seconds_between(start, "processed_at")
            for name, start in start_columns.items()
        }
    )


def store_gauges(
    facts: DataFrame, rejections: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return table row counts and the last minute's p95 delay and age, as `metric` and `value` columns.

    If the last minute has no facts, the p95 metrics are omitted rather than reported as 0.
    """
    recent_facts = facts.filter(
        F.col("processed_at") > add_seconds(clock(facts, "processed_at", now), -MINUTE)
    )
    timings = _compute_delays(recent_facts).select(
        *(F.col(source).alias(name) for name, source in _P95_SOURCE_COLUMNS.items())
    )
    unpivoted = timings.unpivot([], None, "metric", "seconds").dropna()
    row_counts = [
        facts.select(
            F.count("*").alias("canonical_events"),
            F.count_if(is_pending()).alias("pending_late"),
        ),
        rejections.select(F.count("*").alias("rejected_events")),
    ]
    percentiles = aggregate_with_quantiles(
        unpivoted, ["metric"], pools={"value": "seconds"}
    )
    return union_all(
        [percentiles, *(df.unpivot([], None, "metric", "value") for df in row_counts)]
    )


def delay_by_minute(facts: DataFrame) -> DataFrame:
    """Compute the event count, late event count, and p95 delay and age per minute of processing time."""
    minute_start = floor_time("processed_at", MINUTE).alias("minute_start")
    return aggregate_with_quantiles(
        _compute_delays(facts).select(minute_start, "excessively_late", "delay", "age"),
        ["minute_start"],
        F.count("*").alias("events"),
        F.count_if("excessively_late").alias("late_events"),
        pools=_P95_SOURCE_COLUMNS,
    )


def run_throughput(facts: DataFrame) -> DataFrame:
    """Compute each run's event count, processing duration, p95 delay and peak rate over a sliding one-minute window."""
    totals = aggregate_with_quantiles(
        _compute_delays(facts).select(*RUN_KEY, "processed_at", "delay"),
        RUN_KEY,
        F.count("*").alias("events"),
        seconds_between(F.min("processed_at"), F.max("processed_at")).alias(
            "span_seconds"
        ),
        pools={"delay_p95_seconds": "delay"},
    )
    event_counts = facts.groupBy(
        *RUN_KEY, F.unix_micros("processed_at").alias("micros")
    ).count()
    rolling_counts = with_trailing_aggregates(
        event_counts,
        RUN_KEY,
        F.col("micros"),
        MINUTE * MICROS_PER_SECOND,
        stored=RunningAggregate("sum", "count"),
    )
    return totals.join(
        rolling_counts.groupBy(*RUN_KEY).agg(
            (F.max("stored") / MINUTE).alias("peak_events_per_second")
        ),
        RUN_KEY,
    )


def delay_percentiles(facts: DataFrame) -> DataFrame:
    """Compute approximate delay percentiles over the full history, per topic and overall (as topic `all`)."""
    delays = _compute_delays(facts).select(
        F.explode(F.array("topic", F.lit("all"))).alias("topic"), "delay"
    )
    return sketched_percentiles(
        delays, ["topic"], "delay", unit="seconds", count="events"
    )
