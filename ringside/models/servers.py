"""Server metrics aggregated over event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.event_format import PAYLOADS
from ringside.functions.numbers import percent_of_sums
from ringside.functions.text import surrogate_key
from ringside.functions.time import format_utc
from ringside.models.declarations import server_key
from ringside.models.events import WINDOW_SECONDS, typed_events, window_start
from ringside.models.sessions import OCCUPANCY_COLUMNS, server_occupancy
from ringside.operators.joins import join_skewed
from ringside.operators.quantiles import aggregate_with_quantiles
from ringside.schemas import EVENT_KEY, SERVER_KEY, WINDOW_KEY

_MEAN_COLUMNS = ["cpu_pct", "memory_pct", "tick_ms", "target_tick_ms"]
_SUM_COLUMNS = ["packets_lost", "packets_sent"]
_STAT_COLUMNS = [
    "sample_count",
    *_MEAN_COLUMNS,
    *_SUM_COLUMNS,
    "packet_loss_pct",
    "latency_p95_ms",
    "incident",
]


def packet_loss() -> Column:
    """Return an aggregate expression for the percentage of all packets lost across samples or windows."""
    return percent_of_sums("packets_lost", "packets_sent").alias("packet_loss_pct")


def server_samples(facts: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return the visible server samples with their measurements and `window_start`."""
    fields = ["match_id", "server_id", "event_time", *PAYLOADS["server_sample"]]
    samples = typed_events(facts, ["server_sample"], *fields)
    return samples.select(
        *EVENT_KEY,
        *fields,
        window_start(window_seconds),
        "processed_at",
        "corrected_at",
    )


def _base_window_aggs() -> list[Column]:
    """Return the aggregates shared by all window views. Each view uses `measured` to drop windows without latencies."""
    return [
        F.count("*").alias("sample_count"),
        F.bool_or("incident").alias("incident"),
        F.bool_or(F.array_size("latency_ms") > 0).alias("measured"),
    ]


def server_windows(samples: DataFrame) -> DataFrame:
    """Compute statistics per server and window, including the exact p95 of all latencies in the window.

    Servers have no manifest, so a window is never final: it is `provisional`, or `corrected`
    once reconciliation has added a sample to it.
    """
    windows = aggregate_with_quantiles(
        samples.drop("event_id", "match_id", "online_players"),
        WINDOW_KEY[::-1],
        *_base_window_aggs(),
        *(F.avg(name).alias(name) for name in _MEAN_COLUMNS),
        *(F.try_sum(name).alias(name) for name in _SUM_COLUMNS),
        packet_loss(),
        F.max("event_time").alias("source_last_event_at"),
        F.max("processed_at").alias("processed_at"),
        F.when(F.count("corrected_at") > 0, "corrected")
        .otherwise("provisional")
        .alias("status"),
        pools={"latency_p95_ms": "latency_ms"},
    )
    return windows.filter("measured").select(
        *WINDOW_KEY,
        surrogate_key(*SERVER_KEY, format_utc("window_start")).alias("window_key"),
        server_key(),
        *_STAT_COLUMNS,
        "source_last_event_at",
        "processed_at",
        "status",
    )


def window_counts(samples: DataFrame) -> DataFrame:
    """Compute only `sample_count` and `incident` of `server_windows`, for callers that do not need percentiles."""
    return (
        samples.groupBy(*WINDOW_KEY)
        .agg(*_base_window_aggs())
        .filter("measured")
        .drop("measured")
    )


def with_occupancy(servers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add current connection and online player counts to the server dimension."""
    joined = servers.join(
        server_occupancy(sessions.filter("connected")), SERVER_KEY, "left"
    )
    return joined.select(*SERVER_KEY, "region", *OCCUPANCY_COLUMNS).fillna(0)


def server_health(
    windows: DataFrame, servers: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Enrich windows with region and occupancy, dropping servers missing from the server dimension.

    Occupancy is a current snapshot repeated on every window, so it must never be summed across windows.
    """
    enriched_windows = join_skewed(
        windows, with_occupancy(servers, sessions), SERVER_KEY
    )
    return enriched_windows.select(
        *SERVER_KEY,
        "region",
        "window_start",
        *_STAT_COLUMNS,
        "status",
        *OCCUPANCY_COLUMNS,
    )
