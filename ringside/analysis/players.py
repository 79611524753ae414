"""Cross-match player analyses: concurrency, active players, strength ratings and play style clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import HOUR, floor_time
from ringside.models.events import is_type, revision_order, typed_events, window_start
from ringside.models.matches import is_complete, player_results
from ringside.models.sessions import session_events
from ringside.operators.clustering import refine_clusters
from ringside.operators.graphs import page_rank
from ringside.operators.running import (
    RunningAggregate,
    with_rank,
    with_running_aggregates,
)
from ringside.schemas import SERVER_KEY, SESSION_KEY, WINDOW_KEY
from ringside.sources.scratch import stage

STYLES = 4
STYLE_FEATURES = ["mean_kills", "mean_damage", "win_rate"]

# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error below 1%.
_HLL_LG_CONFIG_K = 14
_TRANSITIONS = {
    "connects": "player_connected",
    "disconnects": "player_disconnected",
    "reconnects": "player_reconnected",
}


def session_concurrency(facts: DataFrame) -> DataFrame:
    """Count session events by type per server and window, with the open `connections` at the end of the window.

    Windows without session events are omitted.
    """
    events = (
        session_events(facts)
        .select("*", window_start())
        .drop("event_time", "processed_at")
    )
    revision = F.struct(*revision_order(), "connected")
    # An event updates session state only if it is the top-ranked revision so far. The deltas are summed per server.
    states = with_running_aggregates(
        events,
        SESSION_KEY,
        ["window_start", "event_id"],
        before=RunningAggregate("min", revision, include_current=False),
        after=RunningAggregate("min", revision),
    )
    windows = states.groupBy(*WINDOW_KEY).agg(
        *(
            F.count_if(is_type(event_type)).alias(name)
            for name, event_type in _TRANSITIONS.items()
        ),
        (F.count_if("after.connected") - F.count_if("before.connected")).alias(
            "change"
        ),
    )
    return with_running_aggregates(
        windows,
        SERVER_KEY,
        ["window_start"],
        connections=RunningAggregate("sum", "change"),
    ).drop("change")


def estimate_active_players(facts: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Estimate distinct connecting players per hour and over the trailing window ending with that hour.

    Hours without connection events are omitted. The facts are scanned once to build one HLL sketch per
    hour, and the trailing estimate merges those sketches.
    """
    hourly_sketches = (
        typed_events(
            facts, ["player_connected", "player_reconnected"], "player_id", "event_time"
        ).groupBy(F.unix_seconds(floor_time("event_time", HOUR)).alias("start"))
        # Hash the id first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(F.xxhash64("player_id"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_current_hour = F.col("later") == 0
    return (
        hourly_sketches.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(trailing_hours - 1)))
        )
        .groupBy(
            F.timestamp_seconds(F.col("start") + F.col("later") * HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            F.max(F.when(is_current_hour, F.col("events"))).alias("connection_events"),
            F.max(F.when(is_current_hour, F.hll_sketch_estimate("sketch"))).alias(
                "players"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"players_{trailing_hours}h"
            ),
        )
        .filter(F.isnotnull("connection_events"))
    )


def compute_player_strength(facts: DataFrame) -> DataFrame:
    """Compute player `strength` as PageRank over victim-to-killer edges weighted by elimination count."""
    eliminations = typed_events(
        facts, ["player_eliminated"], "player_id", "victim_id"
    ).filter("player_id != victim_id")
    edges = (
        eliminations.groupBy("victim_id", "player_id")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).selectExpr(
        "node AS player_id",
        "weight_in AS kills",
        "weight_out AS deaths",
        "score AS strength",
    )


def _ntile_bucket(row_index: Column, num_rows: int, num_buckets: int) -> Column:
    """Map a zero-based row index to a zero-based NTILE bucket. Remainder rows go to the earlier buckets."""
    bucket_size, remainder = divmod(num_rows, num_buckets)
    in_larger_bucket = row_index < remainder * (bucket_size + 1)
    return F.floor(
        F.when(in_larger_bucket, row_index / (bucket_size + 1)).otherwise(
            (row_index - remainder) / max(bucket_size, 1)
        )
    ).cast("int")


def cluster_player_styles(matches: DataFrame, num_clusters: int = STYLES) -> DataFrame:
    """Cluster players by their mean kills, mean damage and win rate over complete, settled matches."""
    player_stats = (
        player_results(matches.filter(is_complete()))
        .groupBy("player_id")
        .agg(
            F.avg("kills").alias("mean_kills"),
            F.avg("damage").alias("mean_damage"),
            F.avg(F.col("placement").eqNullSafe(1).cast("int")).alias("win_rate"),
        )
    )
    ranked = stage(with_rank(player_stats, [], ["mean_damage", "player_id"]))
    initial_clusters = ranked.withColumn(
        "cluster", _ntile_bucket(F.col("rank") - 1, ranked.count(), num_clusters)
    )
    return refine_clusters(initial_clusters, STYLE_FEATURES).drop("rank")
