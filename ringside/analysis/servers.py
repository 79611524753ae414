"""Server health analyses: regional rollups, incident episodes and capacity modeling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.event_format import MAX_LOBBY_SIZE
from ringside.functions.time import HOUR, floor_time, add_seconds, utc_date
from ringside.models.declarations import with_definition
from ringside.models.events import WINDOW_SECONDS, typed_events, window_start
from ringside.models.servers import packet_loss, server_samples, server_windows
from ringside.operators.joins import join_skewed, measured
from ringside.operators.quantiles import aggregate_with_quantiles, sketched_percentiles
from ringside.operators.running import with_rank
from ringside.schemas import SERVER_KEY, WINDOW_KEY
from ringside.sources.scratch import stage


def regional_samples(facts: DataFrame) -> DataFrame:
    """Enrich server samples with their match's `region`, dropping samples that have no match definition."""
    return with_definition(server_samples(facts), facts, "region")


def hourly_region_health(samples: DataFrame) -> DataFrame:
    """Aggregate health by region and hour from raw samples, since per-window percentiles cannot be averaged."""
    required_cols = [
        "run_id",
        "server_id",
        "incident",
        "latency_ms",
        "packets_lost",
        "packets_sent",
        "cpu_pct",
    ]
    hourly_health = aggregate_with_quantiles(
        samples.select(
            "region", floor_time("event_time", HOUR).alias("hour_start"), *required_cols
        ),
        ["region", "hour_start"],
        F.count_distinct("run_id", "server_id").alias("servers"),
        F.count("*").alias("samples"),
        F.count_if("incident").alias("incident_samples"),
        packet_loss(),
        F.avg("cpu_pct").alias("cpu_pct"),
        pools={"latency_p95_ms": "latency_ms"},
    )
    return hourly_health.select(
        "region",
        "hour_start",
        "servers",
        "samples",
        "incident_samples",
        "latency_p95_ms",
        "packet_loss_pct",
        "cpu_pct",
    )


def daily_latency_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate latency percentiles per region and UTC day."""
    latencies = samples.select(
        "region",
        utc_date("event_time").alias("day"),
        F.explode("latency_ms").alias("latency"),
    )
    return sketched_percentiles(
        latencies, ["region", "day"], "latency", unit="ms", count="observations"
    )


def incident_episodes(facts: DataFrame) -> DataFrame:
    """Merge each server's consecutive incident windows into episodes, with severity metrics and disconnect counts."""
    metric_cols = ["latency_p95_ms", "packets_lost", "packets_sent"]
    samples = server_samples(facts)
    incident_window_samples = join_skewed(
        samples,
        samples.filter("incident").select(*WINDOW_KEY).distinct(),
        WINDOW_KEY,
        "semi",
    )
    incident_windows = measured(
        server_windows(incident_window_samples).select(*WINDOW_KEY, *metric_cols)
    )
    # Gaps and islands: start minus rank * window length is constant across consecutive windows.
    episode_id = F.unix_seconds("window_start") - F.col("rank") * WINDOW_SECONDS
    episode_windows = stage(
        with_rank(incident_windows, SERVER_KEY, ["window_start"]).withColumn(
            "episode", episode_id
        )
    )

    episode_key = [*SERVER_KEY, "episode"]
    severity = episode_windows.groupBy(*episode_key).agg(
        F.min("window_start").alias("started_at"),
        add_seconds(F.max("window_start"), WINDOW_SECONDS).alias("ended_at"),
        F.count("*").alias("windows"),
        F.max("latency_p95_ms").alias("peak_latency_p95_ms"),
        packet_loss(),
    )
    # Episodes consist of whole windows, so an equi-join on the window key replaces a time range join.
    disconnects = (
        typed_events(
            facts, ["player_disconnected"], "server_id", "player_id", "event_time"
        )
        .select(*SERVER_KEY, window_start(), "player_id")
        .join(episode_windows, WINDOW_KEY)
        .groupBy(*episode_key)
        .agg(
            F.count("*").alias("disconnects"),
            F.count_distinct("player_id").alias("players_affected"),
        )
    )
    return (
        severity.join(disconnects, episode_key, "left")
        .fillna(0, ["disconnects", "players_affected"])
        .drop("episode")
    )


def fit_capacity_model(samples: DataFrame) -> DataFrame:
    """Fit a least-squares regression of CPU load on online players per region, excluding incident samples.

    Samples are pre-aggregated to one row per player count (the event format allows 301 values).
    Squared errors are then summed from those rows, which is numerically stable even for a perfect fit.
    """
    cpu_by_player_count = (
        samples.filter("NOT incident")
        .groupBy("region", "online_players")
        .agg(
            F.count("*").alias("weight"),
            F.avg("cpu_pct").alias("cpu"),
            F.var_pop("cpu_pct").alias("scatter"),
        )
    )
    region_window = Window.partitionBy("region")
    players = F.col("online_players")
    cpu = F.col("cpu")
    weight = F.col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(region_window) / F.sum(weight).over(
            region_window
        )

    centered = cpu_by_player_count.withColumns(
        {"x": players - weighted_mean(players), "y": cpu - weighted_mean(cpu)}
    )
    x = F.col("x")
    y = F.col("y")
    slope = F.col("slope")
    fitted = (
        centered.withColumn(
            "slope", F.try_divide(weighted_mean(x * y), weighted_mean(x * x))
        )
        .groupBy("region")
        .agg(
            F.sum(weight).alias("samples"),
            (F.sum(weight * (cpu - slope * players)) / F.sum(weight)).alias(
                "intercept"
            ),
            F.max(slope).alias("cpu_per_player"),
            F.sqrt(
                F.sum(weight * (F.col("scatter") + (y - slope * x) ** 2))
                / F.sum(weight)
            ).alias("rmse"),
        )
    )
    return fitted.withColumn(
        f"cpu_at_{MAX_LOBBY_SIZE}_players",
        F.col("intercept") + MAX_LOBBY_SIZE * F.col("cpu_per_player"),
    )
