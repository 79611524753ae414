"""Monitor event topic throughput independently of the ingestion job and its lag.

Each batch appends partial counts, which are summed at read time. Windows are never finalized, so a partition's
records are counted no matter how far it lags behind the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions.time import MINUTE, floor_time
from ringside.sources.table import Table
from ringside.sources.warehouse import Warehouse
from ringside.streaming.runner import BatchKey, StreamJob
from ringside.wire.validate import validate

WINDOW_SECONDS = 10

_JOB_NAME = "topic_traffic"
_COUNTS_SCHEMA = "topic STRING, step_start TIMESTAMP, records BIGINT, rejected BIGINT, query_id STRING, batch_id BIGINT"


def _get_counts_table(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.spark, f"{warehouse.stream_folder(_JOB_NAME)}/counts", _COUNTS_SCHEMA
    )


def create_traffic_monitor(warehouse: Warehouse, records_df: DataFrame) -> StreamJob:
    """Build a job that counts raw broker records per topic and ten-second ingestion-time window."""
    counts_table = _get_counts_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        grouped = batch_df.groupBy(
            "topic", floor_time("ingested_at", WINDOW_SECONDS).alias("step_start")
        )
        batch_key.append_once(
            counts_table,
            grouped.agg(
                F.count("*").alias("records"), F.count("reason").alias("rejected")
            ),
        )

    validated_df = validate(records_df).select("topic", "ingested_at", "reason")
    return StreamJob(
        validated_df,
        process_batch,
        warehouse.stream_folder(_JOB_NAME),
        upkeep=[counts_table.compact],
    )


def topic_traffic(warehouse: Warehouse) -> DataFrame:
    """Return total and rejected counts per topic, duplicates included, in one-minute windows sliding by ten seconds."""
    sliding_window = F.window(
        "step_start", f"{MINUTE} seconds", f"{WINDOW_SECONDS} seconds"
    )
    return (
        _get_counts_table(warehouse)
        .read()
        .groupBy("topic", sliding_window)
        .agg(F.sum("records").alias("records"), F.sum("rejected").alias("rejected"))
        .selectExpr(
            "topic",
            "window.end AS window_end",
            "records",
            "rejected",
            f"records / {MINUTE} AS per_second",
        )
    )
