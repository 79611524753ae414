"""Read-only access to a data directory that stores each table as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringside.schemas import LIVE_NAMESPACE, TABLE_SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of the table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored facts, including pending late facts."""
    return read_input(spark, data_dir, "raw_events")


def read_live_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored facts in the live namespace, excluding replays and trials."""
    return read_facts(spark, data_dir).filter(f"namespace = '{LIVE_NAMESPACE}'")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Kafka records awaiting ingestion."""
    return read_input(spark, data_dir, "wire_records")


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored operational metrics."""
    return read_input(spark, data_dir, "metric_samples")
