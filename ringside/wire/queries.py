"""Predefined queries over the broker records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringside.schemas import OFFSET_KEY
from ringside.sources.inputs import read_records
from ringside.wire.decode import decode, deduplicate_records


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, decoded records with their namespace and, where plausible, their event time."""
    return decode(deduplicate_records(read_records(spark, data_dir)))
