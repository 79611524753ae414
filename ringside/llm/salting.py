"""Salted joins and ranking for heavily skewed keys.

The rows of each key are spread across as many salt buckets as there are shuffle partitions. Only one row
per bucket is ever shuffled by the unsalted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.tasks import get_shuffle_partitions


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(df.sparkSession))),
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Join `df` to `lookup_df` on a salted `key`. `lookup_df` must have exactly one row per key value in `df`."""
    salted_df = _with_salt(df, salt_cols)
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"]).drop("_salt")


def with_salted_rank(df: DataFrame, key: str, id_cols: Sequence[str]) -> DataFrame:
    """Add `rank`, a zero-based row number within each `key`. The order is arbitrary but determined by `id_cols`."""
    salted_df = _with_salt(df, id_cols)
    counts_df = salted_df.groupBy(key, "_salt").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy(key).orderBy("_salt")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*id_cols)) - 1
    )
    joined_df = salted_df.join(
        counts_df.select(key, "_salt", bucket_offset.alias("_before")), [key, "_salt"]
    )
    return joined_df.withColumn("rank", F.col("_before") + rank_in_bucket).drop(
        "_salt", "_before"
    )
