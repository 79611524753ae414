"""Aggregation helpers. All use partial aggregation, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions import ColumnOrName
from ringside.functions.time import EPOCH
from ringside.schemas import RUN_KEY


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in ascending `order`."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    # Spark sorts by the keys here and compares the leading one fastest, so put the most selective (last) key first.
    deduplicated_df = df.groupBy(*reversed(keys)).agg(
        F.min_by(payload, F.struct(*order)).alias("_first")
    )
    return deduplicated_df.select(*keys, "_first.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def values_to_df(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Build a single-column DataFrame from a few literal `values`, so that reports can include empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column per key across `dfs`. True flags count as 1, and missing totals are 0.

    This combines measures from tables of different grain in one shuffle, with no risk of join fan-out.
    """
    combined_df = union_all(dfs)
    measure_cols = (name for name in combined_df.columns if name not in keys)
    return combined_df.groupBy(*keys).agg(
        *(
            F.zeroifnull(F.sum(F.col(name).cast("long"))).alias(name)
            for name in measure_cols
        )
    )


def clock(df: DataFrame, column: str, now: datetime | None = None) -> Column:
    """Return the reference time for computing ages: `now` if given, otherwise the maximum of `column` in `df`."""
    return F.lit(now) if now else df.select(F.max(column)).scalar()


def max_timestamp(df: DataFrame, column: ColumnOrName) -> datetime | None:
    """Return the maximum of a timestamp column, or None if `df` is empty."""
    micros = df.select(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def summarize_relations(
    relations: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Return one row per named relation with its `row_count` and, if it has a `run_id` column, its `run_count`."""
    spark = next(iter(relations.values())).sparkSession
    names_with_run_id = [
        name for name, df in relations.items() if "run_id" in df.columns
    ]
    labeled_dfs = (
        df.select(
            F.lit(name).alias(label_col),
            F.lit(True).alias("held"),
            *(RUN_KEY if name in names_with_run_id else ()),
        )
        for name, df in relations.items()
    )
    return (
        union_all([values_to_df(spark, label_col, relations), *labeled_dfs])
        .groupBy(label_col)
        .agg(
            F.count("held").alias("row_count"),
            F.when(
                F.col(label_col).isin(names_with_run_id), F.count_distinct(*RUN_KEY)
            ).alias("run_count"),
        )
    )
