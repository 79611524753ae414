"""Size checks that detect data skew and decide whether a single task can process a group.

Two session settings control the thresholds:

- `spark.ringside.smallInputBytes`: input up to this size is smaller than a typical partition,
  so it needs no skew handling.
- `spark.ringside.maxGroupRows`: a group with more rows is heavy (skewed) and is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.sources.scratch import stage

SMALL_INPUT_SETTING = "spark.ringside.smallInputBytes"
MAX_GROUP_SETTING = "spark.ringside.maxGroupRows"
DEFAULT_SMALL_INPUT_BYTES = 32 * 1024 * 1024
DEFAULT_MAX_GROUP_ROWS = 100_000

FULL_TASK_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 512 * 1024
_FILES_PER_SMALL_INPUT = DEFAULT_SMALL_INPUT_BYTES // _MIN_TASK_BYTES

Transform = Callable[[DataFrame], DataFrame]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of `df` without running a job. Spark treats unknown sizes as huge."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def _small_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)))


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated input size of `df` is within the small-input threshold."""
    return estimate_input_bytes(df) <= _small_input_bytes(df.sparkSession)


def can_write_without_shuffle(df: DataFrame, num_dirs: int) -> bool:
    """Return whether each task scanning `df` has enough data for a file in each of `num_dirs` partition directories.

    If so, no shuffle is needed to avoid small files.
    """
    spark = df.sparkSession
    task_bytes = min(
        estimate_input_bytes(df) / spark.sparkContext.defaultParallelism,
        FULL_TASK_BYTES,
    )
    return (
        not is_small(df)
        and task_bytes / num_dirs >= _small_input_bytes(spark) / _FILES_PER_SMALL_INPUT
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def estimate_task_count(df: DataFrame, share: float = 1) -> int:
    """Estimate the task count for the fraction `share` of `df`: one per core it can utilize, more if very large."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df) * share
    usable_cores = min(
        input_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    full_size_tasks = min(
        input_bytes // FULL_TASK_BYTES,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return int(max(1, usable_cores, full_size_tasks))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to parallelize expensive parsing. Large inputs have enough splits and are unchanged."""
    num_partitions = (
        estimate_task_count(df) if not df.isStreaming and is_small(df) else 1
    )
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


def group_key(keys: Sequence[str], name: str = "_group") -> Column:
    """Combine `keys` into a struct join key that is null-safe, like grouping. With no keys, the struct is constant."""
    return F.struct(*(keys or [F.lit(True).alias("whole")])).alias(name)


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    light: Transform,
    heavy: Transform,
    weight: Column | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Apply `heavy` to the groups whose total `weight` exceeds `limit` and `light` to the others.

    By default each row has weight 1 and the limit comes from the session config. An explicit limit is
    checked even on small input. With no keys, all rows form one heavy group.

    Only the weights are computed eagerly and only heavy groups are materialized. Light groups stay
    lazy, so later filters can still be pushed down to their scan.
    """
    if not keys:
        return heavy(stage(df))
    if limit is None and is_small(df):
        return light(df)
    limit = limit or max_group_rows(df.sparkSession)
    weights_df = df.groupBy(*keys).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("_weight")
    )
    heavy_keys_df = stage(
        weights_df.filter(F.col("_weight") > limit).select(group_key(keys))
    )
    if heavy_keys_df.isEmpty():
        return light(df)
    keyed_df = df.select("*", group_key(keys))
    light_df, heavy_df = (
        keyed_df.join(heavy_keys_df, "_group", how).drop("_group")
        for how in ("anti", "semi")
    )
    return light(light_df).unionByName(heavy(stage(heavy_df)))
