"""Quantiles for groups of any size: exact with interpolation, or approximate using sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.operators.grouping import union_all
from ringside.operators.running import RunningAggregate, running_in_slices
from ringside.operators.skew import apply_by_group_size, group_key
from ringside.sources.scratch import stage

# A KLL sketch of this size has a normalized rank error below 0.05% at 99% confidence.
SKETCH_SIZE = 8_192
SKETCHED_PERCENTILES = (50, 95, 99)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    *measures: Column,
    pools: Mapping[str, str],
    quantile: float = 0.95,
) -> DataFrame:
    """Group by `keys` and compute `measures`, plus an exact quantile for each entry of `pools`.

    `pools` maps output names to numeric or numeric array columns. Each result is taken from the
    group's sorted values, including duplicates, at zero-based position `quantile * (n - 1)` with
    linear interpolation. It is null if there are no values. Light groups are sorted in memory,
    and heavy groups are ranked across tasks.
    """
    dtypes = dict(df.dtypes)
    arrays = {
        name: (
            F.col(source)
            if dtypes[source].startswith("array")
            else F.when(F.isnotnull(source), F.array(source))
        )
        for name, source in pools.items()
    }
    return apply_by_group_size(
        df,
        keys,
        light=lambda light_df: _quantiles_by_sorting(
            light_df, keys, measures, arrays, quantile
        ),
        heavy=lambda heavy_df: _quantiles_by_ranking(
            heavy_df, keys, measures, arrays, quantile
        ),
        weight=sum(F.zeroifnull(F.array_size(values)) for values in arrays.values()),
    )


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - F.floor(position))
    )


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    pools: Mapping[str, Column],
    quantile: float,
) -> DataFrame:
    def compute_quantile(array_col: str) -> Column:
        position = quantile * (F.size(array_col) - 1)
        lower, upper = (
            F.get(array_col, round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return _interpolate(lower, upper, position)

    sorted_arrays = (
        F.sort_array(F.flatten(F.collect_list(values))).alias(name)
        for name, values in pools.items()
    )
    return (
        df.groupBy(*keys)
        .agg(*measures, *sorted_arrays)
        .withColumns({name: compute_quantile(name) for name in pools})
    )


def _quantiles_by_ranking(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    pools: Mapping[str, Column],
    quantile: float,
) -> DataFrame:
    """Use cumulative value counts to find the two values around the quantile position, then interpolate."""
    group_col = group_key(keys, "_owner")
    pool_keys = ["_owner", "_pool"]
    values = union_all(
        df.select(
            group_col, F.lit(name).alias("_pool"), F.explode(column).alias("_value")
        )
        for name, column in pools.items()
    )
    counts = stage(
        values.groupBy(*pool_keys, "_value").agg(F.count("*").alias("_copies"))
    )
    positions = stage(
        counts.groupBy(*pool_keys).agg(
            (quantile * (F.sum("_copies") - 1)).alias("_position")
        )
    )
    quantiles_df = (
        running_in_slices(
            counts,
            pool_keys,
            ["_value"],
            {"_reached": RunningAggregate("sum", "_copies")},
        )
        .join(positions, pool_keys)
        .filter("_reached > floor(_position) AND _reached - _copies <= ceil(_position)")
        .groupBy("_owner")
        .pivot("_pool", list(pools))
        .agg(_interpolate(F.min("_value"), F.max("_value"), F.max("_position")))
    )
    measures_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *measures)
        .select("*", group_col)
    )
    return measures_df.join(quantiles_df, "_owner", "left").drop("_owner", "_rows")


def sketched_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, unit: str, count: str
) -> DataFrame:
    """Compute the exact non-null `count` and approximate `p50_<unit>`, `p95_<unit>` and `p99_<unit>` per group.

    Sketches are merged in two stages, so even a global aggregation does not send one sketch per input split
    to a single task. Groups with only null values are omitted.
    """
    salt = F.spark_partition_id() % int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    values = df.select(
        *keys, F.col(value_col).cast("double").alias("_value"), salt.alias("_lane")
    )
    salted_groups = values.filter("_value IS NOT NULL").groupBy(*keys, "_lane")
    sketches = salted_groups.agg(
        F.kll_sketch_agg_double("_value", SKETCH_SIZE).alias("_sketch")
    )
    merged_df = sketches.groupBy(*keys).agg(
        F.kll_merge_agg_double("_sketch", SKETCH_SIZE).alias("_sketch")
    )
    estimates = (
        F.kll_sketch_get_quantile_double("_sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}_{unit}"
        )
        for percentile in SKETCHED_PERCENTILES
    )
    return merged_df.select(
        *keys, F.kll_sketch_get_n_double("_sketch").alias(count), *estimates
    )
