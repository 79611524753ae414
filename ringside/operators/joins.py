"""Joins between a large table and a much smaller set of keys.

Only size-bounded bitmaps get a broadcast hint. Otherwise Spark either broadcasts based on the size
statistics of the smaller side, or shuffles and splits hot keys adaptively.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.operators.grouping import union_all
from ringside.operators.skew import estimate_input_bytes, is_small
from ringside.sources.scratch import stage

ROW_ID = "_row"

_SLOTS = 2**16
_MAX_BROADCAST_WORDS = 2**20


class KeyFilter(NamedTuple):
    """A size-bounded predicate over any number of lookup keys that can be pushed down to the Parquet scan.

    Keys are hashed into a fixed number of slots. Keys without a collision go into an IN list, and one range covers
    the rest. `condition` therefore matches every lookup key, and `is_exact` is true if no range was needed.
    """

    condition: Column
    is_exact: bool
    buckets: list[int]

    @classmethod
    def of(
        cls, lookup_df: DataFrame, key: str, bucket: Column | None = None
    ) -> KeyFilter:
        """Build a filter on column `key`. `bucket` maps a key to its partition; `buckets` then lists those to read."""
        keys = lookup_df.select(key).dropna()
        slots = keys.groupBy(F.pmod(F.hash(key), F.lit(_SLOTS))).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        buckets = keys.select(
            (F.lit(0) if bucket is None else bucket).alias("bucket")
        ).distinct()
        has_collision = F.col("low") != F.col("high")
        summary_df = union_all(
            [slots.select("low", "high"), buckets.filter(F.lit(bucket is not None))]
        ).select(
            F.collect_list(F.when(~has_collision, F.col("low"))).alias("alone"),
            F.min(F.when(has_collision, F.col("low"))).alias("low"),
            F.max(F.when(has_collision, F.col("high"))).alias("high"),
            F.collect_list("bucket").alias("buckets"),
        )
        keys_outside_range = F.expr(
            "filter(alone, one -> (one BETWEEN low AND high) IS NOT TRUE)"
        )
        exact_keys, low, high, partitions = (
            summary_df.withColumn("alone", keys_outside_range)
            .toArrow()
            .to_pylist()[0]
            .values()
        )
        in_predicate = F.col(key).isin(exact_keys)
        return cls(
            (
                in_predicate
                if low is None
                else in_predicate | F.col(key).between(low, high)
            ),
            low is None,
            partitions,
        )


def in_runs(runs_df: DataFrame) -> Column:
    """Return a predicate that matches rows whose `run_id` is in `runs_df`."""
    key_filter = KeyFilter.of(runs_df, "run_id")
    if key_filter.is_exact:
        return key_filter.condition
    return key_filter.condition & F.col("run_id").isin(
        stage(runs_df.select("run_id").dropna().distinct())
    )


def prune_to_runs(rows: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Push down a filter so the scan of `rows` skips data that cannot contain any run in `runs_df`.

    This only reduces I/O. Rows from other runs may remain, so a join must follow.
    """
    if "run_id" not in runs_df.columns or is_small(rows):
        return rows
    return rows.filter(KeyFilter.of(runs_df, "run_id").condition)


def matching(rows: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Semi-join `rows` on `keys` to `lookup_df`, which is read twice and should be cheap to read."""
    lookup_df = lookup_df.select(*keys)
    return prune_to_runs(rows, lookup_df).join(lookup_df, keys, "semi")


def lookup_stored_keys(
    stored: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame:
    """Return `keys` from `stored`, including at least those that also occur in `rows`.

    A large table is filtered to the matching keys, so a small batch scans it but never shuffles it.
    """
    stored_keys = stored.select(*keys)
    return stored_keys if is_small(stored_keys) else matching(stored_keys, rows, keys)


def measured(rows: DataFrame, against: DataFrame | None = None) -> DataFrame:
    """Materialize `rows` for a join, unless the other side `against` (or `rows` itself, if omitted) is small.

    This gives Spark accurate size statistics. Spark also splits a skewed join key only if both sides come
    directly from a shuffle, which is not true of an aggregation result until it has been materialized.
    """
    return rows if is_small(rows if against is None else against) else stage(rows)


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a computed `lookup_df` to `rows`, a large input that may be skewed on the join key."""
    return rows.join(measured(lookup_df, against=rows), keys, how)


def broadcast_bitmap_if_small(bitmap_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged bitmap if its word count is within the limit."""
    # Rows are distinct, so each takes at least a byte and the count can be skipped for a small file.
    can_broadcast = (
        estimate_input_bytes(bitmap_df) <= _MAX_BROADCAST_WORDS
        or bitmap_df.count() <= _MAX_BROADCAST_WORDS
    )
    return F.broadcast(bitmap_df) if can_broadcast else bitmap_df


def filter_by_row_ids(
    rows: DataFrame, selected_df: DataFrame, *flags: str
) -> DataFrame:
    """Return the staged `rows` whose `ROW_ID` is in `selected_df`, adding the boolean `flags` from `selected_df`.

    Row IDs should be mostly consecutive. The selection then packs into one bit per row, and can still
    be broadcast at sizes where a list of keys would force a shuffle of the wide `rows`.
    """
    word_index = F.shiftright(ROW_ID, 6)
    bit_mask = F.expr(f"shiftleft(1L, int({ROW_ID} & 63))")
    flag_masks = (
        F.bit_or(F.when(F.col(name), bit_mask).otherwise(0)).alias(name)
        for name in flags
    )
    bitmap_df = stage(
        selected_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_chosen"), *flag_masks
        )
    )

    def is_set(mask_col: str) -> Column:
        return F.col(mask_col).bitwiseAND(bit_mask) != 0

    joined_df = rows.join(
        broadcast_bitmap_if_small(bitmap_df),
        (word_index == F.col("_word")) & is_set("_chosen"),
        "inner" if flags else "semi",
    )
    return joined_df.select(
        *rows.columns, *(is_set(name).alias(name) for name in flags)
    )
