"""Running aggregates, ranks and as-of lookups over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringside.functions import ColumnOrName
from ringside.operators.joins import broadcast_bitmap_if_small
from ringside.operators.skew import apply_by_group_size, group_key
from ringside.sources.scratch import stage

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


class RunningAggregate(NamedTuple):
    """A cumulative aggregate that applies `function` to `value`, ignoring nulls.

    The running `max` of a struct whose first field is the sort key is the latest such struct.
    Callers use this to look up a previous or as-of value.
    """

    function: Literal["sum", "min", "max"]
    value: ColumnOrName
    include_current: bool = True

    def total(self) -> Column:
        return _AGGREGATES[self.function](self.value)

    def over(self, window: WindowSpec) -> Column:
        return self.total().over(
            window.rowsBetween(
                Window.unboundedPreceding, 0 if self.include_current else -1
            )
        )

    def combine(self, left: str, right: str) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.function == "sum":
            return F.coalesce(F.col(left) + F.col(right), left, right)
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **totals: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates `totals` per group, in ascending `order`, which must be unique in a group.

    A window function sends a whole group to one task, so it is used only for groups known to be
    light. Heavy groups are range-partitioned into slices that are processed in parallel.
    """
    strategies = (
        partial(strategy, keys=keys, order=order, totals=totals)
        for strategy in (_running_over_window, running_in_slices)
    )
    return apply_by_group_size(rows, keys, *strategies)


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group in ascending `order`."""
    return with_running_aggregates(
        rows, keys, order, rank=RunningAggregate("sum", F.lit(1))
    )


def with_rank_by_serial(
    rows: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    ties: Sequence[ColumnOrName],
) -> DataFrame:
    """Add `rank` by the integer `sequence_col`, with `ties` as tiebreakers, for wide `rows` that can be read twice.

    Each group's sequence numbers are stored in a bitmap, and a row is ranked by counting the rows before its bit.
    Only rows whose bitmap word contains a duplicate sequence number need to be shuffled and sorted.
    """
    bit_offset = f"int({sequence_col} & 63)"
    block_key = group_key([*keys, "_word"], "_block")
    bucketed_df = rows.withColumn("_word", F.shiftright(sequence_col, 6))
    word_aggs = F.expr(f"bit_or(shiftleft(1L, {bit_offset})) AS _taken"), F.count(
        "*"
    ).alias("_rows")
    bitmap_df = stage(bucketed_df.groupBy(*keys, "_word").agg(*word_aggs))
    offsets_df = with_running_aggregates(
        bitmap_df,
        keys,
        ["_word"],
        _earlier=RunningAggregate("sum", "_rows", include_current=False),
    )
    index_df = stage(
        offsets_df.select(
            block_key,
            "_taken",
            "_earlier",
            F.expr("NOT bit_count(_taken) <=> _rows AS _tied"),
        )
    )

    joined_df = bucketed_df.select("*", block_key).join(
        broadcast_bitmap_if_small(index_df), "_block"
    )
    ranked_df = joined_df.filter("NOT _tied").withColumn(
        "rank", F.expr(f"bit_count(_taken & ~shiftleft(-1L, {bit_offset})) + 1L")
    )
    if not index_df.filter("_tied").isEmpty():
        tied_df = stage(joined_df.filter("_tied"), bulky=True)
        ranked_df = ranked_df.unionByName(
            with_rank(tied_df, [*keys, "_word"], [sequence_col, *ties])
        )
    return ranked_df.select(
        *rows.columns, (F.zeroifnull("_earlier") + F.col("rank")).alias("rank")
    )


def _running_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns({name: agg.over(window) for name, agg in totals.items()})


def running_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates for heavy groups: compute them per slice, then merge in those of preceding slices."""
    slice_keys = ["_group", "_slice"]
    # Range boundaries are sampled, so materialize the slices to give both downstream steps the same ones.
    partitioned_df = rows.repartitionByRange(*keys, *order)
    sliced_df = stage(
        partitioned_df.select(
            "*", group_key(keys), F.spark_partition_id().alias("_slice")
        )
    )

    slice_totals = sliced_df.groupBy(*slice_keys).agg(
        *(agg.total().alias(name) for name, agg in totals.items())
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_totals = slice_totals.select(
        *slice_keys,
        *(
            RunningAggregate(agg.function, name, include_current=False)
            .over(group_window)
            .alias(f"_before_{name}")
            for name, agg in totals.items()
        ),
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    within_slice_df = sliced_df.withColumns(
        {f"_within_{name}": agg.over(slice_window) for name, agg in totals.items()}
    )
    return within_slice_df.join(preceding_totals, slice_keys).select(
        *rows.columns,
        *(
            agg.combine(f"_before_{name}", f"_within_{name}").alias(name)
            for name, agg in totals.items()
        ),
    )


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    span: int,
    **totals: RunningAggregate,
) -> DataFrame:
    """Add the named aggregates `totals` per group over the trailing window `(position - span, position]`.

    Positions must be integers that are unique within a group. They are split into buckets of width `span`, so each
    window is a prefix of the row's bucket plus a suffix of the previous one: one forward and one backward running
    aggregate. Unlike a sliding frame, this takes linear time regardless of the number of rows per window.
    """
    is_original = F.col("_own")
    bucket_keys = [*keys, "_bucket"]
    bucketed_df = (
        rows.withColumn("_own", F.explode(F.lit([True, False])))
        # Place a copy of each row in the next bucket, at the position where it leaves the window.
        .withColumn(
            "_at", F.when(is_original, position).otherwise(position + span)
        ).withColumn("_bucket", F.col("_at") - F.pmod("_at", F.lit(span)))
    )
    prefix_aggs, suffix_aggs = {}, {}
    for name, agg in totals.items():
        value = F.col(agg.value) if isinstance(agg.value, str) else agg.value
        prefix_aggs[f"_start_{name}"] = agg._replace(value=F.when(is_original, value))
        suffix_aggs[f"_end_{name}"] = RunningAggregate(
            agg.function, F.when(~is_original, value)
        )

    def aggregate_both_directions(
        strategy: Callable[..., DataFrame], df: DataFrame
    ) -> DataFrame:
        return strategy(
            strategy(df, bucket_keys, ["_at"], prefix_aggs),
            bucket_keys,
            [F.negate("_at"), ~is_original],
            suffix_aggs,
        )

    strategies = (
        partial(aggregate_both_directions, strategy)
        for strategy in (_running_over_window, running_in_slices)
    )
    combined_cols = (
        agg.combine(f"_start_{name}", f"_end_{name}").alias(name)
        for name, agg in totals.items()
    )
    return (
        apply_by_group_size(bucketed_df, bucket_keys, *strategies)
        .filter(is_original)
        .select(*rows.columns, *combined_cols)
    )
