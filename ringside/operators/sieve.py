"""Joins and deduplication for large tables with few matching keys, shuffling only the candidate rows.

A size-bounded Bloom filter excludes rows that cannot match. The remaining rows are compared by key,
so results are exact regardless of the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.operators.grouping import first_per_key
from ringside.operators.skew import is_small
from ringside.sources.scratch import stage

MAX_WORDS = 2**21

# With four bits set per key, the false positive rate is about 0.5%.
_KEYS_PER_WORD = 4
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in range(0, 24, 6)
)


def _hash(keys: Sequence[str], reference_df: DataFrame) -> Column:
    """Hash `keys` cast to their types in `reference_df`, since equal numbers of different types hash differently."""
    return F.xxhash64(
        *(F.col(name).try_cast(reference_df.schema[name].dataType) for name in keys)
    ).alias("_hash")


def _split(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on `keys`, using a Bloom filter of `hashes`."""
    num_words = min(hashes.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = F.pmod(F.shiftright("_hash", 24), F.lit(num_words))
    bit_mask = F.expr(_BLOOM_MASK_EXPR)
    bloom_filter = F.broadcast(
        stage(
            hashes.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    hashed_df = rows.select("*", _hash(keys, rows))
    return hashed_df.join(bloom_filter, might_contain, "semi").drop(
        "_hash"
    ), hashed_df.join(bloom_filter, might_contain, "anti").drop("_hash")


def apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `rows` to those whose `keys` may occur in `lookup_df`, which should be cheap to read.

    The result can contain false positives, so a join must follow.
    """
    return (
        rows
        if is_small(rows)
        else _split(rows, keys, lookup_df.select(_hash(keys, rows)))[0]
    )


def bloom_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an `inner` or `semi` join of tables with few `keys` in common. `other_df` should be cheap to read."""

    def prefilter(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return (
            df
            if is_small(df)
            else stage(apply_bloom_filter(df, lookup_df, keys), bulky=True)
        )

    candidates_df = prefilter(rows, lookup_df=other_df)
    return candidates_df.join(
        prefilter(other_df, lookup_df=candidates_df), list(keys), how
    )


def drop_sparse_duplicates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, optimized for `rows` that are cheap to read and have few duplicate keys."""
    if is_small(rows):
        return first_per_key(rows, keys, order)
    duplicate_hashes = stage(
        rows.groupBy(_hash(keys, rows)).count().filter("count > 1").drop("count")
    )
    if duplicate_hashes.isEmpty():
        return rows
    candidates_df, unique_df = _split(rows, keys, duplicate_hashes)
    return unique_df.unionByName(
        stage(first_per_key(candidates_df, keys, order), bulky=True)
    )
