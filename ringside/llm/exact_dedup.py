"""Exact deduplication using Grace hash partitioning.

Records are hashed into buckets and spilled to the shared directory. Each bucket that fits in memory is deduplicated
with an open-addressing hash table that compares full texts, so hash collisions cannot merge distinct texts.
Oversized buckets are repartitioned with a new hash until they all fit.

Rehashing cannot resolve skew from a heavily duplicated text. Before each spill, every task therefore pre-aggregates
its records in memory-bounded chunks, and passes on only one representative per duplicate group, with a count.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.tasks import (
    Batches,
    prepare,
    runs,
    get_shuffle_partitions,
    to_utf8_bytes,
)
from ringside.sources.scratch import stage

MAX_HASH_TABLE_BYTES = 16 * 1024 * 1024
_RECORD_OVERHEAD_BYTES = 100
_BUCKETS_PER_TASK = 8


class _SpillLevel(NamedTuple):
    """The records spilled by one pass, and the results for representatives whose bucket fit in memory."""

    spilled: DataFrame
    settled: DataFrame


def group_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    table_bytes: int = MAX_HASH_TABLE_BYTES,
) -> DataFrame:
    """Return each row's `id_col` and `kept` flag, with its group's `keep_id`, `group_size` and `text_sha256`.

    Rows are grouped by identical text, treating null as empty. Exactly one row per group is kept: the one
    with the largest id, with null ids ranked lowest. Repeated rows are all counted and returned.
    Each hash table holds about `table_bytes` of text, but always fits two texts regardless of their length.
    """
    result_df = None
    for level in reversed(
        _build_grace_hash_levels(docs_df, id_col, text_col, F.lit(True), table_bytes)
    ):
        representatives_df = level.settled.select(
            "record", "leader", "keep_id", "copies", F.sha2("text", 256).alias("sha256")
        )
        representatives_df = (
            representatives_df
            if result_df is None
            else representatives_df.unionByName(result_df.drop("id"))
        )
        # A representative covers at most one hash table's worth of records, so this join has no hot key.
        members_df = level.spilled.select("id", "record", F.col("leader").alias("via"))
        result_df = members_df.join(
            representatives_df.withColumnRenamed("record", "via"), "via"
        ).drop("via")
    return result_df.select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("record") == F.col("leader")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    table_bytes: int = MAX_HASH_TABLE_BYTES,
) -> DataFrame:
    """Return the rows that `group_exact_duplicates` marks as kept, with all columns unchanged."""
    # Avoid shuffling the text twice: the payload keeps only a placeholder that distinguishes null from empty.
    payload = F.struct("*").withField(text_col, F.substring(text_col, 1, 0))
    levels = _build_grace_hash_levels(docs_df, id_col, text_col, payload, table_bytes)
    resolved_df = reduce(DataFrame.unionByName, (level.settled for level in levels))
    text = F.concat(F.col("rest")[text_col], F.col("text").cast("string"))
    return (
        resolved_df.filter("record = leader")
        .select(F.col("rest").withField(text_col, text).alias("row"))
        .select("row.*")
    )


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> list[int]:
    """Return the index of each value's first occurrence, using linear probing with a load factor below 0.5."""
    capacity = 2 << len(contents).bit_length()
    slots, first_indices = [-1] * capacity, []
    for index, (content, hash_value) in enumerate(zip(contents, hashes, strict=True)):
        # Use the high bits: the low bits determined the bucket, so they vary little within it.
        slot = (hash_value >> 32) % capacity
        while (stored_index := slots[slot]) >= 0 and not (
            hashes[stored_index] == hash_value and contents[stored_index] == content
        ):
            slot = (slot + 1) % capacity
        if stored_index < 0:
            stored_index = slots[slot] = index
        first_indices.append(stored_index)
    return first_indices


def _assign_representatives(records: pa.Table) -> pa.Table:
    """Assign each record its duplicate group's representative (the record with the largest id) and total count."""
    records = records.take(
        pc.sort_indices(records, [("id", "descending"), ("record", "ascending")])
    )
    first_indices = np.array(
        find_first_occurrences(records["text"].to_pylist(), records["hash"].to_pylist())
    )
    group_sizes = np.bincount(first_indices, records["copies"].to_numpy()).astype(
        np.int64
    )[first_indices]
    updates = {
        "leader": records["record"].take(first_indices),
        "keep_id": records["id"].take(first_indices),
        "copies": group_sizes,
    }
    return pa.table(
        {name: updates.get(name, records[name]) for name in records.schema.names}
    )


def _build_grace_hash_levels(
    docs_df: DataFrame, id_col: str, text_col: str, payload: Column, table_bytes: int
) -> list[_SpillLevel]:
    def pre_aggregate(batches: Batches) -> Batches:
        for chunk in runs(batches, table_bytes, "weight"):
            yield from _assign_representatives(chunk).to_batches()

    prepare(docs_df.sparkSession)
    records_df = docs_df.select(
        F.col(id_col).alias("id"),
        to_utf8_bytes(text_col).alias("text"),
        payload.alias("rest"),
    ).withColumns(
        {
            # These ids are nondeterministic, so they are only relied on once the spill has materialized them.
            "record": F.monotonically_increasing_id(),
            "leader": F.lit(None).cast("long"),
            "keep_id": F.col("id"),
            "copies": F.lit(1).cast("long"),
            "weight": F.least(
                F.octet_length("text").cast("long") + _RECORD_OVERHEAD_BYTES,
                F.lit(table_bytes // 2),
            ),
        }
    )
    levels = []
    for depth in itertools.count():
        hashed_df = records_df.withColumn("hash", F.xxhash64(F.lit(depth), "text"))
        is_representative = F.col("record") == F.col("leader")
        pre_aggregated_df = hashed_df.mapInArrow(pre_aggregate, hashed_df.schema)
        representative_only_cols = {
            name: F.when(is_representative, F.col(name)) for name in ("text", "rest")
        }
        spilled_df = stage(
            pre_aggregated_df.withColumns(representative_only_cols), bulky=True
        )

        min_buckets = math.ceil(
            2 * _total_weight(spilled_df.filter(is_representative)) / table_bytes
        )
        num_buckets = max(
            min_buckets,
            _BUCKETS_PER_TASK * get_shuffle_partitions(docs_df.sparkSession),
        )
        representatives_df = spilled_df.filter(is_representative).withColumn(
            "bucket", F.pmod("hash", F.lit(num_buckets))
        )
        bucket_sizes_df = representatives_df.groupBy("bucket").agg(
            F.sum("weight").alias("weight")
        )
        oversized_buckets_df = stage(
            bucket_sizes_df.filter(F.col("weight") > table_bytes)
        )
        overflow_bytes = _total_weight(oversized_buckets_df)

        within_limit_df = (
            representatives_df.join(oversized_buckets_df, "bucket", "anti")
            if overflow_bytes
            else representatives_df
        )
        levels.append(
            _SpillLevel(
                spilled_df,
                within_limit_df.groupBy("bucket").applyInArrow(
                    _assign_representatives, within_limit_df.schema
                ),
            )
        )
        if not overflow_bytes:
            return levels
        num_partitions = math.ceil(overflow_bytes / (_BUCKETS_PER_TASK * table_bytes))
        overflow_df = representatives_df.join(
            oversized_buckets_df, "bucket", "semi"
        ).drop("bucket")
        records_df = overflow_df.repartition(num_partitions).sortWithinPartitions(
            "hash"
        )


def _total_weight(df: DataFrame) -> int:
    return df.agg(F.sum("weight")).first()[0] or 0
