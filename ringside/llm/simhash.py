"""Near-duplicate document detection using SimHash over word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.components import connected_components
from ringside.llm.gray_index import find_near_duplicate_edges
from ringside.llm.salting import salted_lookup_join
from ringside.llm.tasks import apply_bytes_udf
from ringside.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of `text` as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `id_col`, `fingerprint` (long) and `component_id` for every row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id` is the smallest id
    in the connected component. Null and empty texts have fingerprint 0 and are linked like any other. Rows with null
    or duplicate ids are all returned; `component_id` is null only if every id in the component is null.
    """
    hashed_df = _compute_fingerprints(df, id_col, text_col, shingle_words)
    joined_df = salted_lookup_join(
        hashed_df,
        _find_component_representatives(hashed_df, max_distance),
        "fingerprint",
        ["row"],
    )
    return joined_df.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per `near_duplicate_groups` component, preserving all columns."""
    hashed_df = _compute_fingerprints(
        df, id_col, text_col, shingle_words, F.struct("*").alias("whole")
    )
    representatives_df = (
        _find_component_representatives(hashed_df, max_distance)
        .select("first.row")
        .distinct()
    )
    return hashed_df.join(representatives_df, "row", "semi").select("whole.*")


def _compute_fingerprints(
    df: DataFrame, id_col: str, text_col: str, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    simhash = apply_bytes_udf(
        df, text_col, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    hashed_df = df.select(
        F.col(id_col).alias("id"), simhash.alias("fingerprint"), *extra_cols
    )
    return stage(
        hashed_df.withColumn("row", F.monotonically_increasing_id()),
        bulky=bool(extra_cols),
    )


def _find_component_representatives(
    hashed_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to its component's `first` row. Exact duplicates are removed before indexing."""
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    distinct_df = stage(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    labels_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked_df = stage(distinct_df.join(labels_df, "fingerprint"))
    first_rows_df = linked_df.groupBy("label").agg(F.min("own").alias("first"))
    mapping_df = salted_lookup_join(
        linked_df, first_rows_df, "label", ["fingerprint"]
    ).select("fingerprint", "first")
    representative = F.coalesce("first", "own").alias("first")
    return distinct_df.join(mapping_df, "fingerprint", "left").select(
        "fingerprint", representative
    )
