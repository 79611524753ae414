"""Tests for Grace hash deduplication, using a plain group-by as the reference."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ringside.llm import exact_dedup, queries
from ringside.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    find_first_occurrences,
)
from ringside.llm.reference_sql import EXACT_DUPLICATES
from tests.llm.conftest import EDGE_CASE_ROWS, prose
from tests.support.compare import assert_same_rows, collect_sorted_tuples

# A third of the rows share one text; the rest form duplicate pairs.
SKEWED_DUPLICATE_ROWS = [
    (doc_id, prose(-1 if doc_id % 3 == 0 else doc_id // 3, 30))
    for doc_id in range(1200)
]


def test_hash_table_resolves_collisions_by_content():
    contents = [b"ab", b"", b"abc", b"ab", b"aB", b""]
    assert find_first_occurrences(contents, [-1] * len(contents)) == [0, 1, 2, 0, 4, 1]


@pytest.mark.parametrize("table_bytes", [4000, exact_dedup.MAX_HASH_TABLE_BYTES])
def test_groups_are_independent_of_bucket_overflow(documents, as_if_large, table_bytes):
    ids_by_text = defaultdict(list)
    for doc_id, text in SKEWED_DUPLICATE_ROWS:
        ids_by_text[text].append(doc_id)
    assert collect_sorted_tuples(
        group_exact_duplicates(
            documents(SKEWED_DUPLICATE_ROWS, as_if_large()), table_bytes=table_bytes
        )
    ) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_skewed_buckets_are_repartitioned_until_they_fit_the_hash_table(
    documents, as_if_large
):
    levels = exact_dedup._build_grace_hash_levels(
        documents(SKEWED_DUPLICATE_ROWS, as_if_large()),
        "doc_id",
        "text",
        F.lit(True),
        4000,
    )
    assert len(levels) > 1
    for level in levels:
        assert all(
            weight <= 4000
            for _, weight in collect_sorted_tuples(
                level.settled.groupBy("bucket").sum("weight")
            )
        )


def test_groups_duplicates_that_each_exceed_the_hash_table_size(documents):
    groups_df = group_exact_duplicates(
        documents((doc_id, "long " * 500) for doc_id in range(5)), table_bytes=100
    )
    assert collect_sorted_tuples(groups_df, "keep_id", "group_size") == [(4, 5)] * 5


def test_counts_all_edge_case_rows_and_keeps_one_per_group(documents):
    assert Counter(
        collect_sorted_tuples(
            group_exact_duplicates(documents(EDGE_CASE_ROWS)).drop("text_sha256")
        )
    ) == Counter(
        [
            *[
                (1, 2, 2, False),
                (2, 2, 2, True),
                (3, 3, 1, True),
                (4, 5, 3, False),
                (4, 5, 3, False),
                (5, 5, 3, True),
            ],
            *[
                (5, 5, 2, True),
                (None, 5, 2, False),
                (None, None, 1, True),
                (6, 6, 1, True),
            ],
        ]
    )


def test_dedup_preserves_retained_rows_and_is_case_and_whitespace_sensitive(documents):
    expected_rows = [
        (2, None, "de"),
        (3, "Text", None),
        (4, "text", "en"),
        (5, "text ", "fr"),
    ]
    assert_same_rows(
        drop_exact_duplicates(
            documents([(1, "", "en"), expected_rows[2], *expected_rows])
        ),
        documents(expected_rows),
    )


def test_empty_input_returns_no_rows(documents):
    assert collect_sorted_tuples(group_exact_duplicates(documents([]))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            queries.exact_duplicates(spark, sample_dir),
            connection.sql(EXACT_DUPLICATES).to_arrow_table(),
        )
