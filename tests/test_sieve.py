"""Tests for joins and deduplication with Bloom filter prefiltering."""

from hashlib import sha256

import pytest

from ringside.operators import sieve
from ringside.operators.grouping import first_per_key
from ringside.sources.inputs import read_records
from ringside.sources.scratch import stage
from tests.support.compare import assert_same_rows
from tests.support.telemetry import at, event, facts, record


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_results_are_exact_regardless_of_bloom_filter_saturation(
    as_if_large, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    spark = as_if_large()
    df = stage(spark.range(3000).selectExpr("nullif(id % 2800, 7) AS key", "id"))
    other_df = stage(
        spark.range(500).selectExpr(
            "int(nullif(id * 11 % 4400, 0)) AS key", "id AS other"
        )
    )
    for how in ("inner", "semi"):
        assert_same_rows(
            sieve.bloom_join(df, other_df, ["key"], how), df.join(other_df, "key", how)
        )
    assert_same_rows(
        sieve.drop_sparse_duplicates(df, ["key"], ["id"]),
        first_per_key(df, ["key"], ["id"]),
    )
