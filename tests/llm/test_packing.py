"""Tests for the configuration linear program (LP) and the sequence packing based on it."""

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringside.llm import bpe, queries
from ringside.llm.configuration_lp import (
    find_best_configurations,
    best_fit,
    plan_sequences,
    solve,
)
from ringside.llm.corpus import PACKING_TOKENIZER
from ringside.llm.packing import cut, pack, assemble_sequences
from tests.support.compare import collect_sorted_tuples


def ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def assert_packed_without_gaps(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(num_tokens <= capacity for num_tokens in sequence_lengths.values())
    return len(sequence_lengths)


def test_knapsack_finds_optimal_configuration_for_each_length():
    histogram = {2: 3, 3: 1, 5: 2, 7: 4}
    prices = np.random.default_rng(0).random(18)
    count_combinations = itertools.product(
        *(range(count + 1) for count in histogram.values())
    )
    candidates = [
        dict(zip(histogram, copies, strict=True)) for copies in count_combinations
    ]
    for length, configuration in zip(
        histogram, find_best_configurations(prices, histogram, 17), strict=True
    ):
        feasible = (
            candidate
            for candidate in candidates
            if length + sum(size * copies for size, copies in candidate.items()) <= 17
        )
        best_value = prices[length] + max(
            sum(prices[size] * copies for size, copies in candidate.items())
            for candidate in feasible
        )
        assert sum(
            prices[size] * copies for size, copies in configuration
        ) == pytest.approx(best_value)


def test_lp_finds_perfect_packing_missed_by_best_fit_decreasing():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(best_fit({}, histogram, 100).values()) == 11_000
    assert sum(solve(histogram, 100).values()) == pytest.approx(9000, rel=0.002)
    assert sum(plan_sequences(histogram, 100).values()) <= 9002


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 256), (1, 12), (60, 130), (100, 200), (129, 256)]
)
@pytest.mark.parametrize("most", [2, 10**10])
def test_plan_covers_histogram_exactly_and_is_within_tolerance_of_best_fit(
    shortest, longest, most
):
    rng = random.Random(longest)
    histogram = {
        length: rng.randint(1, most) for length in range(shortest, longest + 1)
    }
    plan = plan_sequences(histogram, 256)
    planned_counts = Counter()
    for configuration, count in plan.items():
        assert sum(length * copies for length, copies in configuration) <= 256
        planned_counts.update(
            {length: copies * count for length, copies in configuration}
        )
    assert planned_counts == histogram
    assert sum(plan.values()) <= 1.0005 * sum(best_fit({}, histogram, 256).values())


def test_splits_only_long_documents_and_puts_remainder_first(spark):
    docs = [
        (1, None),
        (2, ids([7, 8, 9])),
        (3, ids(range(10, 14))),
        (None, ids(range(20, 27))),
    ]
    encoded_df = spark.createDataFrame(docs, "doc_id long, ids binary").withColumn(
        "end", F.lit("clashes")
    )
    assert collect_sorted_tuples(cut(encoded_df, 4, end_id=2)) == [
        (None, 0, 0, 4, ids([20, 21, 22, 23])),
        (None, 1, 4, 4, ids([24, 25, 26, 2])),
        (1, 0, 0, 1, ids([2])),
        (2, 0, 0, 4, ids([7, 8, 9, 2])),
        (3, 0, 0, 1, ids([10])),
        (3, 1, 1, 4, ids([11, 12, 13, 2])),
    ]
    assert collect_sorted_tuples(cut(encoded_df.filter("doc_id = 1"), 4)) == []


def test_packs_all_duplicate_rows_with_skewed_lengths_and_preserves_columns(
    documents, any_size
):
    rows = [(None, "xxx")] * 200 + [
        (doc_id, "x" * (doc_id % 10 + 1)) for doc_id in range(100)
    ]
    pieces_df = documents(rows, any_size).withColumn("length", F.length("text"))
    packed_df = pack(pieces_df, 10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert Counter(
        collect_sorted_tuples(packed_df, "doc_id", "text", "rank")
    ) == Counter((*row, "rank") for row in rows)
    assert assert_packed_without_gaps(packed_df, 10) <= sum(
        best_fit({}, Counter(len(text) for _, text in rows), 10).values()
    )


def test_assembled_sequences_contain_every_piece_at_its_offset(spark):
    docs = [
        (doc_id, ids(range(100 * doc_id, 100 * doc_id + doc_id)))
        for doc_id in range(20)
    ]
    packed_df = pack(
        cut(spark.createDataFrame(docs, "doc_id long, ids binary"), 8, end_id=2), 8
    )
    sequences_by_id = {
        sequence_id: fields
        for sequence_id, *fields in collect_sorted_tuples(assemble_sequences(packed_df))
    }
    for sequence_id, offset, piece_ids in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences_by_id[sequence_id][0][4 * offset :].startswith(piece_ids)
        assert offset in sequences_by_id[sequence_id][1]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(spark.createDataFrame([(length,)], "length long"), 8)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            pack(cut(spark.createDataFrame([], "doc_id long, ids binary"), 8), 8)
        )
        == []
    )


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, sample_rows
):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path(PACKING_TOKENIZER))
    expected = []
    for row in sample_rows("documents"):
        tokens = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        bounds = [0, *sorted(range(len(tokens), 0, -1024))]
        for piece_index, (start, end) in enumerate(itertools.pairwise(bounds)):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids(tokens[start:end])),
                )
            )
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert assert_packed_without_gaps(packed_df, 1024) <= 1.005 * math.ceil(
        sum(row[3] for row in expected) / 1024
    )
