"""Tests for SimHash fingerprints, the Gray-order index and connected components against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ringside.llm import gray_index, queries
from ringside.llm.components import connected_components
from ringside.llm.gray_index import (
    GrayIndex,
    find_candidate_slice_pairs,
    find_near_duplicate_edges,
    with_gray_rank,
)
from ringside.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.conftest import EDGE_CASE_ROWS, prose
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def partition(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints():
    """Generate a dense cluster, random-walk chains with distant endpoints, and isolated fingerprints."""
    rng = random.Random(3)
    fingerprints = {0, 2**64 - 1}
    centre = rng.getrandbits(64)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 6)))
        for _ in range(400)
    }
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one TWO\x0bthree",
        "a b c d e",
        "É é\xa0x y z w",
        prose(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == compute_reference_fingerprint(text)


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 2**31, 2**63 - 1, 2**63, 2**64 - 1]
    codes = np.array([rank ^ rank >> 1 for rank in ranks], np.uint64).view(np.int64)
    ranked_rows = collect_sorted_tuples(
        with_gray_rank(spark.createDataFrame(pa.table({"fingerprint": codes}))),
        "rank",
        "fingerprint",
    )
    assert ranked_rows == [
        (rank - 2**63, code) for rank, code in zip(ranks, codes, strict=True)
    ]


def test_each_leaf_bit_is_stored_in_exactly_one_node_on_its_path():
    fingerprints = np.array(
        [0xAB00 | rank ^ rank >> 1 for rank in range(50)], np.uint64
    )
    levels = GrayIndex(fingerprints, np.zeros(50)).levels
    assert levels[0].mask.tolist() == [2**64 - 64]
    for leaf, value in enumerate(fingerprints.tolist()):
        path = [(level, np.searchsorted(level.last_leaf, leaf)) for level in levels]
        assert sum(int(level.mask[node]) for level, node in path) == 2**64 - 1
        assert (
            sum(int(level.mask[node] & level.pattern[node]) for level, node in path)
            == value
        )


@pytest.mark.parametrize("wanted_bits", [0, 20, 60])
def test_near_duplicate_fingerprints_share_a_tree_for_any_mask_width(wanted_bits):
    masks = gray_index._routing_masks(4, wanted_bits)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(4, gray_index.SLICE_ROWS), (4, 25), (1, 25), (7, 200)]
)
def test_sparse_edges_produce_same_components_as_brute_force(
    as_if_large, distance, slice_rows
):
    fingerprints = make_clustered_fingerprints()
    edges = collect_sorted_tuples(
        find_near_duplicate_edges(
            as_if_large().createDataFrame(pa.table({"fingerprint": fingerprints})),
            distance,
            slice_rows,
        )
    )
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    if slice_rows > len(fingerprints):
        assert len(edges) < (distance + 1) * len(fingerprints)


def test_candidate_slice_pairs_match_brute_force_for_any_tree_height(as_if_large):
    rng = random.Random(1)
    tree_sizes = {1: 1, 2: 2, 3: 9, 4: 300}
    slices = [
        (
            tree,
            start - 50,
            ~(1 << rng.randrange(12)),
            (start ^ start >> 1) << 3 | rng.getrandbits(3),
        )
        for tree, size in tree_sizes.items()
        for start in range(size)
    ]
    expected = [
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(slices, 2)
        if a[0] == b[0] and ((a[3] ^ b[3]) & a[2] & b[2]).bit_count() <= 3
    ]
    slices_df = as_if_large().createDataFrame(
        slices, "tree long, start long, mask long, pattern long"
    )
    assert collect_sorted_tuples(find_candidate_slice_pairs(slices_df, 3)) == expected


def test_connected_components_contracts_long_chain_and_large_star_across_tasks(
    as_if_large,
):
    edges = [
        *((i, i + 1) for i in range(120)),
        *((1000, -i) for i in range(1, 200)),
        (500, 501),
        (501, 500),
    ]
    edges_df = as_if_large().createDataFrame(edges, "one long, other long")
    labels = collect_sorted_tuples(connected_components(edges_df, links_per_task=20))
    nodes = {node for edge in edges for node in edge}
    assert [node for node, _ in labels] == sorted(nodes)
    assert len({label for _, label in labels}) == 3
    assert partition(nodes, labels) == partition(nodes, edges)


def test_returns_all_edge_case_rows_and_groups_blank_texts_together(documents):
    groups = collect_sorted_tuples(
        near_duplicate_groups(documents(EDGE_CASE_ROWS)), "doc_id", "component_id"
    )
    assert Counter(groups) == Counter(
        [
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 4),
            (4, 4),
            (5, 4),
            (5, 5),
            (None, 5),
            (None, None),
            (6, 6),
        ]
    )


def test_dedup_keeps_one_unchanged_row_per_group(documents):
    text = prose(5, 3000)
    expected_rows = [
        (1, None, "en"),
        (3, text, None),
        (3, prose(6, 50), "de"),
        (None, prose(7, 50), "fr"),
    ]
    duplicate_rows = [
        (2, "", "en"),
        expected_rows[1],
        (4, f"{text} and more", "en"),
        (None, text.upper(), "en"),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(duplicate_rows + expected_rows)),
        documents(expected_rows),
    )


def test_empty_input_returns_no_rows(documents):
    assert collect_sorted_tuples(near_duplicate_groups(documents([]))) == []


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"])
        for row in sample_rows("documents")
    }
    expected = []
    for component in partition(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 4)
    ):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert collect_sorted_tuples(queries.near_duplicates(spark, sample_dir)) == sorted(
        expected
    )
