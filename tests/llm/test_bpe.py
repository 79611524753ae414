"""Tests that BPE encoding and decoding match the tokenizers library regardless of where a text is split."""

import hashlib
import json
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringside.llm import bpe, queries
from ringside.llm.corpus import PACKING_TOKENIZER, WORD_TOKENIZER
from ringside.llm.merges import BREAK, split_into_leaves, packed, unpacked
from ringside.llm.ragged import RaggedArray
from ringside.llm.vocabulary import Vocabulary
from tests.llm.conftest import EDGE_CASE_ROWS, prose
from tests.support.compare import collect_sorted_tuples

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, PACKING_TOKENIZER]
)

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\0",
        "'",
        "'s",
        "'LL",
        "'re",
        "...",
    ),
    *("a", "The", "ing", "e\u0301", "İ", "ΟΔΟΣ", "ß", "日本", "🦊", "12", "²"),
    *("</w>", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"),
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@cache
def loaded(name):
    path = bpe.tokenizer_path(name)
    return Vocabulary(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def expected(name, text):
    tokenizer = loaded(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@parametrize_tokenizers
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4), leaf=st.integers(1, 9))
def test_encoding_matches_reference_for_any_text_and_leaf_size(name, texts, leaf):
    vocabulary = loaded(name)[0]
    batch = RaggedArray.of([text.encode() for text in texts])
    expected_ids = [expected(name, text)[0] for text in texts]
    assert vocabulary.encode(batch).to_list() == expected_ids
    for symbols, ids in zip(
        vocabulary.spell(batch).to_list(), expected_ids, strict=True
    ):
        leaves = vocabulary.merge(
            RaggedArray.of(
                list(map(packed, split_into_leaves(unpacked(symbols), leaf)))
            )
        ).to_list()
        assert (
            packed(
                vocabulary.merges.concatenate(list(map(unpacked, leaves))).replace(
                    chr(BREAK), ""
                )
            )
            == ids
        )


@parametrize_tokenizers
@pytest.mark.parametrize(
    "word",
    [
        "a" * 4099,
        "=" * 1001,
        "ab" * 700 + "a",
        "".join(random.Random(0).choices("acgt", k=9000)),
    ],
    ids=len,
)
def test_encodes_long_word_with_merges_cascading_across_leaf_boundaries(name, word):
    assert loaded(name)[0].encode(RaggedArray.of([word.encode()])).to_list() == [
        expected(name, word)[0]
    ]


@parametrize_tokenizers
@pytest.mark.parametrize("leaf_bytes", [16, bpe.LEAF_BYTES])
def test_encodes_and_decodes_edge_case_rows(documents, name, leaf_bytes):
    rows = [*EDGE_CASE_ROWS, (7, " " * 50), (8, prose(1, 300).replace(" ", ""))]
    path = bpe.tokenizer_path(name)
    decoded_df = bpe.decode(
        bpe.encode(documents(rows), path, leaf_bytes=leaf_bytes), path
    )
    assert Counter(collect_sorted_tuples(decoded_df)) == Counter(
        (doc_id, *expected(name, text)) for doc_id, text in rows
    )


def test_duplicate_long_texts_with_null_ids_are_spread_across_partitions(
    documents, as_if_large
):
    text = prose(2, 40)
    path = bpe.tokenizer_path(PACKING_TOKENIZER)
    encoded_df = bpe.encode(
        documents([(None, text)] * 60, as_if_large()), path, leaf_bytes=64
    )
    rows = collect_sorted_tuples(
        encoded_df.select("ids", F.spark_partition_id().alias("task"))
    )
    assert [ids for ids, _ in rows] == [expected(PACKING_TOKENIZER, text)[0]] * 60
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 40


def test_byte_level_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    emoji_ids = expected(PACKING_TOKENIZER, "🦊")[0]
    sequences = [
        (0, None),
        (1, emoji_ids),
        (2, emoji_ids[:4]),
        (3, b"\xff\xff\xff\xff" + emoji_ids),
        (4, b""),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(sequences, "n int, ids binary"),
        bpe.tokenizer_path(PACKING_TOKENIZER),
    )
    assert [text for _, text in collect_sorted_tuples(decoded_df, "n", "text")] == [
        "",
        "🦊",
        "\ufffd",
        "🦊",
        "",
    ]


def test_empty_input_returns_no_rows(documents):
    path = bpe.tokenizer_path(WORD_TOKENIZER)
    assert (
        collect_sorted_tuples(bpe.decode(bpe.encode(documents([]), path), path)) == []
    )


@pytest.mark.parametrize(
    ("part", "option"),
    [("pre_tokenizer", "add_prefix_space"), ("model", "byte_fallback")],
)
def test_rejects_unsupported_tokenizer_options(part, option):
    config = json.loads(
        Path(bpe.tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    config[part][option] = True
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(config))


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    def build_expected_row(row):
        ids, text = expected(WORD_TOKENIZER, row["text"])
        return (
            row["doc_id"],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert collect_sorted_tuples(queries.bpe_round_trip(spark, sample_dir)) == sorted(
        map(build_expected_row, sample_rows("documents"))
    )
