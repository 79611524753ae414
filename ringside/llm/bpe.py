"""BPE encoding by tree concatenation, and decoding.

Token ids are stored as `binary`: little-endian unsigned 32-bit integers, the layout training loaders memory-map.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringside.llm.merges import BREAK, split_into_leaves, packed, unpacked
from ringside.llm.ragged import RaggedArray
from ringside.llm.tasks import (
    Batches,
    prepare,
    runs,
    get_shuffle_partitions,
    to_utf8_bytes,
)
from ringside.llm.vocabulary import BYTE_CHARACTERS, ID_BYTES, vocabulary_of
from ringside.sources.scratch import stage

LEAF_BYTES = 32 * 1024
# Larger chunks have a lower proportion of distinct words to encode.
_CHUNK_BYTES = 4 * 1024 * 1024


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("long")


def encode(
    df: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Tokenize `text_col` using a `tokenizers` JSON file and return each row's `id_col` and token `ids`.

    The ids match that library's output with no special tokens added, truncation or padding. A text larger than
    `leaf_bytes` is split recursively at its midpoint, ignoring word boundaries. The leaves are encoded in
    separate tasks and combined by `Vocabulary.concatenate`. Shorter texts are not shuffled, but their long
    words are split and combined in the same way.

    Each input row forms its own tree and produces one output row, even with null ids or duplicate rows, so no
    task collects more than one text into a group. Null and empty texts produce no token ids.
    """
    definition = _broadcast_tokenizer(df, tokenizer_file)
    texts_df = df.select(
        F.col(id_col).alias("id"),
        to_utf8_bytes(F.make_valid_utf8(text_col)).alias("text"),
    )
    sized_df = texts_df.withColumn("bytes", F.octet_length("text"))
    schema = texts_df.toDF("id", "ids").schema.toNullable()

    def encode_short_texts(batches: Batches) -> Batches:
        for chunk in runs(batches, _CHUNK_BYTES, "bytes"):
            ids = vocabulary_of(definition.value).encode(
                RaggedArray.of(chunk["text"].combine_chunks())
            )
            yield from pa.table(
                {"id": chunk["id"], "ids": ids.to_arrow().cast(pa.binary())}
            ).to_batches()

    # Add a per-row overhead so that empty texts also count toward the chunk size.
    short_df = sized_df.filter(F.col("bytes") <= leaf_bytes).withColumn(
        "bytes", F.col("bytes") + 16
    )
    encoded_long_df = _encode_as_trees(
        sized_df.filter(F.col("bytes") > leaf_bytes), definition, leaf_bytes, schema
    )
    return (
        short_df.mapInArrow(encode_short_texts, schema)
        .unionByName(encoded_long_df)
        .toDF(id_col, "ids")
    )


def _encode_as_trees(
    df: DataFrame, definition: Broadcast, leaf_symbols: int, schema: StructType
) -> DataFrame:
    def split_texts(batches: Batches) -> Batches:
        for batch in batches:
            sequences = (
                vocabulary_of(definition.value)
                .spell(RaggedArray.of(batch["ids"]))
                .to_list()
            )
            trees = [
                list(map(packed, split_into_leaves(unpacked(symbols), leaf_symbols)))
                for symbols in sequences
            ]
            row_idx, leaf_idx = zip(
                *((i, j) for i, tree in enumerate(trees) for j in range(len(tree))),
                strict=True,
            )
            leaves = pa.array([leaf for tree in trees for leaf in tree], pa.binary())
            tree_keys = batch.select(["id", "tree"]).take(list(row_idx))
            yield pa.record_batch(
                [*tree_keys.columns, pa.array(leaf_idx, pa.int32()), leaves],
                batch.schema.names,
            )

    def apply_merges(leaves: pa.Array) -> pa.Array:
        return (
            vocabulary_of(definition.value)
            .merge(RaggedArray.of(leaves))
            .to_arrow()
            .cast(pa.binary())
        )

    def concatenate_leaves(tree: pa.Table) -> pa.Table:
        leaf_tokens = list(map(unpacked, tree.sort_by("leaf")["ids"].to_pylist()))
        tokens = vocabulary_of(definition.value).merges.concatenate(leaf_tokens)
        return pa.table(
            {"id": tree["id"][:1], "ids": [packed(tokens.replace(chr(BREAK), ""))]}
        )

    # Materialize the nondeterministic tree ids first, so that a retried task assigns its leaves the same ones.
    indexed_df = df.select(
        "id", F.monotonically_increasing_id(), F.lit(0), "text"
    ).toDF("id", "tree", "leaf", "ids")
    roots_df = stage(indexed_df, bulky=True)
    leaves_df = roots_df.mapInArrow(split_texts, roots_df.schema).repartition(
        get_shuffle_partitions(df.sparkSession), "tree", "leaf"
    )
    merged_df = leaves_df.withColumn("ids", F.arrow_udf(apply_merges, "binary")("ids"))
    return merged_df.groupBy("tree").applyInArrow(concatenate_leaves, schema)


def decode(
    df: DataFrame, tokenizer_file: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add or replace `output_col` with the decoded text of `ids_col`, matching `tokenizers` with special tokens kept.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    definition = _broadcast_tokenizer(df, tokenizer_file)

    def decode_batch(sequences: pa.Array) -> pa.Array:
        token_bytes, is_known, separator = _build_decode_table(definition.value)
        ids = np.minimum(
            np.frombuffer(b"".join(sequences.to_pylist()), "<u4"), len(is_known) - 1
        )
        end_offsets = np.cumsum(pc.binary_length(sequences).to_numpy() // ID_BYTES)
        unknown_idx = np.flatnonzero(~is_known[ids])
        offsets = np.append(0, end_offsets - np.searchsorted(unknown_idx, end_offsets))
        tokens = pa.LargeListArray.from_arrays(
            offsets, token_bytes.take(np.delete(ids, unknown_idx))
        )
        joined = pc.binary_join(tokens, pa.scalar(separator))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return df.withColumn(
        output_col, F.arrow_udf(decode_batch, "string")(F.coalesce(ids_col, F.lit(b"")))
    )


@lru_cache(maxsize=1)
def _build_decode_table(definition: str) -> tuple[pa.Array, np.ndarray, bytes]:
    """Return the bytes of each token id through max id + 1, a mask of known ids, and the token separator."""
    config = json.loads(definition)
    tokens = {id_: text for text, id_ in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    decoder = config["decoder"] and config["decoder"]["type"]
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"the {decoder} decoder is not supported")
    char_to_byte = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}

    def to_bytes(text: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, text))
            if decoder and char_to_byte.keys() >= set(text)
            else text.encode()
        )

    token_bytes = pa.array(
        [
            to_bytes(tokens[id_]) if id_ in tokens else None
            for id_ in range(max(tokens) + 2)
        ],
        pa.binary(),
    )
    return (
        token_bytes,
        token_bytes.is_valid().to_numpy(zero_copy_only=False),
        b"" if decoder else b" ",
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Broadcast the tokenizer file so that executors need no local copy. Its size is independent of the data."""
    prepare(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
