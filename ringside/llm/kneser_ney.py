"""Per-language n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so it needs no tokenizer. It also cannot memorize documents the way a word-level
model would, which would give heavily duplicated texts an artificially low perplexity.

Counting and smoothing run in Spark over all documents. For scoring, the model is stored as parallel arrays of
sorted hashes and values: the discounted probability for an n-gram, and the backoff weight for a context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.hashing import hash_numbers
from ringside.llm.salting import salted_lookup_join
from ringside.llm.tasks import BATCH_BYTES, Batches, prepare, runs, to_utf8_bytes
from ringside.sources.scratch import stage

ORDER = 4
BROADCAST_ENTRIES = 4_000_000

# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_SYMBOLS = 256
_MAX_ORDER = 5
# An entry's key holds its bytes in the low bits, with the order and a context flag in the higher bits.
_ORDER_SHIFT = 8 * _MAX_ORDER
_CONTEXT_FLAG = 1 << 48
_ROW_BITS = 64 - _ORDER_SHIFT
_MAX_BUFFERED_COUNTS = 2_000_000
_BLOCK_BYTES = 32 * 1024 * 1024


class HashArrays(NamedTuple):
    """Model entries sorted by hash for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> HashArrays:
        sorted_entries = entries.select(["hash", "value"]).sort_by("hash")
        return cls(
            sorted_entries["hash"].to_numpy(), sorted_entries["value"].to_numpy()
        )

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)

    def probabilities(
        self, ngrams: np.ndarray, lang_hash: int, order: int
    ) -> np.ndarray:
        """Return P(last byte | preceding bytes) for each n-gram. `lang_hash` is the hash of the language name."""
        probs = np.full(len(ngrams), 1 / _SYMBOLS)
        for ngram_hashes, context_hashes in _entry_hashes(ngrams, lang_hash, order):
            probs = self.get(ngram_hashes, 0.0) + self.get(context_hashes, 1.0) * probs
        return probs


@dataclass(frozen=True)
class KneserNeyModel:
    """Model backed by the `entries` DataFrame (`hash`, `value`), so it can be any size and be saved as a table."""

    entries: DataFrame
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        order: int = ORDER,
    ) -> KneserNeyModel:
        """Fit on all n-grams of all texts. Null texts are treated as empty, and a null language is its own group."""
        if not 2 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be from 2 to {_MAX_ORDER}")
        prepare(docs.sparkSession)
        texts = docs.select(*_text_columns(text_col, lang_col))
        partial_counts = texts.mapInArrow(
            partial(_count_ngrams, order), "language long, gram long, count long"
        )
        counts = stage(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("count").alias("count")
            )
        )
        return cls(stage(_smooth_counts(stage(_adjusted_counts(counts, order)))), order)

    def score(
        self,
        docs: DataFrame,
        passthrough: Column,
        text_col: str = "text",
        lang_col: str = "lang",
        broadcast_threshold: int = BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Return `carried` (`passthrough`), `symbols` (including the end marker) and mean `bits` per symbol by row.

        Models with up to `broadcast_threshold` entries are broadcast. For larger ones, each block of documents joins
        to only the entries it needs, with identical results. An unknown language scores 8 bits per symbol.
        """
        prepare(docs.sparkSession)
        order = self.order
        texts = docs.select(
            passthrough.alias("carried"), *_text_columns(text_col, lang_col)
        )
        schema = texts.select(
            "carried", "symbols", F.lit(0.0).alias("bits")
        ).schema.toNullable()
        if self.entries.count() <= broadcast_threshold:
            broadcast_model = docs.sparkSession.sparkContext.broadcast(
                HashArrays.of(self.entries.toArrow())
            )
            return texts.mapInArrow(
                lambda batches: _score_batches(broadcast_model.value, order, batches),
                schema,
            )

        def get_lookup_keys(block: pa.Table) -> pa.Table:
            hashes = np.empty(0, np.int64)
            for lang_hash, _, ngrams in (
                part
                for chunk in _iter_chunks(block.to_batches())
                for part in _iter_ngrams(chunk, order)
            ):
                hashes = np.union1d(
                    hashes, list(_entry_hashes(np.unique(ngrams), lang_hash, order))
                )
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(hashes)), "hash": hashes}
            )

        def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _score_batches(HashArrays.of(entries), order, block.to_batches())
            )

        num_blocks = math.ceil(
            (texts.agg(F.sum("symbols")).first()[0] or 1) / _BLOCK_BYTES
        )
        blocks = stage(
            texts.withColumn(
                "block",
                F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_blocks)),
            )
        )
        lookup_keys = (
            blocks.drop("carried")
            .groupBy("block")
            .applyInArrow(get_lookup_keys, "block long, hash long")
        )
        block_entries = salted_lookup_join(
            stage(lookup_keys), self.entries, "hash", ["block"]
        )
        return (
            blocks.groupBy("block")
            .cogroup(block_entries.groupBy("block"))
            .applyInArrow(score_block, schema)
        )


def _text_columns(text_col: str, lang_col: str) -> list[Column]:
    num_symbols = F.octet_length(to_utf8_bytes(text_col)).cast("long") + len(_END)
    return [
        F.xxhash64(lang_col).alias("language"),
        to_utf8_bytes(text_col).alias("text"),
        num_symbols.alias("symbols"),
    ]


def _iter_chunks(batches: Batches) -> Iterator[pa.Table]:
    return runs(batches, 4 * BATCH_BYTES, "symbols")


def _iter_ngrams(
    chunk: pa.Table, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield size-bounded (language hash, row indices, packed n-grams), with one n-gram ending at each symbol."""
    lang_hashes = chunk["language"].to_numpy()
    padding = _START * (order - 1)
    for lang_hash in np.unique(lang_hashes).tolist():
        rows = np.flatnonzero(lang_hashes == lang_hash)
        stream = b"".join(
            [
                padding,
                (_END + padding).join(chunk["text"].take(rows).to_pylist()),
                _END,
                _START * 8,
            ]
        )
        offsets = np.append(
            0, np.cumsum(chunk["symbols"].to_numpy()[rows] + len(padding))
        )
        for start in range(0, offsets[-1], BATCH_BYTES):
            end = min(start + BATCH_BYTES, offsets[-1])
            ngrams = np.ndarray(end - start, ">u8", stream, start, strides=1) >> 8 * (
                8 - order
            )
            row_indices = np.repeat(
                rows.astype(np.uint32), np.diff(np.clip(offsets, start, end))
            )
            not_padding = (
                np.frombuffer(stream, np.uint8, end - start, start + len(padding))
                != _START[0]
            )
            yield lang_hash, row_indices[not_padding], ngrams[not_padding]


def _count_ngrams(order: int, batches: Batches) -> Batches:
    """Pre-aggregate n-gram counts within the task, flushing when the buffer exceeds `_MAX_BUFFERED_COUNTS` rows."""
    buffer = pa.table(
        dict.fromkeys(["language", "gram", "count"], pa.array([], pa.int64()))
    )
    for chunk in _iter_chunks(batches):
        tables = [buffer]
        for lang_hash, _, ngrams in _iter_ngrams(chunk, order):
            distinct, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            tables.append(
                pa.table(
                    [np.full(len(distinct), lang_hash), distinct, counts],
                    schema=buffer.schema,
                )
            )
        groups = pa.concat_tables(tables).group_by(
            ["language", "gram"], use_threads=False
        )
        buffer = groups.aggregate([("count", "sum")]).rename_columns(
            buffer.schema.names
        )
        if buffer.num_rows > _MAX_BUFFERED_COUNTS:
            yield from buffer.to_batches()
            buffer = buffer[:0]
    yield from buffer.to_batches()


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    suffixes = counts.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(order - 1)))
    ).selectExpr(
        "language", "`order`", "gram % shiftleft(1L, 8 * (`order` + 1)) AS longer"
    )
    grouped = suffixes.distinct().groupBy(
        "language", "order", F.expr("longer % shiftleft(1L, 8 * `order`) AS gram")
    )
    return grouped.count().unionByName(counts.withColumn("order", F.lit(order)))


def _discount(count: int) -> Column:
    """Estimate the discount for n-grams seen `count` times, falling back to `count / 2` if data is too sparse."""
    ratio = F.try_divide("seen_1", F.col("seen_1") + 2 * F.col("seen_2"))
    estimate = count - (count + 1) * ratio * F.try_divide(
        f"seen_{count + 1}", f"seen_{count}"
    )
    return F.when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)


def _smooth_counts(counts: DataFrame) -> DataFrame:
    count_of_counts = (
        F.count_if(F.col("count") == n).alias(f"seen_{n}") for n in (1, 2, 3, 4)
    )
    discounts = F.array(*map(_discount, (1, 2, 3))).alias("discounts")
    order_discounts = stage(
        counts.groupBy("language", "order")
        .agg(*count_of_counts)
        .select("language", "order", discounts)
    )
    discounted = counts.join(order_discounts, ["language", "order"]).withColumns(
        {
            "discount": F.expr("discounts[least(count, 3) - 1]"),
            "context": F.shiftright("gram", 8),
        }
    )
    # Window partitions stay small because at most 256 n-grams share a context.
    context_window = Window.partitionBy("language", "order", "context")
    total = F.sum("count").over(context_window)
    order_tag = F.shiftleft(F.col("order").cast("long"), _ORDER_SHIFT)

    def build_entry(key: Column, value: Column) -> Column:
        return F.struct(
            F.xxhash64("language", order_tag + key).alias("hash"),
            value.cast("float").alias("value"),
        )

    ngram_entry = build_entry(
        F.col("gram"), (F.col("count") - F.col("discount")) / total
    )
    backoff_entry = build_entry(
        F.col("context") + _CONTEXT_FLAG, F.sum("discount").over(context_window) / total
    )
    entries = F.array(
        ngram_entry,
        F.when(F.col("gram") == F.min("gram").over(context_window), backoff_entry),
    )
    return (
        discounted.select(entries.alias("both"))
        .select(F.inline("both"))
        .filter("hash IS NOT NULL")
    )


def _entry_hashes(
    ngrams: np.ndarray, lang_hash: int, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (suffix hashes, context hashes) for each order from 1 up, matching the hashes from `_smooth_counts`."""
    seed = int(hash_numbers(np.array([lang_hash]).view(np.uint64), 42)[0])
    for length in range(1, order + 1):
        suffixes = ngrams & (1 << 8 * length) - 1
        order_tag = length << _ORDER_SHIFT
        keys = suffixes | order_tag, suffixes >> 8 | order_tag | _CONTEXT_FLAG
        yield tuple(hash_numbers(key, seed).view(np.int64) for key in keys)


def _score_batches(model: HashArrays, order: int, batches: Batches) -> Batches:
    for chunk in _iter_chunks(batches):
        bits = np.zeros(chunk.num_rows)
        for lang_hash, row_indices, ngrams in _iter_ngrams(chunk, order):
            # Pack the row index into the low bits and sort, so each distinct n-gram is looked up only once.
            sort_keys = np.sort(ngrams << _ROW_BITS | row_indices)
            ngrams = sort_keys >> _ROW_BITS
            group_starts = np.flatnonzero(np.diff(ngrams, prepend=ngrams[:1] + 1))
            surprisal = -np.log2(
                model.probabilities(ngrams[group_starts], lang_hash, order)
            )
            rows = (sort_keys & (1 << _ROW_BITS) - 1).view(np.int64)
            bits += np.bincount(
                rows,
                np.repeat(surprisal, np.diff(group_starts, append=len(ngrams))),
                chunk.num_rows,
            )
        yield from chunk.select(["carried", "symbols"]).append_column(
            "bits", [bits / chunk["symbols"]]
        ).to_batches()
