"""fastText-style quality classifier using supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams.
A word and its n-grams have the same total weight as one bigram, so long words do not outweigh word order.
A softmax layer maps the mean embedding to probabilities for labels 0 and 1.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm.ragged import RaggedArray
from ringside.llm.tasks import Batches, prepare, runs

_MAX_NGRAM_LENGTH = 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_EPOCHS = 50
# Each bucket contributes little to the mean and so gets a tiny gradient, hence the per-layer learning rates.
_EMBEDDING_LEARNING_RATE = 1000
_OUTPUT_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training runs in a single task on up to `max_examples` labelled documents totalling at most `max_bytes`."""

    max_examples: int = 6_000
    max_bytes: int = 24 * 1024 * 1024
    bucket_bits: int = 19
    dimensions: int = 8
    steps: int = 24_000
    learning_rate: float = 0.1
    seed: int = 0


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Subword buckets are stored once per distinct word."""

    text_of_word: np.ndarray
    spelling_of_word: np.ndarray
    pair_of_word: np.ndarray
    subwords: np.ndarray
    spelling_of_subword: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> _Features:
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return ((hashes ^ hashes >> 32) * _MULTIPLIER >> 64 - bucket_bits).astype(
                np.int32
            )

        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()

        padded_vocab = pc.binary_join_element_wise("<", words.dictionary, ">", "")
        lengths = pc.utf8_length(padded_vocab).to_numpy()
        code_points = np.frombuffer(
            RaggedArray.of(padded_vocab).data.tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        word_ids = np.repeat(np.arange(len(padded_vocab), dtype=np.int32), lengths)
        starts = np.cumsum(lengths) - lengths

        char_hashes = (
            code_points + ((np.arange(len(word_ids)) - starts[word_ids]) << 21)
        ).view(np.uint64) * _MULTIPLIER
        word_hashes = np.add.reduceat(
            (char_hashes ^ char_hashes >> 32) * _MULTIPLIER, starts
        )
        subwords = [to_buckets(word_hashes)]
        parent_ids = [word_ids[starts]]
        ngram_hashes = code_points.astype(np.uint64)
        for size in range(2, _MAX_NGRAM_LENGTH + 1):
            ngram_hashes = ngram_hashes[:-1] * _MULTIPLIER + code_points[size - 1 :]
            within_word = word_ids[size - 1 :] == word_ids[: len(ngram_hashes)]
            subwords.append(to_buckets(ngram_hashes[within_word]))
            parent_ids.append(word_ids[size - 1 :][within_word])

        # Hash bigrams by the difference of their word hashes, so all doubled words share a bucket, even unseen ones.
        current_hashes = word_hashes[words.indices.to_numpy()]
        prev_hashes = np.roll(current_hashes, 1) * (
            np.diff(text_indices, prepend=-1) == 0
        )
        bigrams = to_buckets((current_hashes - prev_hashes) * _MULTIPLIER)
        return cls(
            text_indices,
            words.indices.to_numpy(),
            bigrams,
            np.concatenate(subwords),
            np.concatenate(parent_ids),
        )

    def averages(self, bucket_values: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the weighted mean bucket value for each text, or 0 for texts with no words."""
        vocab_values = np.bincount(
            self.spelling_of_subword,
            bucket_values[self.subwords] * self._subword_weights(),
        )
        word_values = (
            vocab_values[self.spelling_of_word] + bucket_values[self.pair_of_word]
        )
        word_counts = np.bincount(self.text_of_word, minlength=num_texts)
        return np.bincount(self.text_of_word, word_values, num_texts) / np.maximum(
            2 * word_counts, 1
        )

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets and their normalized weights."""
        weights = (
            np.bincount(self.spelling_of_word)[self.spelling_of_subword]
            * self._subword_weights()
        )
        buckets, inverse = np.unique(
            np.append(self.subwords, self.pair_of_word), return_inverse=True
        )
        totals = np.bincount(
            inverse, np.append(weights, np.ones(len(self.pair_of_word)))
        )
        return buckets, (totals / max(totals.sum(), 1)).astype(np.float32)

    def _subword_weights(self) -> np.ndarray:
        return (1 / np.bincount(self.spelling_of_subword))[self.spelling_of_subword]


@dataclass(frozen=True)
class QualityClassifier:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on the full text of the `docs` whose id is labelled 0 or 1 in `labels`.

        Examples are sampled in id hash order, so the sample is independent of partitioning. Null ids and other
        labels are ignored. If an id has multiple labels or texts, the maximum is used. With no training
        examples, every text scores 0.5.
        """
        prepare(docs.sparkSession)
        texts = docs.select(
            F.col(id_col).alias("id"), _sanitize_text(text_col).alias("text")
        )
        valid_labels = (
            labels.select(id_col, label_col)
            .toDF("id", "label")
            .filter(F.col("label").isin(0, 1))
        )
        matched_labels = (
            valid_labels.groupBy("id")
            .agg(F.max("label").alias("label"))
            .join(texts, "id", "semi")
        )
        sample = (
            matched_labels.withColumn("turn", F.xxhash64("id"))
            .orderBy("turn")
            .limit(training.max_examples)
        )
        examples = (
            texts.join(F.broadcast(sample), "id")
            .groupBy("turn", "label")
            .agg(F.max("text").alias("text"))
        )
        ordered = (
            examples.withColumn("bytes", F.octet_length("text"))
            .repartition(1)
            .sortWithinPartitions("turn")
        )
        model_rows = ordered.mapInArrow(
            partial(_fit_in_task, training), "model binary"
        ).collect()
        return (
            cls.from_bytes(model_rows[0].model)
            if model_rows
            else _train_sgd([], [], training)
        )

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text. Null and empty texts are scored on the bias alone."""
        prepare(spark)
        # Mean pooling and the output layer are both linear, so only one scalar per bucket needs to be broadcast.
        margins = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        bias = float(self.bias[1] - self.bias[0])
        bucket_bits = len(self.embeddings).bit_length() - 1

        def predict_proba(texts: pa.Array) -> pa.Array:
            margin = (
                _Features.of(texts, bucket_bits).averages(margins.value, len(texts))
                + bias
            )
            return pa.array((1 + np.tanh(margin / 2)) / 2)

        return F.arrow_udf(predict_proba, "double")(_sanitize_text(text))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> QualityClassifier:
        return cls(**np.load(io.BytesIO(content)))


def _sanitize_text(text: Column | str) -> Column:
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _fit_in_task(training: TrainingConfig, batches: Batches) -> Batches:
    bags, labels = [], []
    for chunk_index, chunk in enumerate(runs(batches, training.max_bytes, "bytes")):
        if chunk_index == 0:
            texts, labels = chunk["text"].combine_chunks(), chunk["label"].to_pylist()
            bags = [
                _Features.of(texts[row : row + 1], training.bucket_bits).bag()
                for row in range(len(texts))
            ]
    yield pa.record_batch({"model": [_train_sgd(bags, labels, training).to_bytes()]})


def _train_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    training: TrainingConfig,
) -> QualityClassifier:
    """Minimize cross-entropy loss with SGD, using one document per step and linear learning rate decay."""
    rng = np.random.default_rng(training.seed)
    # Zero-initialize so that buckets unseen in training contribute no signal.
    embeddings = np.zeros((2**training.bucket_bits, training.dimensions), np.float32)
    output_weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = min(-(-training.steps // max(len(bags), 1)), _MAX_EPOCHS)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(epochs)]
    ).tolist()
    for step, index in enumerate(shuffled_indices):
        (buckets, weights), lr = bags[index], training.learning_rate * (
            1 - step / len(shuffled_indices)
        )
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        logits = doc_embedding @ output_weights + bias
        grad = np.exp(logits - np.logaddexp(*logits))
        grad[int(labels[index])] -= 1
        embeddings[buckets] = vectors - np.outer(
            weights, _EMBEDDING_LEARNING_RATE * lr * (output_weights @ grad)
        )
        output_weights -= _OUTPUT_LEARNING_RATE * lr * np.outer(doc_embedding, grad)
        bias -= lr * grad
    return QualityClassifier(embeddings, output_weights, bias)
