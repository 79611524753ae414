"""Tests for the subword quality classifier on held-out documents. The low-quality examples here are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ringside.llm import quality_classifier, queries
from ringside.llm.corpus import training_labels
from ringside.llm.quality_classifier import QualityClassifier, TrainingConfig
from tests.llm.conftest import EDGE_CASE_ROWS, prose
from tests.support.compare import collect_rows, collect_sorted_tuples

SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=16)


def labelled(doc_id):
    """Return (doc_id, text, label). One in three texts is low quality: uppercase, repetitive or symbol-heavy."""
    text = prose(doc_id, 60)
    low_quality_texts = [
        text.upper(),
        f"{text.split()[0]} " * 60,
        text.replace(" ", "~~ "),
    ]
    return (
        (doc_id, low_quality_texts[doc_id // 3 % 3], 0)
        if doc_id % 3 == 0
        else (doc_id, text, 1)
    )


@pytest.fixture(scope="module")
def fit(spark, documents):
    def fit_classifier(examples, config=SMALL_TRAINING_CONFIG, partitions=3):
        labels_df = spark.createDataFrame(
            [(doc_id, label) for doc_id, _, label in examples],
            "doc_id long, quality int",
        )
        docs_df = documents(row[:2] for row in examples).repartition(partitions)
        return QualityClassifier.fit(docs_df, labels_df, training=config)

    return fit_classifier


@pytest.fixture(scope="module")
def classifier(fit):
    return fit([labelled(doc_id) for doc_id in range(150)])


@pytest.fixture(scope="module")
def scores(spark, documents):
    return lambda model, rows: collect_sorted_tuples(
        documents(rows).select("doc_id", model.score(spark, "text").alias("score"))
    )


def test_classifies_unseen_documents_correctly(classifier, scores):
    unseen = [labelled(doc_id) for doc_id in range(1000, 1090)]
    scored_rows = scores(
        QualityClassifier.from_bytes(classifier.to_bytes()), (row[:2] for row in unseen)
    )
    assert [int(score >= 0.5) for _, score in scored_rows] == [
        label for _, _, label in unseen
    ]


def test_score_is_softmax_of_mean_embedding_independent_of_batch(classifier, scores):
    def compute_reference_score(text):
        buckets, weights = quality_classifier._Features.of(
            pa.array([text or ""]), SMALL_TRAINING_CONFIG.bucket_bits
        ).bag()
        exp_logits = np.exp(
            weights.astype(float) @ classifier.embeddings[buckets] @ classifier.output
            + classifier.bias
        )
        return exp_logits[1] / exp_logits.sum()

    texts = [text for _, text in EDGE_CASE_ROWS]
    actual_scores = [score for _, score in scores(classifier, enumerate(texts))]
    assert actual_scores == pytest.approx(
        list(map(compute_reference_score, texts)), abs=1e-4
    )


def test_scores_long_text_without_truncation(classifier, scores):
    clean_text = prose(1, 5000)
    (_, clean_score), (_, noisy_score) = scores(
        classifier, [(1, clean_text), (2, f"{clean_text} {prose(2, 50_000).upper()}")]
    )
    assert clean_score > 0.5 > noisy_score


@pytest.mark.parametrize("bound", [{"max_examples": 20}, {"max_bytes": 8000}])
def test_training_sample_is_bounded_and_independent_of_partitioning(
    fit, classifier, bound
):
    examples = [labelled(doc_id) for doc_id in range(150)]
    config = TrainingConfig(bucket_bits=16, **bound)
    model = fit(examples, config, partitions=1)
    repartitioned_model = fit(examples[::-1], config, partitions=5)
    assert np.array_equal(model.embeddings, repartitioned_model.embeddings)
    assert (
        0
        < model.embeddings.any(axis=1).sum()
        < classifier.embeddings.any(axis=1).sum() / 2
    )


def test_fits_on_edge_case_rows_and_labels_and_scores_every_row(fit, scores):
    model = fit(
        [
            (doc_id, text, [0, 1, None, 7][i % 4])
            for i, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
        ]
    )
    scored_rows = scores(model, EDGE_CASE_ROWS)
    assert Counter(
        doc_id for doc_id, score in scored_rows if 0 <= score <= 1
    ) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)


def test_every_text_scores_one_half_with_empty_training_set(fit, scores):
    model = fit([])
    assert scores(model, [(1, "anything"), (2, None)]) == [(1, 0.5), (2, 0.5)]
    assert scores(model, []) == []


def test_query_is_accurate_on_held_out_labels(spark, sample_dir, sample_rows):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, sample_dir))
    }
    assert len(rows_by_id) == len(sample_rows("documents"))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows_by_id.values())
    assert not any(
        rows_by_id[doc_id]["held_out"]
        for (doc_id,) in collect_sorted_tuples(
            training_labels(spark, sample_dir), "doc_id"
        )
    )
    held_out = [
        row for row in sample_rows("labels") if rows_by_id[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)
