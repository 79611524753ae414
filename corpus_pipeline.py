"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns. All stages return an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm import bpe, corpus, packing
from ringside.llm.exact_dedup import drop_exact_duplicates
from ringside.llm.quality_classifier import QualityClassifier
from ringside.llm.secret_scan import redact_secrets, starter_scanner
from ringside.llm.simhash import drop_near_duplicates
from ringside.session import build_session
from ringside.sources.files import write_parquet
from ringside.sources.scratch import scratch_scope, staging_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Null text is scored as empty."""
    classifier = QualityClassifier.fit(docs, corpus.training_labels(spark, sf_dir))
    return docs.filter(classifier.score(spark, "text") >= corpus.MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, starter_scanner()).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk with its token ids and packed position.

    Null or empty text yields only the end token.
    """
    encoded = bpe.encode(docs, bpe.tokenizer_path(corpus.PACKING_TOKENIZER))
    return packing.pack(
        packing.cut(encoded, corpus.SEQUENCE_TOKENS, corpus.END_ID),
        corpus.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared staging directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        stage_dir = staging_path(spark)
        # Clean up each stage's scratch files as soon as its output is written.
        with scratch_scope(spark):
            result = stage_fn(spark, docs, sf_dir)
            write_parquet(result, stage_dir)
        docs = spark.read.schema(result.schema).parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
