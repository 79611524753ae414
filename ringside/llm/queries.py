"""Queries that run each operator on a full table in a data directory and reduce the output to comparable columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm import bpe, packing, warc
from ringside.llm.corpus import (
    END_ID,
    MIN_QUALITY,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    WORD_TOKENIZER,
    is_held_out,
    read_table,
    training_labels,
)
from ringside.llm.exact_dedup import group_exact_duplicates
from ringside.llm.html_text import extract_main_text
from ringside.llm.quality_classifier import QualityClassifier
from ringside.llm.quality_rules import apply_quality_rules
from ringside.llm.secret_scan import PATTERN_KINDS, find_secrets, starter_scanner
from ringside.llm.simhash import near_duplicate_groups
from ringside.sources.scratch import staging_path


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.tokenizer_path(WORD_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    )
    return decoded.select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), starter_scanner()
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a classifier trained without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    score = QualityClassifier.fit(docs, training_labels(spark, data_dir)).score(
        spark, "text"
    )
    scored = docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and perplexity, and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files in the shared staging directory and read back record metadata."""
    archive_dir = staging_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_records(spark, archive_dir, payloads=False), ["payload_bytes"]
    )
    return records.select(
        F.col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_key").cast("long").alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), bpe.tokenizer_path(PACKING_TOKENIZER)
    )
    pieces = packing.cut(encoded, SEQUENCE_TOKENS, END_ID)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
