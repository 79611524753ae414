"""Schemas and readers for the text corpus tables, and settings shared by the built-in queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
MIN_QUALITY = 0.3
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def is_held_out(id_col: str) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are used only for model evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
