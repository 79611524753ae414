"""Decode the bytes and headers of broker records into text, a namespace and an event time."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.event_format import TIMESTAMP_FIELDS, MAX_CLOCK_AHEAD_SECONDS
from ringside.functions.json import with_document, with_parsed
from ringside.functions.time import parse_timestamp, add_seconds
from ringside.operators.skew import repartition_if_small
from ringside.schemas import LIVE_NAMESPACE, OFFSET_KEY


def deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate records by topic, partition and offset."""
    return repartition_if_small(records_df, *OFFSET_KEY).dropDuplicates(
        OFFSET_KEY[::-1]
    )


def _decode_utf8(raw_bytes: Column, default: str) -> Column:
    """Decode UTF-8, replacing invalid byte sequences with U+FFFD and nulls with `default`."""
    return F.coalesce(F.make_valid_utf8(raw_bytes.cast("string")), F.lit(default))


@cache
def _decode_namespace() -> Column:
    namespace_header = F.try_element_at(
        F.filter("headers", lambda header: header["key"] == "namespace"), F.lit(-1)
    )
    return _decode_utf8(namespace_header["value"], LIVE_NAMESPACE).alias("namespace")


@cache
def _decode_body() -> Column:
    return _decode_utf8(F.col("body"), "null").alias("body")


def with_unvalidated_identity(records_df: DataFrame) -> DataFrame:
    """Add unvalidated `namespace`, `run_id` and `event_id` columns. For lookups, this is far cheaper than validation."""
    parsed_df = with_parsed(
        records_df,
        namespace=_decode_namespace(),
        stated=F.from_json(_decode_body(), "run_id STRING, event_id STRING"),
    )
    return parsed_df.select(*records_df.columns, "namespace", "stated.*")


def decode_records(records_df: DataFrame) -> DataFrame:
    """Return each record's offset key, decoded `namespace` and `body`, and ingestion time."""
    return records_df.select(
        *OFFSET_KEY, _decode_namespace(), _decode_body(), "ingested_at"
    )


def extract_event_time() -> Column:
    """Extract the top-level `event_time` from the `document` variant column as a string."""
    return F.try_variant_get("document", "$.event_time", "string")


def is_plausible_event_time(timestamp: Column) -> Column:
    """Check that `timestamp` is no further ahead of the ingestion time than the allowed clock skew."""
    return timestamp <= add_seconds("ingested_at", MAX_CLOCK_AHEAD_SECONDS)


@cache
def event_time() -> Column:
    """Return `stated_time`, or null if it is too far in the future to safely advance a watermark."""
    reported_time = F.col("stated_time")
    return F.when(is_plausible_event_time(reported_time), reported_time).alias(
        "event_time"
    )


def decode(records_df: DataFrame) -> DataFrame:
    """Decode all records, including invalid ones, and add the body's `event_time` where it is plausible."""
    decoded_df = decode_records(records_df)
    parsed_df = with_document(decoded_df, "body").withColumn(
        "stated_time", parse_timestamp(extract_event_time())
    )
    return parsed_df.select(*decoded_df.columns, event_time())


def describe_records(records_df: DataFrame) -> DataFrame:
    """Return a human-readable view of records: decoded key and body, plus unvalidated identifiers and timestamps."""
    decoded_df = records_df.select(
        "topic",
        _decode_namespace(),
        _decode_utf8(F.col("record_key"), "").alias("record_key"),
        _decode_body(),
    )
    body_schema = "run_id STRING, event_id STRING, event_time STRING, emitted_at STRING"
    parsed_df = with_parsed(decoded_df, stated=F.from_json("body", body_schema))
    timestamp_cols = (
        parse_timestamp(F.col(f"stated.{name}")).alias(name)
        for name in TIMESTAMP_FIELDS
    )
    return parsed_df.select(
        "stated.run_id",
        "stated.event_id",
        "namespace",
        "topic",
        "record_key",
        *timestamp_cols,
        "body",
    )
