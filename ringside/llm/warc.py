"""Read and write deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

Choosing the capture that stores a payload, and matching revisits to responses, shuffles only the headers by
payload digest. To deduplicate existing archives, read them, resolve their revisits and write them again.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ringside.llm.salting import salted_lookup_join
from ringside.llm.tasks import BATCH_BYTES, Batches, prepare, get_shuffle_partitions
from ringside.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    base32,
    encode_gzip_record,
    iter_records,
)
from ringside.sources.files import FileSystemClient
from ringside.sources.scratch import stage

ARCHIVE_BYTES = 128 * 1024 * 1024
_HEADER_BYTES = 600
_CAPTURES_REMEMBERED = 100_000
_KEY_HEADER = "Capture-Key"
_NO_URL = "about:blank"

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "key": _KEY_HEADER.lower(),
    "url": "warc-target-uri",
    "date": "warc-date",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["archive", *_HEADER_COLUMNS, "payload_digest"], pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    captures: DataFrame,
    folder: str,
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date_col: str | None = None,
    content_type: str = "text/html; charset=utf-8",
    min_payload_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row, with newly generated headers, to `*.warc.gz` files in the new directory `folder`.

    Payloads of at least `min_payload_bytes` are deduplicated by SHA-1. The row with the largest key (nulls sort
    lowest) becomes the response, and all others, including duplicate rows, become revisits of it. A null payload is
    written as empty and a null URL as `about:blank`. `date_col` holds `WARC-Date` strings and defaults to the current
    time. Each file holds about `archive_bytes` before compression, and each record is a separate gzip member.

    Revisits are built from headers only and distributed evenly across separate files, so heavily duplicated payloads
    do not cause skew, even when the rows are identical in every column.
    """
    spark = captures.sparkSession
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    prepare(spark)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    header = F.struct(
        F.col(key_col).alias("key"),
        F.coalesce(F.make_valid_utf8(url_col), F.lit(_NO_URL)).alias("url"),
        F.coalesce(date_col or F.lit(None), F.lit(now)).alias("date"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    rows = captures.select(
        header.alias("header"),
        F.sha1(F.to_json(header)).alias("capture"),
        payload.alias("payload"),
    )
    should_dedup = F.col("header.size") >= min_payload_bytes

    # Payloads below the deduplication threshold stay inline with their headers.
    rows_with_id = rows.withColumn(
        "header", F.col("header").withField("row", F.monotonically_increasing_id())
    )
    headers = stage(
        rows_with_id.withColumn("payload", F.when(~should_dedup, F.col("payload")))
    )
    candidates = headers.where(should_dedup).select(
        "header.digest", "header", "capture"
    )
    max_per_digest = candidates.groupBy("digest").agg(
        F.max(F.struct("header", "capture")).alias("greatest")
    )
    originals = stage(max_per_digest.select("digest", "greatest.*"))
    joined = salted_lookup_join(
        candidates,
        originals.selectExpr("digest", "header AS original"),
        "digest",
        ["header.row"],
    )
    revisits = joined.where("header.row != original.row").select("header", "original")
    small_records = revisits.unionByName(
        headers.where(~should_dedup).drop("capture"), allowMissingColumns=True
    )

    size_aggs = (
        F.zeroifnull(F.sum(F.when(cond, F.col("header.size"))))
        for cond in (should_dedup, ~should_dedup)
    )
    row_count, candidate_bytes, small_bytes = headers.agg(
        F.count("*"), *size_aggs
    ).first()
    num_response_files = math.ceil(
        (candidate_bytes + row_count * _HEADER_BYTES) / archive_bytes
    )
    num_small_record_files = math.ceil(
        (small_bytes + (row_count - originals.count()) * _HEADER_BYTES) / archive_bytes
    )
    # Shuffle payloads once, by capture hash to avoid digest skew. The same shuffle assigns them to output files.
    payloads = rows.where(should_dedup).select("capture", "payload")
    prefiltered = payloads.mapInArrow(_drop_recent_duplicates, payloads.schema)
    deduplicated = prefiltered.repartition(
        max(num_response_files, get_shuffle_partitions(spark)), "capture"
    ).dropDuplicates(["capture"])
    responses = deduplicated.join(originals, "capture").select("header", "payload")
    records = responses.unionByName(
        small_records.repartition(max(num_small_record_files, 1), "header.row"),
        allowMissingColumns=True,
    )
    run = uuid.uuid4()

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            members = [
                _strip_trailing_zero(_build_record(run, content_type, **row))
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    # Spark's text writer commits files safely on any file system. It requires a separator after each row,
    # so use the gzip member's trailing zero byte as the separator.
    members = records.mapInArrow(serialize_batches, "member binary").select(
        F.col("member").cast("string")
    )
    members.write.options(lineSep="\0", compression="none").text(folder)
    _rename_to_warc(spark, folder)


def _drop_recent_duplicates(batches: Batches) -> Batches:
    """Drop rows with a recently seen `capture` before the shuffle, without buffering or sorting payloads."""
    seen: set[str] = set()
    for batch in batches:
        if len(seen) > _CAPTURES_REMEMBERED:
            seen.clear()
        unseen = {
            capture: i
            for i, capture in enumerate(batch["capture"].to_pylist())
            if capture not in seen
        }
        seen.update(unseen)
        yield batch.take(pa.array(unseen.values(), pa.int32()))


def _build_record(
    run: uuid.UUID,
    content_type: str,
    header: dict,
    original: dict | None,
    payload: bytes | None,
) -> bytes:
    def make_record_id(record_header: dict) -> str:
        return f"<{uuid.uuid5(run, str(record_header['row'])).urn}>"

    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {header['size']}\r\n\r\n"
    block = http_headers.encode() + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(header),
        "WARC-Date": header["date"],
        "WARC-Target-URI": header["url"],
        "WARC-Payload-Digest": f"sha1:{base32(header['digest'])}",
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        _KEY_HEADER: None if header["key"] is None else str(header["key"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    return encode_gzip_record(fields, block)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero, the most significant byte of its uncompressed size.

    At 16 MiB and above that byte is nonzero, so an empty member is appended first to supply the zero.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rename_to_warc(spark: SparkSession, folder: str) -> None:
    fs = FileSystemClient(spark, folder)
    for status in fs.system.listStatus(fs.path(folder)):
        if (name := status.getPath().getName()).endswith(".txt"):
            fs.move(f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the `*.warc` and `*.warc.gz` files in `folder`, one row per record. Each file must be under 2 GB.

    The columns are `archive`, `record_type`, `record_id`, `refers_to`, `key`, `url`, `date`, `payload_digest`
    (unprefixed base32 SHA-1), `payload_bytes` and, if `payloads` is true, `payload`. Revisits carry the digest but
    not the payload or its size. A corrupt file or a payload digest mismatch fails the read.
    """
    prepare(spark)
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_archives(batches: Batches) -> Batches:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            rows, buffered_bytes = [], 0
            try:
                for record in iter_records(archive["content"]):
                    rows.append(_row(archive["path"], record))
                    if (
                        buffered_bytes := buffered_bytes
                        + len(record.payload)
                        + _HEADER_BYTES
                    ) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{archive['path']}: {error}") from error
            yield pa.RecordBatch.from_pylist(rows, schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return archives.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(schema)
    )


def _row(archive: str, record: Record) -> dict:
    row = {
        "archive": archive,
        **{
            column: record.headers.get(name) for column, name in _HEADER_COLUMNS.items()
        },
    }
    algorithm, _, declared_digest = (
        record.headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if row["record_type"] == "revisit":
        return row | {"payload_digest": declared_digest}
    digest = base32(hashlib.sha1(record.payload).digest())
    if (
        algorithm == "SHA1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        raise ValueError(f"the payload of {row['record_id']} does not have its digest")
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(record.payload),
        "payload": record.payload,
    }


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload_bytes", "payload")
) -> DataFrame:
    """Return the responses and revisits in `records`, filling each revisit's `inherited_cols` from its response.

    Revisits are matched to responses by payload digest, and `original_key` holds the matched response's key. If
    several match, the one in `refers_to` is preferred, falling back to the highest record id. Unmatched revisits
    are kept with nulls. `original_key` is null for responses.
    """
    records = stage(
        records.where(F.col("record_type").isin("response", "revisit")).drop(
            "original_key"
        )
    )
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    join_key = F.struct("payload_digest", F.col("record_id").alias("id"))
    keyed_revisits = revisits.select(
        F.struct("*").alias("revisit"),
        join_key.withField("id", F.col("refers_to")).alias("wanted"),
    )

    candidates = responses.select(
        join_key.alias("source"), F.struct("key", *inherited_cols).alias("original")
    )
    fallback_keys = candidates.groupBy("source.payload_digest").agg(
        F.max("source").alias("fallback")
    )
    exact_keys = candidates.select(
        F.col("source").alias("wanted"), F.col("source").alias("named")
    ).distinct()
    revisit_keys = keyed_revisits.select("wanted", "wanted.payload_digest").distinct()
    key_mapping = revisit_keys.join(exact_keys, "wanted", "left").join(
        fallback_keys, "payload_digest", "left"
    )
    matched = key_mapping.select(
        "wanted", F.coalesce("named", "fallback").alias("source")
    ).join(candidates, "source", "left")
    lookup = matched.groupBy("wanted").agg(F.max("original").alias("original"))

    resolved = salted_lookup_join(
        keyed_revisits, lookup, "wanted", ["revisit.record_id"]
    ).select(
        *(
            F.col("original" if name in inherited_cols else "revisit")[name].alias(name)
            for name in records.columns
        ),
        F.col("original.key").alias("original_key"),
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
