"""Tests for writing and reading deduplicated WARC archives. All pages and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from ringside.llm import queries, warc
from ringside.llm.warc import read_records, resolve_revisits, write_archives
from ringside.llm.warc_records import encode_gzip_record, iter_records
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support.compare import collect_sorted_tuples


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def members(archive_dir):
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


@pytest.fixture
def round_trip(documents, as_if_large, tmp_path):
    def write_and_read(rows, **options):
        spark = as_if_large()
        archive_dir = str(tmp_path / "web archive")
        write_archives(
            documents(rows, spark), archive_dir, "doc_id", "lang", "text", **options
        )
        return resolve_revisits(read_records(spark, archive_dir))

    return write_and_read


def test_round_trip_preserves_edge_case_rows_and_deduplicates_payloads(round_trip):
    rows = [*EDGE_CASE_ROWS, (8, "repeated original"), (8, "repeated original")]
    records_df = round_trip(rows)
    assert Counter(collect_sorted_tuples(records_df, "key", "payload")) == Counter(
        (None if key is None else str(key), (text or "").encode()) for key, text in rows
    )
    assert collect_sorted_tuples(
        records_df.filter("record_type = 'revisit'"), "key", "original_key"
    ) == [(None, "5"), ("1", "2"), ("4", "5"), ("4", "5"), ("8", "8")]


def test_duplicates_refer_to_one_response_unless_below_min_payload_bytes(round_trip):
    records_df = round_trip(
        [(key, "flooded" if key < 300 else "tiny") for key in range(310)],
        min_payload_bytes=5,
    )
    assert collect_sorted_tuples(
        records_df.groupBy("record_type", "original_key", "payload_bytes").count()
    ) == [
        ("response", None, 4, 10),
        ("response", None, 7, 1),
        ("revisit", "299", 7, 299),
    ]


def test_identical_rows_are_distributed_across_files(round_trip):
    records_df = round_trip([(None, "flooded")] * 600, archive_bytes=60_000)
    assert collect_sorted_tuples(
        records_df.groupBy("record_type", "payload").count()
    ) == [("response", b"flooded", 1), ("revisit", b"flooded", 599)]
    assert records_df.select("record_id").distinct().count() == 600
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(records_df.groupBy("archive").count())
        )
        < 150
    )


def test_drops_recent_duplicates_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc, "_CAPTURES_REMEMBERED", 2)
    batches = (
        pa.record_batch({"capture": list(captures)})
        for captures in ("aab", "ba", "bc", "aa")
    )
    deduplicated = warc._drop_recent_duplicates(batches)
    assert ["".join(batch["capture"].to_pylist()) for batch in deduplicated] == [
        "ab",
        "",
        "c",
        "a",
    ]


def test_writes_standard_warc_records_as_separate_gzip_members(round_trip, tmp_path):
    body = "<p>\r\n\r\nWARC/1.1\r\né"
    round_trip([(1, body, "http://a.example/x\r\nForged: header"), (2, body, None)])
    fields_by_type = {}
    for member in members(tmp_path / "web archive"):
        header, block = member.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, block[int(fields["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert fields["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(body.encode())}"
        assert (body.encode() in block) == (fields["WARC-Type"] == "response")
        fields_by_type[fields["WARC-Type"]] = fields
    response = fields_by_type["response"]
    revisit = fields_by_type["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "about:blank"
    )
    assert revisit["WARC-Target-URI"] == "http://a.example/x%0D%0AForged: header"
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")


@pytest.mark.parametrize("size", [0, 2**24])
def test_separator_restores_stripped_record_at_any_size(size):
    record = encode_gzip_record({}, bytes(size))
    assert gzip.decompress(
        warc._strip_trailing_zero(record) + b"\0"
    ) == gzip.decompress(record)


def test_external_archives_are_resolved_by_digest_and_can_be_deduplicated(
    spark, tmp_path
):
    def make_record(record_type, key, payload, refers_to=None):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{key}>",
            "Capture-Key": key,
            "WARC-Refers-To": refers_to,
        }
        fields |= {
            "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "WARC-Date": "2020-01-01T00:00:00Z",
        }
        return encode_gzip_record(fields, b"" if record_type == "revisit" else payload)

    responses = [
        make_record("warcinfo", "i", b""),
        make_record("response", "a", b"\xff"),
        make_record("response", "b", b"\xff"),
    ]
    revisits = [
        make_record("revisit", "c", b"\xff", "<a>"),
        make_record("revisit", "d", b"\xff"),
        make_record("revisit", "e", b"?"),
    ]
    (tmp_path / "one.warc").write_bytes(gzip.decompress(b"".join(responses)))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(revisits))
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path)))
    assert collect_sorted_tuples(resolved_df, "key", "original_key", "payload") == [
        ("a", None, b"\xff"),
        ("b", None, b"\xff"),
        ("c", "a", b"\xff"),
        ("d", "b", b"\xff"),
        ("e", None, None),
    ]

    write_archives(
        resolved_df.filter("payload IS NOT NULL"),
        str(tmp_path / "new"),
        "key",
        "url",
        "payload",
        "date",
    )
    rewritten_df = read_records(spark, str(tmp_path / "new")).filter(
        "record_id LIKE '<urn:uuid:%' AND date LIKE '2020%'"
    )
    assert collect_sorted_tuples(rewritten_df, "record_type", "key") == [
        ("response", "d"),
        *(("revisit", key) for key in "abc"),
    ]


def test_corrupt_archives_raise_errors(spark, tmp_path):
    record = encode_gzip_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": f"sha1:{digest(b'other')}"},
        b"payload",
    )
    for corrupt_data in (
        record[:-9],
        gzip.decompress(record)[:-6],
        b"no archive",
        b"WARC/1.1\r\n\r\n",
    ):
        with pytest.raises(ValueError, match="WARC"):
            list(iter_records(corrupt_data))
    (tmp_path / "altered.warc.gz").write_bytes(record)
    with pytest.raises(Exception, match="altered.warc.gz.*does not have its digest"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(round_trip):
    assert collect_sorted_tuples(round_trip([])) == []


def test_archived_pages_query_returns_every_page(spark, sample_dir, sample_rows):
    pages = sorted(
        (row["page_id"], row["html"].encode()) for row in sample_rows("pages")
    )
    max_key_by_payload = {payload: key for key, payload in pages}
    assert collect_sorted_tuples(queries.archived_pages(spark, sample_dir)) == [
        (
            key,
            len(body),
            digest(body),
            *(
                ("response", None)
                if key == max_key_by_payload[body]
                else ("revisit", max_key_by_payload[body])
            ),
        )
        for key, body in pages
    ]
