"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f]|^ | $")


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and `payload` is the raw block without any HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def encode_gzip_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting null headers and percent-encoding control characters."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        f"{name}: {_UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)}"
        for name, value in fields.items()
        if value is not None
    )
    encoded_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([encoded_headers, _BLANK_LINE, block, _BLANK_LINE]),
        _GZIP_LEVEL,
        wbits=31,
    )


def iter_records(archive: bytes) -> Iterator[Record]:
    """Lazily yield the records of a plain or gzipped archive. Raise `ValueError` if it is corrupt or truncated."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_next_record(stream)
            elif line.strip():
                raise ValueError(f"{line[:40]!r} where a WARC record should begin")
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError(f"damaged WARC archive: {error}") from error


def _read_next_record(stream: io.BufferedIOBase) -> Record:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(block := stream.read(int(length))) < int(length):
        raise ValueError(
            f"WARC record {headers.get('warc-record-id')} has no length or is cut short"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(_BLANK_LINE)[2] if is_http else block)
