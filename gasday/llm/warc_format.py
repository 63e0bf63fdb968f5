"""Streaming parsing and serialization of WARC 1.1 records."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

CRLF = b"\r\n"
RECORD_END = CRLF + CRLF
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 16 << 20
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))


class CorruptArchiveError(ValueError):
    """Raised when a stream contains malformed or truncated WARC records."""


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items())
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def format_uri(uri: str) -> str:
    """Percent-encode characters that are not allowed in a header, such as line breaks."""
    return quote(uri, safe=_PRINTABLE)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    pairs = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Yield each record's raw header, parsed fields and an iterator over its block's chunks.

    Each block must be fully consumed before advancing to the next record. Records are delimited
    only by Content-Length, so a block may itself contain an archive.
    """
    while header := _read_header(stream):
        fields = parse_fields(header)
        content_length = fields.get("content-length", "")
        if not content_length.isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        yield header, fields, _read_block(stream, int(content_length))


def _read_header(stream: BinaryIO) -> bytes:
    while (header := stream.readline(MAX_HEADER_BYTES)) in (CRLF, b"\n"):
        pass
    if header and not header.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    line = header
    while line not in (CRLF, b"\n", b""):
        if not (line := stream.readline(MAX_HEADER_BYTES - len(header))):
            raise CorruptArchiveError("the head of a record does not end")
        header += line
    return header


def _read_block(stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
