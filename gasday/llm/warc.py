"""Write WARC archives, make them splittable, and read them through an index.

An archive gzipped as a single stream can only be read sequentially by one task. Normalization
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of
offsets. Any task can then read any record.

Tasks do their I/O through `pyarrow.fs`, so directories must be on shared storage with a supported
URI. Files are written atomically, and each step returns a materialized manifest of its output.
The next step reads that manifest, so task retries do not produce duplicate records.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gasday.llm.arrays import SLICE_BYTES, Batches
from gasday.llm.warc_format import (
    CHUNK_BYTES,
    RECORD_END,
    CorruptArchiveError,
    format_record,
    format_uri,
    parse_fields,
    read_records,
)
from gasday.operators.skew import broadcast_if_small
from gasday.session import materialize

Row = dict[str, Any]

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 4 << 20
PAGE_URN = "urn:gasday:page:"
# The standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string, url string"
RECORD_SCHEMA = (
    "path string, offset long, record_id string, record_type string, url string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return each archive's `path`.

    Each archive is a single gzip stream of up to roughly `archive_bytes` uncompressed. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` gets the
    response record and the rest get revisit records. Record ids are `PAGE_URN` plus `page_id`.

    Null html becomes an empty payload, and a null url defaults to the record id. Duplicate rows
    each produce a record of the same type.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads = pages.where(isnotnull("page_id")).select(
        col("page_id").cast("long"), "url", coalesce("html", lit("")).alias("payload")
    )
    payloads = payloads.withColumn("payload", col("payload").cast("binary"))
    payloads = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    candidates = payloads.where(octet_length("payload") >= min_revisit_bytes)
    candidates = materialize(candidates.select("page_id", "digest"))
    duplicates = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id")
    )
    duplicates = duplicates.where(col("original") < col("max(page_id)")).select(
        "digest", "original"
    )
    revisits = candidates.join(broadcast_if_small(duplicates), "digest").where(
        "page_id > original"
    )
    # Including `page_id` in the join key avoids skew from heavily duplicated payloads.
    payloads = payloads.join(
        broadcast_if_small(revisits.distinct()), ["page_id", "digest"], "left"
    )

    def write_partition(batches: Batches) -> Batches:
        records = (_format_page_record(row, warc_date) for row in _iter_rows(batches))
        for first_record in records:
            path = f"{output_dir}/pages-{uuid.uuid4().hex}.warc.gz"
            size = 0
            # Use the fastest compression level, since normalization recompresses the stream.
            with _atomic_write(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                for record in chain([first_record], records):
                    if (size := size + stream.write(record)) >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    return materialize(payloads.mapInArrow(write_partition, "path string"))


def normalize_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each gzipped `path` to `output_dir` with one gzip member per record and an index.

    Returns each `source` with its new `path`, `index_path` and number of `records`. Headers and
    blocks are preserved byte for byte regardless of the source's member boundaries, and records
    are streamed rather than loaded into memory. A corrupt source produces an `error` and no files.
    Null paths are skipped, and duplicate paths are processed once.
    """
    schema = "source string, path string, index_path string, records long, error string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def normalize_partition(batches: Batches) -> Batches:
        for source in map(itemgetter("path"), _iter_rows(batches)):
            filename = f"{sha256(source.encode()).hexdigest()[:12]}-{posixpath.basename(source)}"
            try:
                result = _rewrite_archive(
                    source, f"{output_dir}/{filename}", compression_level
                )
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                result = {"error": str(error)}
            yield pa.RecordBatch.from_pylist(
                [{"source": source, **result}], arrow_schema
            )

    sources = materialize(archives.select("path").dropna().distinct())
    partitioned_sources = sources.repartition(max(sources.count(), 1))
    return materialize(partitioned_sources.mapInArrow(normalize_partition, schema))


def read_index(normalized: DataFrame) -> DataFrame:
    """Read the sidecar index at each `index_path`. Filter the result to read a subset of records.

    A source with an `error` fails the read unless it is filtered out first, so records are never
    dropped silently.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            if row["error"]:
                raise CorruptArchiveError(f"{row['source']}: {row['error']}")
            with io.BufferedReader(_open_input_file(row["index_path"])) as index:
                while lines := index.readlines(SLICE_BYTES):
                    entries = [
                        json.loads(line) | {"path": row["path"]} for line in lines
                    ]
                    yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return normalized.select("source", "error", "path", "index_path").mapInArrow(
        read_partition, INDEX_SCHEMA
    )


def read_archives(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read each indexed record, splitting archives across tasks in ranges of `split_bytes`.

    `payload` is the body of an HTTP block, or the entire block otherwise. Revisit records have a
    null payload and report the `payload_digest` and `payload_bytes` of the `refers_to` record.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for path, entries in groupby(_iter_rows(batches), itemgetter("path")):
            with io.BufferedReader(_open_input_file(path), 1 << 18) as archive:
                for entry in entries:
                    archive.seek(entry["offset"])
                    record = zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                    buffer.append(entry | _parse_record(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    # Index entries are much smaller than their records, so Spark must not size partitions by them.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = index.select("path", "offset", "length")
    splits = entries.repartition(
        num_partitions, "path", floor(col("offset") / split_bytes)
    )
    return splits.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for offset in range(0, batch.num_rows, 256):
            yield from batch.slice(offset, 256).to_pylist()


def _format_page_record(page: Row, warc_date: str) -> bytes:
    urn = f"{PAGE_URN}{page['page_id']}"
    payload = page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": format_uri(page["url"] or urn),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload)
    if page["original"] is None:
        return format_record(fields, block + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{PAGE_URN}{page['original']}>",
    }
    return format_record(fields | revisit_fields, block)


def _rewrite_archive(source: str, path: str, compression_level: int) -> Row:
    index_path = f"{path}.idx"
    offset = 0
    record_count = 0
    with _open_input_file(source) as compressed, _atomic_write(
        index_path
    ) as index, _atomic_write(path) as archive:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), CHUNK_BYTES
        )
        for header, fields, block in read_records(stream):
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            chunks = chain([header], block, [RECORD_END])
            length = sum(archive.write(compressor.compress(chunk)) for chunk in chunks)
            length += archive.write(compressor.flush())
            entry = {"offset": offset, "length": length} | _extract_record_metadata(
                fields
            )
            index.write(json.dumps(entry).encode() + b"\n")
            offset, record_count = offset + length, record_count + 1
    return {"path": path, "index_path": index_path, "records": record_count}


def _extract_record_metadata(fields: dict[str, str]) -> Row:
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }


def _parse_record(record: bytes) -> Row:
    _, fields, block = next(read_records(io.BytesIO(record)))
    payload, content_length = b"".join(block), ""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
        content_length = parse_fields(http_header).get("content-length", "")
    if fields.get("warc-type") == "revisit":
        return _extract_record_metadata(fields) | {
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": fields.get("warc-payload-digest"),
            "payload_bytes": (
                int(content_length) if content_length.isdecimal() else None
            ),
        }
    return _extract_record_metadata(fields) | {
        "payload_digest": f"sha256:{sha256(payload).hexdigest()}",
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _open_input_file(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file, then rename it to `uri` on success or delete it on failure."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    file = fs.open_output_stream(temp_path, compression=None, buffer_size=CHUNK_BYTES)
    try:
        with file:
            yield file
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
