"""Test writing, normalizing and reading WARC files with synthetic pages, hosts and corruption."""

import gzip
import json
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from gasday.llm import queries, warc
from gasday.llm.warc_format import format_record
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_records, values

NESTED_WARC = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 5
PAGES = [
    (7, "https://a.invalid/7", "é" * 50),
    (3, "https://a.invalid/ü b\r\nWARC-Type: forged", "é" * 50),
    (9, None, "é" * 50),
    (9, None, "é" * 50),
    (-1, "", "x" * 99),
    (2, "https://a.invalid/2", "x" * 99),
    (4, "https://a.invalid/4", None),
    (5, "https://a.invalid/5", ""),
    (6, "https://a.invalid/6", NESTED_WARC),
    (6, "https://a.invalid/6", NESTED_WARC),
    (8, "https://a.invalid/8", "long " * 600_000),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def normalize(spark, folder, *archives):
    paths = [None]
    for i, content in enumerate(archives):
        paths += 2 * [str(folder / f"{i}.warc.gz")]
        Path(paths[-1]).write_bytes(content)
    paths_df = spark.createDataFrame([(path,) for path in paths], "path string")
    return warc.normalize_archives(paths_df, str(folder / "indexed"))


def test_round_trip_preserves_pages(spark, tmp_path):
    pages_df = make_pages_df(spark, [*PAGES, (None, None, "no id")]).coalesce(1)
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "whole"), archive_bytes=1_500
    )
    assert archives_df.count() > 1
    for path in values(archives_df, "path"):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(Path(path).read_bytes())
            and not decompressor.unused_data
        )
    index_df = warc.read_index(
        warc.normalize_archives(archives_df, str(tmp_path / "indexed"))
    )
    result_df = warc.read_archives(index_df, split_bytes=300)

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        revisit_fields = "revisit", f"{warc.PAGE_URN}3", None
        record_fields = (
            revisit_fields if page_id in (7, 9) else ("response", None, payload)
        )
        digest = f"sha256:{sha256(payload).hexdigest()}"
        expected.append(
            (f"{warc.PAGE_URN}{page_id}", len(payload), digest, *record_fields)
        )
    columns = (
        "record_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert values(result_df, *columns) == sorted(expected)
    assert "https://a.invalid/%C3%BC%20b%0D%0AWARC-Type:%20forged" in values(
        result_df, "url"
    )


def test_each_record_becomes_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        b"WARC/1.0\r\nNote: folded\r\n line\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
        format_record({"WARC-Type": "resource"}, bytes(range(256)) * 9_000),
        format_record({"WARC-Type": "metadata"}, NESTED_WARC.encode()),
    ]
    uncompressed = b"".join(records)
    misaligned_archive = gzip.compress(uncompressed[:30]) + gzip.compress(
        uncompressed[30:]
    )
    results = collect_records(
        normalize(spark, tmp_path, gzip.compress(uncompressed), misaligned_archive)
    )
    assert [result["records"] for result in results] == [3, 3]
    for result in results:
        data = Path(result["path"]).read_bytes()
        entries = map(json.loads, Path(result["index_path"]).read_text().splitlines())
        members = [data[entry["offset"] :][: entry["length"]] for entry in entries]
        assert [zlib.decompress(member, 31) for member in members] == records
        assert b"".join(members) == data


@pytest.mark.parametrize(
    "damaged",
    [
        b"not gzip",
        gzip.compress(NESTED_WARC.encode())[:-12],
        gzip.compress(NESTED_WARC.encode()[:-6]),
        gzip.compress(NESTED_WARC.encode() + b"WARC/1.1\r\nContent-Le"),
        gzip.compress(b"WARC/1.1\r\nContent-Length: -3\r\n\r\n"),
        gzip.compress(b"<html>"),
    ],
    ids=["plain", "cut stream", "cut block", "cut head", "bad length", "no archive"],
)
def test_corrupt_archive_reports_error_and_leaves_no_output(spark, tmp_path, damaged):
    (result,) = collect_records(normalize(spark, tmp_path, damaged))
    assert result["error"] and result["path"] is None
    assert list((tmp_path / "indexed").iterdir()) == []


def test_read_index_raises_on_corrupt_archive(spark, tmp_path):
    normalized_df = normalize(
        spark, tmp_path, b"not gzip", gzip.compress(NESTED_WARC.encode())
    )
    assert warc.read_index(normalized_df.where("error IS NULL")).count() == 5
    with pytest.raises(PythonException, match="0.warc.gz"):
        warc.read_index(normalized_df).count()


def test_normalization_is_idempotent(spark, tmp_path):
    first_df, second_df = (
        normalize(spark, tmp_path, gzip.compress(NESTED_WARC.encode()))
        for _ in range(2)
    )
    assert (
        collect_records(first_df) == collect_records(second_df)
        and len(list((tmp_path / "indexed").iterdir())) == 2
    )
    assert (
        values(warc.read_archives(warc.read_index(second_df)), "payload")
        == [b"abc"] * 5
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_archived_pages_query_matches_reference_sql(spark, tmp_path, rows):
    for table in ("pages", "documents", "benchmark"):
        make_pages_df(spark, rows).toPandas().astype({"html": "string"}).to_parquet(
            tmp_path / f"{table}.parquet"
        )
    expected = run_corpus_sql(str(tmp_path), queries.ARCHIVED_PAGES_SQL)
    assert_same_rows(
        collect_records(queries.archived_pages(spark, str(tmp_path))), expected
    )
