"""Test ingestion of responses and exports saved as plain files."""

from decimal import Decimal
from os import utime

from gasday.feeds import VOLUME, VOLUMES
from gasday.jobs.ingest import ingest_exports, ingest_responses
from gasday.sources.files import read_export_files, read_response_files
from tests.support import LOADED_AT, values, volume_body


def save(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    utime(path, (0, LOADED_AT.timestamp()))


def test_multiline_response_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    for run_id in (1, 2):
        body = volume_body(("2025-01-30", run_id)).replace(",", ",\n")
        save(tmp_path / f"feed=volumes/market_id=7/run_id={run_id}/answer.json", body)
        ingest_responses(warehouse, read_response_files(spark, str(tmp_path)))
    actual = values(warehouse.raw(VOLUMES).read(), "market_id", VOLUME, "created_dt")
    assert actual == [(7, 1, LOADED_AT), (7, 2, LOADED_AT)]


def test_export_files_support_custom_delimiter(spark, warehouse, tmp_path):
    content = "\ufefftradeVolume\tgasDay\r\n12.345,67\t31.01.2025\r\n"
    save(tmp_path / "feed=volumes/market_id=7/january.tsv", content)
    ingest_exports(warehouse, read_export_files(spark, str(tmp_path)), delimiter="\t")
    assert values(warehouse.export_rows.read(), "market_id", VOLUME) == [
        (7, Decimal("12345.67"))
    ]
