"""Tests for response and export file ingestion. Malformed bodies and files are synthetic."""

import uuid
from datetime import date
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gasday.feeds import PRICES, VOLUME, VOLUMES
from gasday.jobs.ingest import (
    append_raw,
    ingest_exports,
    ingest_responses,
    ingest_with_quarantine,
)
from gasday.operators.constraints import ConstraintError
from gasday.session import ADAPTIVE_PARTITION_SETTINGS
from gasday.sources.deliveries import Period, read_log_for_period
from gasday.sources.warehouse import Warehouse
from tests.support import (
    LOADED_AT,
    SimulatedCrash,
    make_df,
    after_load,
    price_body,
    response_row,
    stop_before_publishing,
    values,
    volume_body,
    volume_row,
)

VALID_RESPONSE = response_row(
    1, "volumes", volume_body(("2025-01-30", 1), ("2025-01-30", None))
)
PARTLY_INVALID_RESPONSE = response_row(
    2, "volumes", volume_body(("2025-01-31", 2), ("2025-02-01", "x"))
)
HTML_RESPONSE = response_row(3, "prices", "<html>")
PRICE_RESPONSE_503 = response_row(
    4, "prices", price_body(("2025-01-30", 9)), http_status=503
)


@pytest.fixture
def responses(spark):
    return make_df(
        spark,
        "feed_responses",
        [
            VALID_RESPONSE,
            VALID_RESPONSE,
            PARTLY_INVALID_RESPONSE,
            HTML_RESPONSE,
            PRICE_RESPONSE_503,
        ],
    )


def test_response_is_fully_loaded_or_logged_with_rejection_reason(warehouse, responses):
    ingest_responses(warehouse, responses)
    loaded_df = warehouse.raw(VOLUMES).read()
    assert values(loaded_df, "item_index", VOLUME, "created_dt") == [
        (0, 1, LOADED_AT),
        (1, None, LOADED_AT),
    ]
    assert len({uuid.UUID(row_id) for row_id in values(loaded_df, "id")}) == 2
    assert values(warehouse.response_log.read(), "response_id", "reason", "body") == [
        (1, None, None),
        (2, "not_number", PARTLY_INVALID_RESPONSE["body"]),
        (3, "not_json", "<html>"),
        (4, None, None),
    ]


def test_large_load_is_split_into_tasks_of_bounded_size(spark, warehouse, monkeypatch):
    bytes_per_task = 10 * len(PARTLY_INVALID_RESPONSE["body"])
    monkeypatch.setattr(
        "gasday.jobs.ingest.TEXT_BYTES_PER_TASK", bytes_per_task, raising=False
    )
    response_rows = [
        PARTLY_INVALID_RESPONSE | {"response_id": n} for n in [*range(150), 0]
    ]
    ingest_with_quarantine(warehouse, make_df(spark, "feed_responses", response_rows))
    for df in (warehouse.quarantine.read(), warehouse.raw(VOLUMES).read()):
        assert values(df, "response_id") == list(range(150))
        assert max(values(df.groupBy("_metadata.file_name").count(), "count")) <= 20


def test_skips_ingested_responses_and_appends_reloads(spark, warehouse, responses):
    ingest_responses(warehouse, responses)
    reload = VALID_RESPONSE | {"response_id": 5, "received_at": after_load(days=1)}
    ingest_responses(
        warehouse, make_df(spark, "feed_responses", [VALID_RESPONSE, reload])
    )
    assert values(warehouse.raw(VOLUMES).read(), "response_id") == [1, 1, 5, 5]


def test_log_read_prunes_files_outside_period(spark, warehouse):
    daily_responses = [
        VALID_RESPONSE | {"response_id": day, "received_at": after_load(days=day)}
        for day in (-30_000, 0, 1)
    ]
    for response in daily_responses:
        ingest_responses(
            warehouse, make_df(spark, "feed_responses", [response]), (VOLUMES,)
        )
    late_duplicate_df = make_df(spark, "feed_responses", daily_responses[:1])
    log_df = read_log_for_period(warehouse.response_log, Period.of(late_duplicate_df))
    assert len(log_df.inputFiles()) == 1 and values(log_df, "response_id") == [-30_000]
    mixed_batch_df = make_df(spark, "feed_responses", daily_responses[::2])
    log_df = read_log_for_period(warehouse.response_log, Period.of(mixed_batch_df))
    assert len(log_df.inputFiles()) == 2 and values(log_df, "response_id") == [
        -30_000,
        1,
    ]


def test_period_counts_days_with_null_body_and_bytes_with_null_timestamp(spark):
    null_body_row = VALID_RESPONSE | {
        "response_id": 2,
        "body": None,
        "received_at": after_load(days=2),
    }
    null_timestamp_row = VALID_RESPONSE | {
        "response_id": None,
        "body": "ğ",
        "received_at": None,
    }
    responses_df = make_df(
        spark,
        "feed_responses",
        [VALID_RESPONSE, VALID_RESPONSE, null_body_row, null_timestamp_row],
    )
    first, last = (
        int(instant.timestamp()) for instant in (LOADED_AT, after_load(days=2))
    )
    span = first * 10**6, last * 10**6, frozenset({first // 86_400, last // 86_400})
    assert Period.of(responses_df) == Period(*span)
    assert Period.of(responses_df, "body") == Period(
        *span, 2 * len(VALID_RESPONSE["body"]) + 2
    )
    assert Period.of(responses_df.limit(0), "body") == Period(0, 0, frozenset({0}))


def test_feeds_load_independently_and_rerun_appends_only_missing_rows(
    warehouse, responses
):
    with stop_before_publishing("raw_volumes"), pytest.raises(SimulatedCrash):
        ingest_responses(warehouse, responses)
    assert warehouse.raw(VOLUMES).is_empty()
    ids = values(warehouse.raw(PRICES).read(), "id")
    ingest_responses(warehouse, responses)
    assert values(warehouse.raw(PRICES).read(), "id") == ids != []
    assert warehouse.raw(VOLUMES).read().count() == 2


@pytest.mark.parametrize(
    "step", ["quarantine", "raw_prices", "raw_volumes", "response_log"]
)
def test_items_are_written_exactly_once_when_new_data_arrives_after_crash(
    spark, warehouse, responses, step
):
    with stop_before_publishing(step), pytest.raises(SimulatedCrash):
        ingest_with_quarantine(warehouse, responses)
    new_response = PARTLY_INVALID_RESPONSE | {
        "response_id": 5,
        "received_at": after_load(days=1),
    }
    ingest_with_quarantine(
        warehouse, responses.union(make_df(spark, "feed_responses", [new_response]))
    )
    tables = warehouse.raw(PRICES), warehouse.raw(VOLUMES), warehouse.quarantine
    assert [values(table.read(), "response_id", "item_index") for table in tables] == [
        [(4, 0)],
        [(1, 0), (1, 1), (2, 0), (5, 0)],
        [(2, 1), (3, -1), (5, 1)],
    ]


def test_crash_recovery_is_idempotent_after_intervening_jobs(
    spark, warehouse, responses
):
    with stop_before_publishing("response_log"), pytest.raises(SimulatedCrash):
        ingest_responses(warehouse, responses)
    ingest_responses(
        warehouse,
        make_df(spark, "feed_responses", [PRICE_RESPONSE_503 | {"response_id": 5}]),
    )
    ingest_responses(warehouse, responses)
    assert values(warehouse.raw(PRICES).read(), "response_id") == [4, 5]
    assert values(warehouse.raw(VOLUMES).read(), "response_id") == [1, 1]
    rejected_df = warehouse.response_log.read().filter("NOT accepted")
    actual = values(rejected_df, "response_id", "item_index", "item_count")
    assert actual == [(2, 1, 2), (3, None, None)]


@pytest.mark.parametrize("step", ["export_rows", "export_log"])
def test_export_lines_are_written_exactly_once_when_new_data_arrives_after_crash(
    spark, warehouse, step
):
    base_export = {
        "market_id": 1,
        "feed": "volumes",
        "content": "gasDay;tradeVolume\n31.01.2025;1",
    }
    exports = [
        base_export
        | {"export_id": export_id, "received_at": after_load(days=export_id)}
        for export_id in (1, 2)
    ]
    with stop_before_publishing(step), pytest.raises(SimulatedCrash):
        ingest_exports(warehouse, make_df(spark, "feed_exports", exports[:1]))
    ingest_exports(warehouse, make_df(spark, "feed_exports", exports))
    assert values(warehouse.export_rows.read(), "export_id") == [1, 2]


def test_unknown_feed_responses_load_once_feed_is_defined(warehouse, responses):
    ingest_responses(warehouse, responses, (PRICES,))
    assert values(warehouse.response_log.read(), "reason").count("unknown_feed") == 2
    for _ in range(2):
        ingest_responses(warehouse, responses)
    assert [warehouse.raw(feed).read().count() for feed in (PRICES, VOLUMES)] == [1, 2]


def test_small_load_writes_one_file_regardless_of_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    for name in ADAPTIVE_PARTITION_SETTINGS:
        session.conf.unset(name)
    warehouse = Warehouse.at(session)
    response_rows = [
        VALID_RESPONSE | {"response_id": response_id} for response_id in range(50)
    ]
    ingest_responses(warehouse, make_df(session, "feed_responses", response_rows))
    assert len(warehouse.raw(VOLUMES).read().inputFiles()) == 1
    assert all(
        session.conf.get(name, None) is None for name in ADAPTIVE_PARTITION_SETTINGS
    )


def test_loads_valid_items_and_quarantines_invalid_items(warehouse, responses):
    ingest_with_quarantine(warehouse, responses)
    assert values(warehouse.raw(VOLUMES).read(), VOLUME) == [None, 1, 2]
    quarantined_df = warehouse.quarantine.read()
    assert values(quarantined_df, "response_id", "item_index", "reason", "content") == [
        (2, 1, "not_number", '{"gasDay":"2025-02-01","tradeVolume":"x"}'),
        (3, -1, "bad_envelope", "<html>"),
    ]


@pytest.mark.parametrize(
    ("bad", "message"),
    [
        (volume_row(None, 1), "null gas_day: 1"),
        (volume_row("2025-01-30", 1, id=None), "null id: 1"),
        (volume_row("2025-01-30", 1, id="new"), "repeated id: 1"),
        (volume_row("2025-01-30", 1, id="stored"), "repeated id: 1"),
    ],
)
def test_constraint_violation_rejects_entire_load(spark, warehouse, bad, message):
    table = warehouse.raw(VOLUMES)
    append_raw(
        table, make_df(spark, "raw_volumes", [volume_row("2025-01-29", 1, id="stored")])
    )
    with pytest.raises(ConstraintError, match=message):
        append_raw(
            table,
            make_df(spark, "raw_volumes", [volume_row("2025-01-31", 1, id="new"), bad]),
        )
    assert values(table.read(), "id") == ["stored"]


def test_rejects_generated_id_that_already_exists(spark, warehouse):
    table = warehouse.raw(VOLUMES)
    df = make_df(spark, "raw_volumes", [volume_row("2025-01-29", 1)]).drop("id")
    fixed_uuid_mock = mock.Mock(uuid4=lambda: uuid.UUID(int=0))
    with mock.patch("gasday.jobs.ingest.uuid", fixed_uuid_mock):
        with mock.patch.object(F, "uuid", lambda: lit(str(uuid.UUID(int=1)))):
            append_raw(table, df)
            with pytest.raises(ConstraintError, match="repeated id: 1"):
                append_raw(table, df)


def test_export_is_fully_loaded_or_logged_with_rejection_reason(spark, warehouse):
    valid_csv = "gasDay;tradeVolume\n31.01.2025;12.345,67\n"
    cases = {
        valid_csv: None,
        "tradeVolume;gasDay": None,
        "": "no_content",
        "gasDay;TradeVolume\n31.01.2025;1": "missing_key",
        valid_csv + "01.02.2025;1;": "field_count",
        valid_csv + "Total;1": "bad_day",
        valid_csv + "01.02.2025;": "not_number",
    }
    metadata = {"market_id": 1, "feed": "volumes", "received_at": LOADED_AT}
    exports = [
        metadata | {"export_id": export_id, "content": content}
        for export_id, content in enumerate(cases)
    ]
    ingest_exports(warehouse, make_df(spark, "feed_exports", exports * 2))
    assert values(warehouse.export_rows.read(), "line_no", "gas_day", VOLUME) == [
        (1, date(2025, 1, 31), Decimal("12345.67"))
    ]
    log_entries = values(warehouse.export_log.read(), "export_id", "reason")
    assert log_entries == list(enumerate(cases.values()))
