"""Test that streaming jobs match batch results across restarts, crashes and late-arriving data."""

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from os import utime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from gasday.feeds import FEEDS, LIRA, MEASURES, VOLUME
from gasday.jobs.ingest import copy_history
from gasday.operators.versions import get_latest_daily_rows
from gasday.plans import sql, streams
from gasday.schemas import TABLES
from gasday.sources.data_folder import read_table, union_feeds
from gasday.sources.tables import ParquetTable
from gasday.streaming import alerts, cards, loading, monitors, pairing, runtime
from gasday.streaming.runtime import start
from tests.support import (
    LOADED_AT,
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    make_df,
    after_load,
    price_body,
    price_row,
    collect_records,
    response_row,
    run_sql,
    values,
    volume_body,
    volume_row,
    write_tables,
)


class LandingDirectory:
    """A streaming source directory where each new file's mtime is 30 days before the last one's."""

    def __init__(self, spark, folder, table):
        self.folder = folder
        self.table = table
        self.numbers = count()
        self.stream = runtime.read_parquet_stream(spark, str(folder), TABLES[table])

    def land(self, rows):
        file_index = next(self.numbers)
        staging_path = self.folder / "_arriving"
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        utime(staging_path, (0, LOADED_AT.timestamp() - file_index * 30 * 86_400))
        staging_path.rename(self.folder / f"{file_index}.parquet")


@dataclass
class StreamingJobSpec:
    table: str
    start: Callable
    read: Callable
    last_write: str


def raw_rows(warehouse):
    raw_df = union_feeds(lambda feed: warehouse.raw(feed).read())
    return raw_df.select("feed", "market_id", "gas_day", *MEASURES, "created_dt")


STREAMING_JOBS = {
    "stream_ingest": StreamingJobSpec(
        "feed_responses", loading.start_ingest, raw_rows, "response_log"
    ),
    "stream_mart": StreamingJobSpec(
        "feed_responses",
        loading.start_mart,
        lambda warehouse: get_latest_daily_rows(warehouse.mart.read()).drop("ts"),
        "day_winners",
    ),
    "stream_current_price": StreamingJobSpec(
        "raw_prices",
        cards.start_price_cards,
        lambda warehouse: cards.get_price_cards_table(warehouse).read().drop("days"),
        "live_price_cards",
    ),
    "stream_monthly_volume": StreamingJobSpec(
        "raw_volumes",
        cards.start_monthly_volumes,
        lambda warehouse: cards.get_monthly_volumes_table(warehouse).read(),
        "live_monthly_volume",
    ),
    "stream_correction_alerts": StreamingJobSpec(
        "feed_responses",
        alerts.start_correction_alerts,
        lambda warehouse: alerts.correction_alerts(warehouse).read(),
        "correction_alerts",
    ),
    "stream_feed_pairing": StreamingJobSpec(
        "feed_responses", pairing.start_feed_pairing, pairing.feed_pairing, "feed_pairs"
    ),
    "stream_feed_health": StreamingJobSpec(
        "feed_responses",
        monitors.start_feed_health,
        lambda warehouse: monitors.feed_health(warehouse).read(),
        "feed_health",
    ),
    "stream_failure_incidents": StreamingJobSpec(
        "feed_responses",
        monitors.start_failure_incidents,
        lambda warehouse: monitors.failure_incidents(warehouse).read(),
        "failure_incidents",
    ),
}


def start_and_fail_before_commit(stream, checkpoint, process_batch, *args, **kwargs):
    def process_batch_then_crash(batch_df, batch_name):
        process_batch(batch_df, batch_name)
        raise SimulatedCrash

    return start(stream, checkpoint, process_batch_then_crash, *args, **kwargs)


def test_mart_merges_out_of_order_loads_and_late_arriving_days(
    spark, warehouse, tmp_path
):
    landing = LandingDirectory(spark, tmp_path, "feed_responses")

    def load_and_read_mart(*responses):
        landing.land(responses)
        loading.start_mart(warehouse, landing.stream).awaitTermination()
        return values(get_latest_daily_rows(warehouse.mart.read()), LIRA, VOLUME)

    prices = response_row(1, "prices", price_body(("2025-02-01", 5), ("2024-03-01", 6)))
    volumes = response_row(2, "volumes", volume_body(("2025-02-01", 1)))
    assert load_and_read_mart(prices, volumes) == [(5, 1)]
    earlier_prices = response_row(
        3, "prices", price_body(("2025-02-01", 9)), received_at=after_load(days=-1)
    )
    late_volumes = response_row(4, "volumes", volume_body(("2024-03-01", 2)))
    assert load_and_read_mart(earlier_prices, late_volumes, prices) == [(6, 2), (9, 1)]

    landing.land([response_row(5, "volumes", volume_body(("2025-02-01", 0)))])
    loading.start_ingest(warehouse, landing.stream).awaitTermination()
    loading.start_mart(warehouse, landing.stream, max_pending=1).awaitTermination()
    assert values(warehouse.mart.read(), LIRA, VOLUME) == [(6, 2), (9, 0)]


def test_new_mart_merges_history_with_first_batch(spark, warehouse, tmp_path):
    earlier_prices = response_row(
        1, "prices", price_body(("2025-02-01", 5)), received_at=after_load(days=-1)
    )
    data_dir = write_tables(
        tmp_path,
        raw_prices=[price_row("2025-02-01", 7)] * 2,
        raw_volumes=[volume_row("2025-02-01", None)],
        feed_responses=[
            earlier_prices,
            earlier_prices,
            response_row(2, "volumes", None),
        ],
    )
    streams.stream_mart(spark, data_dir, warehouse.root)
    assert values(warehouse.mart.read(), LIRA, VOLUME) == [(5, None)]
    assert warehouse.mart.versions.current().number == 1


@pytest.mark.parametrize(("market", "lands", "price"), [(1, False, 7), (None, True, 5)])
def test_history_is_merged_separately_when_no_batch_arrives_or_market_is_null(
    spark, warehouse, tmp_path, market, lands, price
):
    for feed, make_row in zip(FEEDS, (price_row, volume_row)):
        warehouse.raw(feed).append(
            make_df(spark, feed.table, [make_row("2025-02-01", 7, market=market)])
        )
    landing = LandingDirectory(spark, tmp_path, "feed_responses")
    if lands:
        prices = response_row(
            1, "prices", price_body(("2025-02-01", 5)), market_id=market
        )
        volumes = response_row(
            2, "volumes", volume_body(("2025-02-01", 5)), market_id=market
        )
        landing.land(
            [row | {"received_at": after_load(days=1)} for row in (prices, volumes)]
        )
    loading.catch_up_mart(warehouse, landing.stream)
    assert values(get_latest_daily_rows(warehouse.mart.read()), "market_id", LIRA) == [
        (market, price)
    ]


@contextmanager
def only_february_is_touched(*tables):
    """Assert that no month partition except February 2025 is read, or changed in the given tables."""

    def get_other_month_partitions(folders):
        return {
            name
            for name in folders
            if "month=" in name and not name.endswith("2025-02-01")
        }

    partitions_before = [
        get_other_month_partitions(table.versions.current().folders) for table in tables
    ]
    read_patch = mock.patch.object(
        ParquetTable, "_read", autospec=True, side_effect=ParquetTable._read
    )
    with read_patch as read_spy:
        yield
    assert not get_other_month_partitions(
        name for call in read_spy.call_args_list for name in call.args[1]
    )
    assert [
        get_other_month_partitions(table.versions.current().folders) for table in tables
    ] == partitions_before
    assert all(partitions_before)


def test_single_day_batch_skips_other_mart_partitions(spark, warehouse, tmp_path):
    for feed, make_row in zip(FEEDS, (price_row, volume_row)):
        existing_rows = [
            make_row(day, 7, after_load(days=1)) for day in ("2024-12-05", "2025-02-01")
        ]
        warehouse.raw(feed).append(make_df(spark, feed.table, existing_rows))
    landing = LandingDirectory(spark, tmp_path, "feed_responses")
    loading.start_mart(warehouse, landing.stream).awaitTermination()
    landing.land([response_row(1, "prices", price_body(("2025-02-01", 5)))])
    with only_february_is_touched(warehouse.mart):
        loading.start_mart(warehouse, landing.stream, max_pending=1).awaitTermination()
    assert values(warehouse.mart.read(), LIRA) == [5, 7]


def test_alerts_and_incidents_skip_other_month_partitions(spark, warehouse, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "feed_responses")
    days = ("2024-12-05", "2025-02-01")
    history_table = warehouse.raw(FEEDS[0])
    history_table.append(
        make_df(spark, "raw_prices", [price_row(day, 7) for day in days])
    )
    alerts_table = alerts.correction_alerts(warehouse)
    incidents_table = monitors.failure_incidents(warehouse)

    def process_correction_and_failure(response_id, day):
        bodies = {response_id: price_body((day, response_id)), -response_id: None}
        landing.land(
            [response_row(n, "prices", bodies[n], received_at=day) for n in bodies]
        )
        alerts.start_correction_alerts(
            warehouse, landing.stream, history_table.read()
        ).awaitTermination()
        monitors.start_failure_incidents(warehouse, landing.stream).awaitTermination()

    process_correction_and_failure(1, days[0])
    with only_february_is_touched(alerts_table, incidents_table.days.table):
        process_correction_and_failure(2, days[1])
    assert (
        values(alerts_table.read(), "new_price") == [1, 2]
        and incidents_table.read().count() == 2
    )


def test_late_failure_merges_two_incidents_in_running_query(spark, warehouse, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "feed_responses")
    query = monitors.start_failure_incidents(
        warehouse, landing.stream, every="100 milliseconds"
    )

    def load_and_read_incidents(*minute_offsets):
        landing.land(
            [
                response_row(n, "prices", "", received_at=after_load(minutes=n))
                for n in minute_offsets
            ]
        )
        query.processAllAvailable()
        return values(
            monitors.failure_incidents(warehouse).read(), "ended_at", "failure_count"
        )

    try:
        assert load_and_read_incidents(0, 60) == [
            (LOADED_AT, 1),
            (after_load(minutes=60), 1),
        ]
        assert load_and_read_incidents(30, 60) == [(after_load(minutes=60), 3)]
        midnight_offset = 15 * 60
        assert load_and_read_incidents(midnight_offset - 15, midnight_offset + 15)[
            1:
        ] == [(after_load(minutes=915), 2)]
    finally:
        query.stop()


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, tmp_path, small_dir):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    responses_df = read_table(spark, small_dir, "feed_responses")
    responses_df.repartition(2).write.partitionBy("feed").parquet(
        f"{data_dir}/feed_responses.parquet"
    )
    for _ in range(2):
        actual = collect_records(
            streams.stream_ingest(spark, str(data_dir), str(output_dir))
        )
        assert_same_rows(
            actual, run_sql(small_dir, sql.load_statement("stream_ingest"))
        )
    assert len(list(output_dir.glob("response_log.parquet/load=*"))) >= 3
    assert not (output_dir / "_replay").exists()


def test_small_monthly_totals_use_one_file_per_month_regardless_of_state_partitioning(
    spark, warehouse, tmp_path
):
    landing = LandingDirectory(spark, tmp_path, "raw_volumes")
    days = ("2025-01-31", "2025-02-01")
    landing.land(
        [volume_row(day, 1, market=market) for day in days for market in range(20)]
    )
    cards.start_monthly_volumes(warehouse, landing.stream).awaitTermination()
    totals_df = cards.get_monthly_volumes_table(warehouse).read()
    assert values(totals_df, "day_count", VOLUME) == [(1, 1)] * 40
    assert len(totals_df.inputFiles()) == len(days)


def test_monthly_totals_keep_null_keys_and_ignore_duplicates_and_empty_batches(
    spark, warehouse, tmp_path
):
    landing = LandingDirectory(spark, tmp_path, "raw_volumes")
    null_key_rows = [volume_row("2025-02-01", 2, market=None), volume_row(None, 3)]
    corrected_null_rows = [
        volume_row("2025-02-01", None),
        volume_row("2025-02-01", 9, after_load(days=1)),
    ]
    for rows in (null_key_rows * 2, [], null_key_rows + corrected_null_rows):
        landing.land(rows)
    stream = runtime.read_parquet_stream(
        spark, str(tmp_path), TABLES["raw_volumes"], files_per_batch=1
    )
    cards.start_monthly_volumes(warehouse, stream).awaitTermination()
    actual = values(
        cards.get_monthly_volumes_table(warehouse).read(),
        VOLUME,
        "market_id",
        "day_count",
    )
    assert actual == [(None, 1, 0), (None, 1, 1), (2, None, 1)]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, small_dir
):
    streams.stream_monthly_volume(spark, small_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "_checkpoints/monthly_volume/offsets/0").read_text()
    assert all(spark.conf.get(key, None) is None for key in runtime.STATE_SETTINGS)
