"""Tests for the mart and its report cards, using two loads with hand-computed expected results."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from gasday.feeds import EURO, FEEDS, LIRA, PRICES, VOLUME, VOLUMES
from gasday.jobs.compaction import compact_history, deduplicate_raw
from gasday.operators.mart import build_instant_mart, build_mart
from gasday.operators.versions import deduplicate_loads
from gasday.reports import cards
from gasday.sources.data_folder import read_raw
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    at,
    make_df,
    after_load,
    price_row,
    collect_records,
    values,
    volume_row,
)

NEXT_DAY = after_load(days=1)
EXPECTED_MART = [
    (date(2025, 1, 29), 360, 13400, None),
    (date(2025, 1, 30), 362, 13500, 200),
    (date(2025, 1, 31), None, 13230, 300),
    (date(2025, 2, 2), 372, 13891.5, 400),
]


@pytest.fixture(scope="module")
def raw(spark):
    """Return raw feeds with a correction, null measures, a missing day each and a month boundary."""
    prices = [
        ("01-30", 360, 13400, LOADED_AT),
        ("01-31", 362, 13500, LOADED_AT),
        ("02-01", None, 13230, LOADED_AT),
        ("02-02", 355, 13200, LOADED_AT),
        ("01-31", 365, 13600, NEXT_DAY),
        ("02-03", 372, 13891.5, NEXT_DAY),
    ]
    volumes = [
        ("01-29", 50, LOADED_AT),
        ("01-30", None, LOADED_AT),
        ("01-31", 200, LOADED_AT),
        ("02-01", 300, LOADED_AT),
        ("01-31", 250, NEXT_DAY),
        ("02-03", 400, NEXT_DAY),
    ]
    format_midnight = "2025-{}T00:00:00+03:00".format
    prices = [
        price_row(format_midnight(day), lira, loaded_at) | {EURO: euro}
        for day, euro, lira, loaded_at in prices
    ]
    volumes = [
        volume_row(format_midnight(day), volume, loaded_at)
        for day, volume, loaded_at in volumes
    ]
    return make_df(spark, "raw_prices", prices), make_df(spark, "raw_volumes", volumes)


def collect_mart_values(mart_df):
    return values(mart_df, "gas_day", EURO, LIRA, VOLUME)


def get_input_files(table):
    return sorted(Path(urlparse(uri).path) for uri in table.read().inputFiles())


def test_inner_joins_first_loads_on_utc_day(raw):
    assert collect_mart_values(build_mart(*raw)) == EXPECTED_MART


def test_keep_last_applies_corrections(raw):
    corrected_row = (date(2025, 1, 30), 365, 13600, 250)
    assert collect_mart_values(build_mart(*raw, keep="last")) == [
        EXPECTED_MART[0],
        corrected_row,
        *EXPECTED_MART[2:],
    ]
    with pytest.raises(ValueError, match="keep"):
        build_mart(*raw, keep="newest")


def test_all_price_days_distinguishes_missing_volume_row_from_null_volume(raw):
    null_volume_df = build_mart(*raw, all_price_days=True).filter(f"{VOLUME} IS NULL")
    assert values(null_volume_df, LIRA, "has_volume_row") == [
        (13200, False),
        (13400, True),
    ]


def test_market_time_zone_shifts_volume_into_next_month(spark, raw):
    markets_df = make_df(
        spark, "markets", [{"market_id": 1, "time_zone": "Europe/Istanbul"}]
    )
    monthly_df = cards.monthly_volume(build_mart(*raw, markets=markets_df))
    assert values(monthly_df, "month", VOLUME) == [
        (date(2025, 1, 1), 200),
        (date(2025, 2, 1), 700),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_breaks_ties_by_lowest_value_and_does_not_fill_nulls(
    spark, partitions
):
    tied_rows = [volume_row("2025-01-01", volume) for volume in (7, None, 5)]
    backfilled_rows = [
        volume_row("2025-01-02", None),
        volume_row("2025-01-02", 9, NEXT_DAY),
    ]
    df = make_df(spark, "raw_volumes", tied_rows + backfilled_rows).repartition(
        partitions
    )
    assert values(deduplicate_loads(df, "first"), VOLUME) == [None, 5]
    assert values(deduplicate_loads(df, "last"), VOLUME) == [5, 9]


def test_same_day_timestamps_fan_out_join_unless_deduplicated_by_day(spark):
    prices_df = make_df(
        spark, "raw_prices", [price_row(f"2025-01-01T0{hour}", 1) for hour in (1, 2)]
    )
    volumes_df = make_df(
        spark, "raw_volumes", [volume_row(f"2025-01-01T0{hour}", 1) for hour in "123"]
    )
    assert build_instant_mart(prices_df, volumes_df).count() == 6
    assert build_mart(prices_df, volumes_df).count() == 1


def test_date_range_is_inclusive_and_sorted(raw):
    series_df = cards.daily_price_volume(
        build_mart(*raw), date(2025, 1, 30), date(2025, 1, 31)
    )
    assert [(row["day_no"], row[VOLUME]) for row in collect_records(series_df)] == [
        (1, 200),
        (2, 300),
    ]


def test_compaction_preserves_marts_and_removes_all_duplicates(
    spark, warehouse, awkward_dir
):
    history = dict(zip(FEEDS, read_raw(spark, awkward_dir)))
    compact_history(history, warehouse)
    compacted_dfs = [warehouse.raw(feed).read() for feed in (PRICES, VOLUMES)]
    for keep in ("first", "last"):
        before_df = build_mart(*history.values(), keep=keep)
        after_df = build_mart(*compacted_dfs, keep=keep)
        assert_same_rows(collect_records(after_df), collect_records(before_df))
    assert (
        deduplicate_raw(compacted_dfs[0], PRICES).count()
        == compacted_dfs[0].count()
        < 900
    )
    with pytest.raises(FileExistsError):
        compact_history(history, warehouse)
