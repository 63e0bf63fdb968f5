"""Test reports and audits against small hand-calculated examples, mostly boundary cases."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from gasday.feeds import LIRA, VOLUME
from gasday.plans.catalog import discover_queries
from tests.support import (
    LOADED_AT,
    at,
    after_load,
    mart_row,
    price_row,
    response_row,
    run_row,
    values,
    volume_row,
    write_tables,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def day(offset):
    return JANUARY + timedelta(days=offset)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, columns, condition="true", **tables):
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path, **tables)
        )
        return values(result_df.filter(condition), *columns.split())

    return run_query


def test_benchmark_price_is_forward_filled_for_at_most_seven_days(ask):
    rows = [mart_row(day(0), 10, 99), mart_row(day(5), None)]
    rows += [mart_row(day(offset), 13, market=2) for offset in (-1, 0, 7, 8)]
    markets = [{"market_id": market, "hub_id": 5} for market in (1, 2)]
    actual = ask(
        "benchmark_price_spread", "gas_day spread", mart_rows=rows, markets=markets
    )
    assert actual == [(day(-1), None), (day(0), 3), (day(7), 3), (day(8), None)]


def test_price_spike_requires_ten_days_of_history_and_mad_score_above_ten(ask):
    rows = [
        mart_row(day(offset), price, market=market)
        for market, (history_days, last_price) in enumerate(
            [(10, 110), (10, 110.5), (9, 500)]
        )
        for offset, price in enumerate([*([99, 101] * 5)[:history_days], last_price])
    ]
    actual = ask(
        "price_spikes", "market_id history_days median_price mad score", mart_rows=rows
    )
    assert actual == [(1, 10, 100, 1, 10.5)]


def test_previous_rank_can_be_outside_top_ten(ask):
    rows = [mart_row(JANUARY, 1, 5, market) for market in range(1, 13)]
    rows += [
        mart_row(FEBRUARY, 1, volume, market)
        for market, volume in ((12, 3), (13, 1), (1, 0))
    ]
    columns = "month volume_rank market_id share_pct prev_rank"
    assert ask("top_markets_by_volume", columns, mart_rows=rows) == [
        *((JANUARY, rank, rank, approx(100 / 12), None) for rank in range(1, 11)),
        (FEBRUARY, 1, 12, 75, 12),
        (FEBRUARY, 2, 13, 25, None),
    ]


def test_price_bars_skip_null_prices_and_weight_by_positive_volumes(ask):
    price_volume_pairs = [(None, 9), (4, 1), (-2, -5), (8, 3), (6, None)]
    rows = [
        mart_row(day(offset), *pair) for offset, pair in enumerate(price_volume_pairs)
    ]
    columns = "price_days open_price high_price low_price close_price mean_price weighted_price"
    assert ask("monthly_price_bars", columns, mart_rows=rows) == [
        (4, 4, 8, -2, 6, 4, 7)
    ]


def test_rolling_windows_count_calendar_days(ask):
    rows = [
        mart_row(day(n), price)
        for n, price in ((0, 1), (1, 2), (23, 8), (24, 4), (30, 10))
    ]
    columns = "price_mean_7d price_mean_30d volume_30d volatility_30d"
    actual = ask(
        "rolling_price_volume", columns, f"gas_day = '{day(30)}'", mart_rows=rows
    )
    assert actual == [(7, 6, 4, approx(math.log(2) * math.sqrt(2)))]


def test_forward_fills_prices_but_not_volumes(ask):
    rows = [mart_row(day(0), None), mart_row(day(1), 0, 5), mart_row(day(3), None, 6)]
    columns = f"gas_day has_row price price_age_days {VOLUME}"
    assert [
        row[1:] for row in ask("calendar_filled_series", columns, mart_rows=rows)
    ] == [
        (True, None, None, 1),
        (True, 0, 0, 5),
        (False, 0, 1, None),
        (True, 0, 2, 6),
    ]


def test_price_change_spans_gaps_and_percentage_is_null_after_zero_price(ask):
    rows = [
        mart_row(day(n), price) for n, price in ((0, 0), (1, 8), (9, 6), (10, None))
    ]
    columns = "gas_day change change_pct"
    actual = ask("daily_price_changes", columns, "currency = 'tl'", mart_rows=rows)
    assert [row[1:] for row in actual] == [
        (None, None),
        (8, None),
        (-2, -25),
        (None, None),
    ]


def test_correlation_detects_volume_lagging_price_by_two_days(ask):
    prices = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8]
    rows = [
        mart_row(day(n), price, 7 * prices[n - 2]) for n, price in enumerate(prices)
    ]
    actual = ask(
        "price_volume_correlation", "lag_days pair_count correlation", mart_rows=rows
    )
    assert [row[:2] for row in actual] == [
        (-2, 10),
        (-1, 11),
        (0, 12),
        (1, 11),
        (2, 10),
    ]
    assert actual[-1][2] == approx(1)


def test_mom_growth_requires_consecutive_months_and_ytd_volume_resets_each_year(ask):
    monthly_volumes = [
        ("2024-01-05", 4),
        ("2024-12-05", 10),
        ("2025-01-05", 5),
        ("2025-02-05", None),
    ]
    rows = [mart_row(month, 1, volume) for month, volume in monthly_volumes]
    actual = ask(
        "monthly_volume_growth", "month mom_pct yoy_pct ytd_volume", mart_rows=rows
    )
    expected = [(None, None, 4), (None, None, 14), (-50, 25, 5), (None, None, 5)]
    assert [row[1:] for row in actual] == expected


def test_rollup_distinguishes_null_area_from_grand_total(ask):
    rows = [
        mart_row(JANUARY, 10, 1),
        mart_row(FEBRUARY, 20, 3),
        mart_row(JANUARY, None, 6, 2),
    ]
    columns = f"level area market_count day_count {VOLUME} weighted_price"
    markets = [{"market_id": 1, "area": "North"}]
    assert ask(
        "volume_rollup", columns, "gas_year IS NULL", mart_rows=rows, markets=markets
    ) == [
        ("area", None, 1, 1, 6, None),
        ("area", "North", 1, 2, 4, 17.5),
        ("total", None, 2, 3, 10, 17.5),
    ]


def test_smoothing_takes_one_step_per_positive_price(ask):
    rows = [mart_row(day(n), price) for n, price in ((0, 10), (1, 0), (5, 20), (6, 10))]
    actual = ask("smoothed_price_trend", "gas_day smoothed trend", mart_rows=rows)
    assert [row[1:] for row in actual] == [
        (10, 0),
        approx((13, 0.3)),
        approx((12.31, 0.201)),
    ]


def test_hub_index_is_stable_when_high_priced_market_stops_reporting(ask):
    rows = [mart_row(day(0), 1), mart_row(day(1), 1), mart_row(day(0), 64, market=2)]
    markets = [{"market_id": market, "hub_id": 5} for market in (1, 2)]
    actual = ask(
        "hub_price_index", "market_count index_price", mart_rows=rows, markets=markets
    )
    assert actual == [(1, approx(4, rel=1e-4)), (2, approx(4, rel=1e-4))]


def test_elasticity_requires_thirty_days_and_controls_for_weekday(ask):
    rows = [
        mart_row(day(n), n + 1, (n + 1) ** 2 * (1 + n % 7), market=day_count)
        for day_count in (29, 30)
        for n in range(day_count)
    ]
    actual = ask("volume_price_elasticity", "market_id elasticity rmse", mart_rows=rows)
    assert actual == [(30, approx(2), approx(0, abs=1e-6))]


def test_mart_as_of_includes_loads_at_cutoff_timestamp(ask):
    load_times = ["2025-01-31", "2025-02-01", "2025-02-01T00:00:00.000001"]
    prices = [
        price_row(at("2025-01-05"), lira, loaded_at)
        for lira, loaded_at in enumerate(load_times)
    ]
    volumes = [volume_row(at("2025-01-05"), 7, load_times[0])]
    assert ask("mart_as_of", LIRA, raw_prices=prices, raw_volumes=volumes) == [1]


RELOADED_PRICE_ROWS = [
    price_row(gas_day, lira, after_load(days=load_index))
    for gas_day, prices in (("2025-01-01", [5, 5, 6, 5]), ("2025-01-02", [None, 7]))
    for load_index, lira in enumerate(prices)
]


def test_reverted_correction_is_not_reported_as_ignored(ask):
    columns = "gas_day measure first_amount last_amount"
    actual = ask("ignored_corrections", columns, raw_prices=RELOADED_PRICE_ROWS)
    assert actual == [(day(1), LIRA, None, 7)]


def test_reverting_to_earlier_price_creates_new_version(ask):
    columns = "version_no load_count valid_to"
    first_day_filter = f"gas_day = '{day(0)}'"
    actual = ask(
        "price_revision_history",
        columns,
        first_day_filter,
        raw_prices=RELOADED_PRICE_ROWS,
    )
    assert actual == [
        (1, 2, after_load(days=2)),
        (2, 1, after_load(days=3)),
        (3, 1, None),
    ]


def test_audit_compares_each_load_with_previous_load(ask):
    columns = "created_dt new_days repeated_days changed_days"
    actual = ask("load_change_audit", columns, raw_prices=RELOADED_PRICE_ROWS)
    assert [row[1:] for row in actual] == [(2, 0, 0), (0, 1, 1), (0, 0, 1), (0, 0, 1)]


def test_volume_vintage_reflects_data_as_of_month_end(ask):
    volumes = [volume_row(f"2025-01-0{n}", 10, "2025-01-31T23:59:59") for n in (1, 2)]
    volumes.append(volume_row("2025-01-02", 3, "2025-02-01"))
    actual = ask(
        "monthly_volume_vintages", f"known_in day_count {VOLUME}", raw_volumes=volumes
    )
    assert actual == [(JANUARY, 2, 20), (FEBRUARY, 2, 13)]


UNEVEN_COVERAGE_TABLES = {
    "raw_prices": [price_row(f"2025-01-{n}", None) for n in (27, 31)],
    "raw_volumes": [
        volume_row(gas_day, 4) for gas_day in ("2025-01-30", "2025-01-31", "2025-02-01")
    ],
}


def test_coverage_reports_volume_dropped_by_join(ask):
    columns = "month both_days price_only_days volume_only_days dropped_volume"
    actual = ask("feed_coverage", columns, **UNEVEN_COVERAGE_TABLES)
    assert actual == [(JANUARY, 1, 1, 1, 4), (FEBRUARY, 0, 0, 1, 4)]


def test_gap_report_counts_missing_days_present_in_other_feed(ask):
    actual = ask(
        "missing_day_gaps",
        "feed gap_start missing_days other_feed_days",
        **UNEVEN_COVERAGE_TABLES,
    )
    assert actual == [("prices", day(27), 3, 1)]


def test_feed_is_stale_when_more_than_two_days_behind(ask):
    columns = "is_listed feed days_behind status"
    markets = [{"market_id": 2}]
    assert ask(
        "feed_freshness", columns, markets=markets, **UNEVEN_COVERAGE_TABLES
    ) == [
        (False, "prices", 3, "stale"),
        (False, "volumes", 2, "current"),
        (True, "prices", None, "empty"),
        (True, "volumes", None, "empty"),
    ]


def test_adjacent_intervals_leave_no_gap_and_catch_up_bounds_round_outward(ask):
    bounds = [
        LOADED_AT,
        after_load(days=1),
        after_load(days=2, seconds=0.5),
        after_load(days=33, seconds=0.5),
    ]
    runs = [
        run_row(n, interval_start=bounds[n], interval_end=bounds[n + 1])
        for n in range(3)
    ]
    tables = {
        "load_runs": runs,
        "feed_responses": [
            response_row(n, "prices", '{"items":[]}', run_id=n) for n in (0, 1)
        ],
    }
    gaps = ask("unfetched_intervals", "feed gap_start gap_end", **tables)
    assert gaps == [("prices", bounds[2], bounds[3]), ("volumes", bounds[0], bounds[3])]
    assert ask(
        "catch_up_requests", "start_text end_text", "feed = 'prices'", **tables
    ) == [
        ("2025-02-05T09:00:00+00:00", "2025-03-07T09:00:00+00:00"),
        ("2025-03-07T09:00:00+00:00", "2025-03-08T09:00:01+00:00"),
    ]


def test_exported_days_are_matched_in_market_time_zone(ask):
    content = "gasDay;tradeVolume\n01.01.2025;1.000\n02.01.2025;2,5\n31.12.2024;1"
    export_metadata = {
        "export_id": 1,
        "market_id": 1,
        "feed": "volumes",
        "received_at": LOADED_AT,
    }
    actual = ask(
        "export_reconciliation",
        "gas_day status",
        feed_exports=[export_metadata | {"content": content}],
        raw_volumes=[volume_row(f"2025-01-0{n}T00:00+03:00", 1000) for n in (1, 2)],
        markets=[{"market_id": 1, "time_zone": "Europe/Istanbul"}],
    )
    assert actual == [(day(-1), "no_raw"), (day(0), "equal"), (day(1), "different")]


def test_exchange_rate_outlier_detection_requires_three_markets(ask):
    prices = [
        price_row("2025-01-01", lira, market=n)
        for n, lira in enumerate([98.1, 100, 102.1])
    ]
    prices += [
        price_row("2025-01-02", lira, market=n) for n, lira in enumerate([1, 100])
    ]
    actual = ask(
        "currency_consistency", "market_id ratio_name median_ratio", raw_prices=prices
    )
    assert actual == [(2, "lira_per_usd", 100)]
