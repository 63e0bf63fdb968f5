"""Test load window planning and the daily job on landed responses."""

from datetime import date

import pytest

from gasday.feeds import LIRA, PRICES
from gasday.jobs.compaction import get_first_load_candidates
from gasday.jobs.daily import run_daily
from gasday.operators.load_windows import (
    plan_windows,
    scan_windows,
    build_scheduled_runs,
    slice_requests,
)
from gasday.operators.versions import deduplicate_loads
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_df,
    after_load,
    price_body,
    collect_records,
    response_row,
    run_row,
    stop_before_publishing,
    values,
    volume_body,
)

RUNS = [
    run_row(1),
    run_row(2, interval_start=after_load(days=1), interval_end=after_load(days=2)),
]
RESPONSES = [
    response_row(1, "prices", price_body(("2025-02-03", 10))),
    response_row(2, "volumes", volume_body(("2025-02-03", 1), ("2025-02-04", 2))),
    response_row(
        3,
        "prices",
        price_body(("2025-02-04", 20)),
        run_id=2,
        received_at=after_load(days=1),
    ),
    response_row(4, "volumes", None, run_id=2, received_at=after_load(days=1)),
]
EXPECTED_REPORT = [(1, "succeeded", "prices,volumes", ""), (2, "failed", "", "volumes")]


def run_and_collect_report(warehouse, runs=RUNS, responses=RESPONSES):
    spark = warehouse.spark
    runs = make_df(spark, "load_runs", runs)
    responses = make_df(spark, "feed_responses", responses)
    report_df = run_daily(warehouse, runs, responses)
    return values(report_df, "run_id", "status", "backfilled_feeds", "failed_feeds")


@pytest.fixture
def windows(spark):
    """Return the load windows for a scheduled run of a market with prices but no volumes yet."""
    runs_df = build_scheduled_runs(
        make_df(spark, "markets", [{"market_id": 1}]), date(2025, 2, 4)
    )
    return plan_windows(
        runs_df, spark.createDataFrame([("prices", 1)], ["feed", "market_id"])
    )


def test_only_the_empty_feed_is_backfilled(windows):
    requests = values(slice_requests(windows), "feed", "slice_no", "request_body")
    format_body = (
        '{{"startDate":"{}T09:00:00+00:00","endDate":"{}T09:00:00+00:00"}}'.format
    )
    assert requests[0] == ("prices", 1, format_body("2025-02-03", "2025-02-04"))
    assert requests[1] == ("volumes", 1, format_body("2024-02-09", "2024-03-10"))
    assert requests[-1] == ("volumes", 13, format_body("2025-02-03", "2025-02-04"))


def test_window_includes_start_and_excludes_end(spark, windows):
    timestamps = [
        "2025-02-03 08:59:59.999999",
        "2025-02-03 09:00:00",
        "junk",
        "2025-02-04 09:00:00",
    ]
    body = price_body(*((timestamp, 1) for timestamp in timestamps))
    response = response_row(1, "prices", body, run_id=windows.first()["run_id"])
    result_df = scan_windows(make_df(spark, "feed_responses", [response]), windows)
    assert values(result_df, "item_index") == [1]


def test_failed_run_rows_are_not_published_until_next_successful_run(warehouse):
    assert run_and_collect_report(warehouse) == EXPECTED_REPORT
    assert values(warehouse.raw(PRICES).read(), LIRA) == [10, 20]
    assert values(warehouse.mart.read(), LIRA) == [10]

    empty_responses = [
        response_row(
            response_id, feed, '{"items":[]}', run_id=3, received_at=after_load(days=2)
        )
        for response_id, feed in ((5, "prices"), (6, "volumes"))
    ]
    assert run_and_collect_report(
        warehouse, [run_row(3)], RESPONSES + empty_responses
    ) == [(3, "succeeded", "", "")]
    assert values(warehouse.mart.read(), LIRA) == [10, 20]
    assert run_and_collect_report(warehouse, [run_row(4)], []) == [
        (4, "failed", "", "prices,volumes")
    ]
    assert values(warehouse.mart.read(), LIRA) == [10, 20]


def test_unrelated_or_failed_jobs_do_not_publish_failed_run_rows(warehouse):
    run_and_collect_report(warehouse)
    unrelated_run = run_row(9, market=2)
    assert run_and_collect_report(warehouse, [*RUNS, unrelated_run])[1][:2] == (
        2,
        "failed",
    )
    assert values(warehouse.mart.read(), LIRA) == [10]
    run_and_collect_report(warehouse, [run_row(3)], [])
    assert values(warehouse.mart.read(), LIRA) == [10]


def test_responses_are_scanned_once_for_planning_and_once_for_parsing(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    responses_df = make_df(spark, "feed_responses", RESPONSES)
    run_daily(
        warehouse,
        make_df(spark, "load_runs", RUNS),
        responses_df.mapInArrow(count_rows, responses_df.schema),
    )
    assert values(warehouse.mart.read(), LIRA) == [10]
    assert rows_read.value == 2 * len(RESPONSES)


def test_compaction_avoids_rescans_and_preserves_first_load_per_day(spark, warehouse):
    table = warehouse.raw(PRICES)
    rows = generate_edge_case_tables()["raw_prices"]
    for i, load_id in enumerate("abcd"):
        table.append(make_df(spark, "raw_prices", rows[i::4]), load_id)

    def get_scanned_loads(load_ids):
        candidates_df = get_first_load_candidates(warehouse, PRICES, load_ids)
        expected_df = deduplicate_loads(
            table.read(load_ids).select(*candidates_df.columns)
        )
        assert_same_rows(
            collect_records(deduplicate_loads(candidates_df).drop("id")),
            collect_records(expected_df.drop("id")),
        )
        return "".join(
            load_id
            for load_id in load_ids
            if f"load={load_id}" in str(candidates_df.inputFiles())
        )

    requested_loads = ["a", "ab", "abc", "abcd", "abcd", "acd"]
    assert [get_scanned_loads(load_ids) for load_ids in requested_loads] == [
        "a",
        "",
        "c",
        "",
        "",
        "acd",
    ]


@pytest.mark.parametrize("step", ["raw_volumes", "response_log", "mart_rows"])
def test_rerun_after_crash_produces_same_tables(warehouse, step):
    with stop_before_publishing(step), pytest.raises(SimulatedCrash):
        run_and_collect_report(warehouse)
    assert warehouse.mart.read().isEmpty()
    assert run_and_collect_report(warehouse) == EXPECTED_REPORT
    assert values(warehouse.raw(PRICES).read(), LIRA) == [10, 20]
    assert values(warehouse.mart.read(), LIRA) == [10]
