"""Test backfill atomicity and retries. The request headers are dummy values."""

import pytest

from gasday.feeds import PRICES, VOLUME, VOLUMES
from gasday.jobs.backfill import backfill_empty_histories
from gasday.sources.service import FeedService
from tests.support import (
    SimulatedCrash,
    make_df,
    after_load,
    price_row,
    response_row,
    run_row,
    stop_before_publishing,
    values,
    volume_body,
)
from tests.test_service import URLS, healthy

RUNS = [
    run_row(n, interval_start=after_load(days=n), interval_end=after_load(days=n + 1))
    for n in range(4)
]
RESPONSES = [
    response_row(1, "volumes", volume_body(("2025-01-01", 1), ("never", 2)), run_id=0),
    response_row(2, "volumes", volume_body(), run_id=1),
    *2
    * [
        response_row(
            3, "volumes", volume_body(("2025-01-01", 3), ("2025-01-01", 4)), run_id=2
        )
    ],
    response_row(4, "volumes", volume_body(("2020-01-01", 5)), run_id=2),
    response_row(5, "volumes", volume_body(("2025-01-02", 6)), run_id=3),
]
EXPECTED_ATTEMPTS = [(1, 0, "failed", 0), (2, 1, "empty", 0), (3, 2, "loaded", 3)]


@pytest.fixture
def attempt(spark, warehouse):
    """Return a function that runs the backfill for a market with prices but no volumes yet."""
    warehouse.raw(PRICES).append(
        make_df(spark, "raw_prices", [price_row("2025-01-01", 1)])
    )

    def run_backfill(
        runs, source=make_df(spark, "feed_responses", RESPONSES), **request_options
    ):
        runs = make_df(spark, "load_runs", runs)
        attempts_df = backfill_empty_histories(
            warehouse, runs, source, **request_options
        )
        return values(attempts_df, "attempt_no", "run_id", "outcome", "row_count")

    return run_backfill


def test_reruns_retry_only_incomplete_or_interrupted_backfills(warehouse, attempt):
    assert attempt(RUNS[:2]) == EXPECTED_ATTEMPTS[:2]
    with stop_before_publishing("raw_volumes"), pytest.raises(SimulatedCrash):
        attempt(RUNS[:3])
    assert warehouse.raw(VOLUMES).is_empty()
    assert attempt(RUNS[:3]) == attempt(RUNS) == EXPECTED_ATTEMPTS
    assert values(warehouse.raw(VOLUMES).read(), VOLUME) == [3, 4, 5]


def test_failed_slice_request_fails_entire_attempt(warehouse, attempt):
    def transport(url, headers, body, timeout):
        assert url.endswith("/1/volumes?unit=m+3") and headers["X-Desk"] == "made-up"
        if '"startDate":"2024-03-10' in body:
            return 500, ""
        return healthy(url, headers, body, timeout)

    service = FeedService(URLS, "made-up", 2, max_attempts=1, transport=transport)
    request_options = {"headers": {"X-Desk": "made-up"}, "parameters": {"unit": "m 3"}}
    assert attempt(RUNS, service, **request_options) == [
        (1, 0, "failed", 0),
        (2, 1, "loaded", 13),
    ]
    assert values(warehouse.landing.read(), "run_id") == [0] * 13 + [1] * 13
    logged_requests = values(
        warehouse.backfill_log.read(), "request_query", "request_headers"
    )
    assert logged_requests == [("unit=m+3", "X-Desk")] * 2
