"""Tests for feed fetching. Hosts, credentials and tickets are fake; no network calls are made."""

import io
import json
import urllib.error
from unittest import mock

import pytest

from gasday.feeds import LIRA, VOLUMES
from gasday.jobs.daily import run_daily
from gasday.plans.loading import catch_up_requests, live_feed_fetch
from gasday.session import register_module_by_value
from gasday.sources.service import FeedService, http_post, request_ticket
from tests.support import make_df, after_load, run_row, values, write_tables

register_module_by_value(__name__)

URLS = {
    feed: f"https://feeds.invalid/{{market_id}}/{feed}"
    for feed in ("prices", "volumes")
}


def healthy(url, headers, body, timeout):
    """Return a response for the first day of a slice, with every measure set to the market ID."""
    assert headers["TGT"] == "made-up"
    day = json.loads(body)["startDate"]
    market_id = int(url.split("/")[-2])
    measures = dict.fromkeys(
        ["grfEur", "grfTl", "grfUsd", "grfUsdMmBtu", "tradeVolume"], market_id
    )
    return 200, json.dumps({"items": [{"date": day, "gasDay": day, **measures}]})


def one_slice_times_out(url, headers, body, timeout):
    if url.endswith("/8/volumes") and json.loads(body)["startDate"].startswith(
        "2024-02"
    ):
        raise TimeoutError
    return healthy(url, headers, body, timeout)


def test_rerun_fetches_only_failed_slices(spark, warehouse):
    runs_df = make_df(spark, "load_runs", [run_row(1, market=7), run_row(2, market=8)])

    def run_and_collect_statuses(transport):
        service = FeedService(
            URLS, "made-up", 2, backoff_seconds=0, transport=transport
        )
        return values(run_daily(warehouse, runs_df, service), "market_id", "status")

    assert run_and_collect_statuses(one_slice_times_out) == [
        (7, "succeeded"),
        (8, "failed"),
    ]
    failed_df = warehouse.landing.read().filter("body IS NULL")
    assert values(failed_df, "market_id", "slice_no", "http_status", "attempts") == [
        (8, 1, None, 3)
    ]
    assert values(warehouse.mart.read(), LIRA) == [7] * 13

    assert run_and_collect_statuses(healthy) == [(7, "succeeded"), (8, "succeeded")]
    ids = values(warehouse.landing.read(), "response_id")
    assert len(set(ids)) == len(ids) == 2 * 2 * 13 + 1
    assert warehouse.raw(VOLUMES).read().count() == 2 * 13
    assert values(warehouse.mart.read(), LIRA) == [7] * 13 + [8] * 13


def test_next_job_backfills_failed_slice_and_skipped_day(spark, warehouse):
    def run_and_collect_catch_up_requests(run, transport):
        service = FeedService(URLS, "made-up", 2, max_attempts=1, transport=transport)
        run_daily(warehouse, make_df(spark, "load_runs", [run]), service)
        return values(
            catch_up_requests(spark, warehouse.root), "feed", "start_text", "end_text"
        )

    failed_slice = ("volumes", "2024-02-09T09:00:00+00:00", "2024-03-10T09:00:00+00:00")
    assert run_and_collect_catch_up_requests(
        run_row(1, market=8), one_slice_times_out
    ) == [failed_slice]
    run_after_gap = run_row(
        3, market=8, interval_start=after_load(days=2), interval_end=after_load(days=3)
    )
    assert run_and_collect_catch_up_requests(run_after_gap, healthy) == []
    assert warehouse.landing.read().count() == 2 * 13 + 1 + 2 + 2
    assert values(warehouse.mart.read(), LIRA) == [8] * 15


def test_incremental_run_sends_only_new_requests(spark, warehouse, tmp_path):
    service = FeedService(URLS, "made-up", 2, transport=healthy)
    for run_count in (3, 4):
        data_dir = write_tables(
            tmp_path, load_runs=[run_row(run_id) for run_id in range(run_count)]
        )
        responses_df = live_feed_fetch(spark, data_dir, service, warehouse.root)
        assert (
            responses_df.count()
            == warehouse.landing.read().count()
            == 2 * (12 + run_count)
        )


@pytest.mark.parametrize(
    ("statuses", "outcome", "pauses"),
    [
        ([503, 429, 200], (200, 3), [1, 2]),
        ([401], (401, 1), []),
        ([500] * 3, (500, 3), [1, 2]),
    ],
)
def test_retries_only_transient_failures(statuses, outcome, pauses):
    transport = mock.Mock(side_effect=[(status, "") for status in statuses])
    with mock.patch("gasday.sources.service.time") as time_mock:
        _, status, _, attempts = FeedService(URLS, "", transport=transport).ask(
            "prices", 1, "{}"
        )
    assert (status, attempts) == outcome
    assert [call.args[0] for call in time_mock.sleep.call_args_list] == pauses


def test_http_post_returns_status_and_body_on_http_error():
    http_error = urllib.error.HTTPError(
        "https://feeds.invalid", 503, "", {}, io.BytesIO(b"busy")
    )
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert http_post("https://feeds.invalid", {}, "{}", 5) == (503, "busy")
    request = urlopen.call_args.args[0]
    assert (request.method, request.data) == ("POST", b"{}")


def test_login_returns_ticket_or_raises_permission_error():
    transport = mock.Mock(side_effect=[(201, "made-up\n"), (403, "no")])
    assert (
        request_ticket("https://login.invalid", "user", "a&b", transport) == "made-up"
    )
    assert transport.call_args.args[2] == "username=user&password=a%26b"
    with pytest.raises(PermissionError, match="403"):
        request_ticket("https://login.invalid", "user", "wrong", transport)


def test_service_repr_does_not_leak_ticket():
    assert "made-up" not in repr(FeedService(URLS, "made-up"))
