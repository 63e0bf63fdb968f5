"""HTTP client that runs on the executors to fetch load windows from the remote feed service."""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from gasday.operators.load_windows import SLICE_LENGTH, slice_requests
from gasday.operators.responses import parse_responses
from gasday.schemas import RUN_FEED_KEYS, to_ddl
from gasday.session import materialize, register_module_by_value
from gasday.sources.tables import AppendTable

register_module_by_value(__name__)

# Takes a URL, headers, a body and a timeout in seconds; returns the HTTP status and response body.
Transport = Callable[[str, Mapping[str, str], str, float], tuple[int, str]]

# Headers the service expects on login and data requests.
LOGIN_HEADERS = {
    "Content-Type": "application/x-www-form-urlencoded",
    "Accept": "text/plain",
}
DATA_HEADERS = {
    "Accept-Language": "EN",
    "Accept": "application/json",
    "Content-Type": "application/json",
}
TICKET_HEADER = "TGT"

# Requests are keyed by their time bounds, since slice numbers change when a window is replanned.
_REQUEST_COLUMNS = [*RUN_FEED_KEYS, "start_text", "end_text"]
_SLICE_COLUMNS = [*_REQUEST_COLUMNS, "slice_no"]
_MAX_BUFFERED_RESPONSES = 500


class FetchResult(NamedTuple):
    """The result of a request's final attempt. Status and body are None if no response arrived."""

    received_at: datetime
    http_status: int | None
    body: str | None
    attempts: int


def http_post(
    url: str, headers: Mapping[str, str], body: str, timeout: float
) -> tuple[int, str]:
    request = urllib.request.Request(url, body.encode(), dict(headers), method="POST")
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(errors="replace")


def request_ticket(
    url: str, username: str, password: str, transport: Transport = http_post
) -> str:
    """Log in and return the authentication ticket required for data requests."""
    form = urllib.parse.urlencode({"username": username, "password": password})
    status, ticket = transport(url, LOGIN_HEADERS, form, FeedService.timeout_seconds)
    if status not in (HTTPStatus.OK, HTTPStatus.CREATED):
        raise PermissionError(f"the login was refused with status {status}")
    return ticket.strip()


@dataclass(frozen=True)
class FeedService:
    """Feed service client. `urls` maps each feed name to a URL, which may contain `{market_id}`.

    `headers` extend or override the defaults, and `parameters` are added to every query string.
    """

    urls: Mapping[str, str]
    ticket: str = field(repr=False)
    connections: int = 8
    slice_length: timedelta = SLICE_LENGTH
    max_attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 60.0
    transport: Transport = http_post
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    parameters: Mapping[str, str] = field(default_factory=dict)

    def ask(self, feed: str, market_id: int, body: str) -> FetchResult:
        """Send a request, retrying network errors, throttling and server errors with backoff."""
        url = self.urls[feed].format(market_id=market_id)
        if self.parameters:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(
                self.parameters
            )
        headers = {**DATA_HEADERS, TICKET_HEADER: self.ticket, **self.headers}
        attempt = 1
        while True:
            try:
                status, response_body = self.transport(
                    url, headers, body, self.timeout_seconds
                )
            except (OSError, HTTPException):
                status, response_body = None, None
            if attempt >= self.max_attempts or not _is_transient_failure(status):
                return FetchResult(datetime.now(UTC), status, response_body, attempt)
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            attempt += 1


def fetch_windows(
    windows_df: DataFrame, service: FeedService, landing_table: AppendTable
) -> DataFrame:
    """Fetch each window in slices and return all responses for them, including earlier ones.

    Responses, including failures, are written to the landing table before they are read, so
    downstream steps never call the service again. Slices that already have an accepted response
    from any job are skipped.
    """
    landing_table.create()
    requests_df = materialize(slice_requests(windows_df, service.slice_length))
    landed_df = landing_table.read()
    pending_df = requests_df.join(
        landed_df.where("accepted"), _REQUEST_COLUMNS, "left_anti"
    )
    max_id = landed_df.agg(F.max("response_id")).first()[0] or 0
    existing_df = landed_df.join(requests_df, _REQUEST_COLUMNS, "left_semi")
    min_id = existing_df.agg(F.min("response_id")).first()[0] or max_id + 1

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                yield _fetch_batch(
                    service, batch.iloc[start : start + _MAX_BUFFERED_RESPONSES]
                )

    response_schema = {
        name: landing_table.schema[name]
        for name in (*_SLICE_COLUMNS, *FetchResult._fields)
    }
    responses_df = (
        pending_df.repartition(service.connections, *_REQUEST_COLUMNS)
        .mapInPandas(fetch_partition, to_ddl(response_schema))
        .withColumn("response_id", monotonically_increasing_id() + max_id + 1)
    )
    landing_table.append(parse_responses(responses_df))
    # IDs increase across loads, so this filter avoids reading response bodies from older loads.
    recent_df = landing_table.read().where(col("response_id") >= min_id)
    return recent_df.join(requests_df, _REQUEST_COLUMNS, "left_semi").select(
        *landing_table.schema
    )


def _fetch_batch(service: FeedService, requests_pdf: pd.DataFrame) -> pd.DataFrame:
    results = map(
        service.ask,
        requests_pdf["feed"],
        requests_pdf["market_id"],
        requests_pdf["request_body"],
    )
    results_pdf = pd.DataFrame(results, index=requests_pdf.index)
    return requests_pdf[_SLICE_COLUMNS].join(
        results_pdf.astype({"http_status": "Int32"})
    )


def _is_transient_failure(status: int | None) -> bool:
    if status is None:
        return True
    return (
        status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
