"""Atomic, retryable backfill of empty raw histories."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import replace
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    row_number,
    size,
    when,
)

from gasday.functions.dates import utc_date, truncate_to_seconds
from gasday.jobs.ingest import ingest_responses
from gasday.operators.load_windows import (
    explode_feeds,
    request_body,
    slice_count,
    window_start,
)
from gasday.operators.responses import parse_responses
from gasday.operators.skew import broadcast_if_small
from gasday.schemas import MARKET_FEED_KEYS, RUN_FEED_KEYS
from gasday.session import materialize
from gasday.sources.data_folder import union_feeds
from gasday.sources.service import FeedService, fetch_windows
from gasday.sources.warehouse import Warehouse

_JOB_PREFIX = "backfill-"


def backfill_empty_histories(
    warehouse: Warehouse,
    runs: DataFrame,
    source: DataFrame | FeedService,
    headers: Mapping[str, str] | None = None,
    parameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Backfill each market's empty feeds, trying its runs in order until one loads data.

    An attempt is `failed` unless all its requests have an accepted response, `empty` if those have
    no items, and `loaded` otherwise. Only loaded attempts write rows, in a single commit. A failure
    or interruption therefore leaves the history empty, and a later job retries only that history.

    `source` is the landed responses or the live service. Each attempt's request is logged with
    the `parameters` and only the names of the `headers`, since their values may be secret. A job's
    attempts replace those logged for the same market and feed, so include earlier runs in `runs`.
    Returns the full log with each attempt's row count in the raw tables.
    """
    headers = dict(headers or {})
    parameters = dict(parameters or {})
    existing_keys = (
        union_feeds(lambda feed: warehouse.raw(feed).read())
        .select(*MARKET_FEED_KEYS)
        .distinct()
    )
    pending_runs = explode_feeds(runs).join(
        broadcast_if_small(existing_keys), MARKET_FEED_KEYS, "left_anti"
    )
    attempts = materialize(_plan_attempts(pending_runs))

    if isinstance(source, FeedService):
        headers = {**source.headers, **headers}
        parameters = {**source.parameters, **parameters}
        service = replace(source, headers=headers, parameters=parameters)
        min_responses = slice_count(service.slice_length)
        responses = _fetch_in_rounds(warehouse, attempts, service, min_responses)
    else:
        min_responses = lit(1)
        responses = source.join(
            broadcast_if_small(attempts.select(*RUN_FEED_KEYS)),
            RUN_FEED_KEYS,
            "left_semi",
        )
    outcomes = materialize(
        _filter_until_loaded(_add_attempt_outcomes(attempts, responses, min_responses))
    )

    request_columns = {
        "request_body": request_body("window_start", "window_end"),
        "request_query": lit(urlencode(parameters)),
        "request_headers": lit(",".join(headers)),
    }
    warehouse.backfill_log.update(outcomes.withColumns(request_columns), _JOB_PREFIX)
    loaded_keys = broadcast_if_small(
        outcomes.filter("outcome = 'loaded'").select(*RUN_FEED_KEYS)
    )
    responses_to_ingest = responses.join(loaded_keys, RUN_FEED_KEYS, "left_semi")
    ingest_responses(
        warehouse, responses_to_ingest, job=_JOB_PREFIX, check_stored_ids=False
    )
    return _build_report(warehouse)


def _plan_attempts(runs: DataFrame) -> DataFrame:
    """Number attempts using cumulative daily offsets, so that no task sorts a whole market."""
    runs = runs.withColumn("day", utc_date("interval_start"))
    running_count = F.sum("count").over(
        Window.partitionBy(*MARKET_FEED_KEYS).orderBy("day")
    )
    day_offsets = (
        runs.groupBy(*MARKET_FEED_KEYS, "day")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    day_window = Window.partitionBy(*MARKET_FEED_KEYS, "day").orderBy(
        "interval_start", "run_id"
    )
    return runs.join(day_offsets, [*MARKET_FEED_KEYS, "day"]).select(
        *RUN_FEED_KEYS,
        (col("before") + row_number().over(day_window)).alias("attempt_no"),
        truncate_to_seconds(window_start(lit(True))).alias("window_start"),
        truncate_to_seconds("interval_end").alias("window_end"),
    )


def _fetch_in_rounds(
    warehouse: Warehouse,
    attempts: DataFrame,
    service: FeedService,
    min_responses: Column,
) -> DataFrame:
    """Fetch one attempt per market and feed each round, retrying only those that did not load."""
    responses = warehouse.landing.read([])
    for attempt_no in itertools.count(1):
        batch = attempts.filter(col("attempt_no") == attempt_no)
        if batch.isEmpty():
            break
        fetched = fetch_windows(batch, service, warehouse.landing)
        loaded = _add_attempt_outcomes(batch, fetched, min_responses).filter(
            "outcome = 'loaded'"
        )
        attempts = materialize(attempts.join(loaded, MARKET_FEED_KEYS, "left_anti"))
        responses = responses.unionByName(fetched)
    return responses


def _add_attempt_outcomes(
    attempts: DataFrame, responses: DataFrame, min_responses: Column
) -> DataFrame:
    accepted = parse_responses(responses).filter("accepted").groupBy(*RUN_FEED_KEYS)
    counts = accepted.agg(
        count("*").alias("answers"), F.max(size("items")).alias("items")
    )
    outcome = (
        when(isnull("answers") | (col("answers") < min_responses), "failed")
        .when(col("items") == 0, "empty")
        .otherwise("loaded")
    )
    return attempts.join(counts, RUN_FEED_KEYS, "left").withColumn("outcome", outcome)


def _filter_until_loaded(outcomes: DataFrame) -> DataFrame:
    outcomes = materialize(outcomes)
    first_loaded = F.min(when(col("outcome") == "loaded", col("attempt_no")))
    cutoffs = outcomes.groupBy(*MARKET_FEED_KEYS).agg(
        coalesce(first_loaded, F.max("attempt_no")).alias("last")
    )
    return outcomes.join(broadcast_if_small(cutoffs), MARKET_FEED_KEYS).filter(
        "attempt_no <= last"
    )


def _build_report(warehouse: Warehouse) -> DataFrame:
    load_stats = (
        union_feeds(
            lambda feed: warehouse.raw(feed).read(
                warehouse.raw(feed).loads(_JOB_PREFIX)
            )
        )
        .groupBy(*MARKET_FEED_KEYS, lit("loaded").alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            F.min("gas_day").alias("first_gas_day"),
            F.max("gas_day").alias("last_gas_day"),
        )
    )
    log = warehouse.backfill_log.read()
    joined = log.join(load_stats, [*MARKET_FEED_KEYS, "outcome"], "left").fillna(
        0, "row_count"
    )
    return joined.select(*log.columns, "row_count", "first_gas_day", "last_gas_day")
