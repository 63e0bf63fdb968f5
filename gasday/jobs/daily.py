"""The daily job: plan the load windows, ingest both feeds, then refresh the mart."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    every,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from gasday.feeds import FEEDS, PRICES, VOLUMES, Feed
from gasday.jobs.compaction import get_first_load_candidates
from gasday.jobs.ingest import ingest_responses
from gasday.jobs.mart import publish_mart
from gasday.operators.load_windows import (
    plan_catch_up_windows,
    plan_windows,
    slice_count,
)
from gasday.operators.mart import build_mart
from gasday.operators.skew import choose_join_strategy
from gasday.operators.versions import deduplicate_loads, restore_gas_day_timestamp
from gasday.quality.coverage import uncovered
from gasday.schemas import MARKET_FEED_KEYS, RUN_KEYS, RUN_FEED_KEYS
from gasday.session import materialize
from gasday.sources.data_folder import union_feeds
from gasday.sources.deliveries import (
    DAILY_JOB_PREFIX,
    build_load_prefix,
    read_log_for_period,
)
from gasday.sources.service import FeedService, fetch_windows
from gasday.sources.warehouse import Warehouse


def run_daily(
    warehouse: Warehouse, runs: DataFrame, source: DataFrame | FeedService
) -> DataFrame:
    """Execute `runs` against landed responses or the live service, and return each run's outcome.

    A run succeeds if both of its feeds returned accepted responses. A failed run keeps the raw rows
    it ingested but does not publish them: a market's new rows reach the mart only up to the last
    response of its successful runs, in this job or any other. With the live service, the job first
    fetches the coverage gaps left by skipped runs and failed slices of earlier jobs.

    Load names are derived from the runs, so a rerun, even after an interruption between steps,
    distinguishes its own earlier rows from prior history and produces the same mart.
    """
    for table in (*map(warehouse.raw, FEEDS), warehouse.mart):
        table.create()
    job_prefix = build_load_prefix(runs)
    history_by_feed = {
        feed: _read_prior_history(warehouse, feed, job_prefix) for feed in FEEDS
    }
    history = union_feeds(lambda feed: DataFrame.unionByName(*history_by_feed[feed]))
    windows = materialize(plan_windows(runs, history))

    if isinstance(source, FeedService):
        catch_up_windows = plan_catch_up_windows(find_coverage_gaps(warehouse, windows))
        catch_up_responses = fetch_windows(catch_up_windows, source, warehouse.landing)
        responses = catch_up_responses.unionByName(
            fetch_windows(windows, source, warehouse.landing)
        )
        min_responses = slice_count(source.slice_length)
    else:
        responses = source.join(
            windows.hint(choose_join_strategy(windows)), RUN_FEED_KEYS, "left_semi"
        )
        min_responses = lit(1)
    period = ingest_responses(
        warehouse, responses, job=job_prefix, check_stored_ids=False
    )

    attempt_id = job_prefix + uuid.uuid4().hex
    response_log = read_log_for_period(warehouse.response_log, period)
    warehouse.window_log.append(
        _add_response_status(windows, response_log, min_responses), attempt_id
    )
    warehouse.run_log.append(
        get_run_outcomes(warehouse.window_log.read([attempt_id])), attempt_id
    )

    def read_mart_input(feed: Feed) -> DataFrame:
        table, (base_rows, daily_rows) = warehouse.raw(feed), history_by_feed[feed]
        daily_rows = daily_rows.unionByName(
            table.read(table.loads(job_prefix)).select(*base_rows.columns)
        )
        return base_rows.unionByName(
            _get_publishable_rows(daily_rows, warehouse.run_log.read())
        )

    publish_mart(
        warehouse.mart, build_mart(read_mart_input(PRICES), read_mart_input(VOLUMES))
    )
    return warehouse.run_log.read([attempt_id])


def find_coverage_gaps(
    warehouse: Warehouse, upcoming: DataFrame | None = None
) -> DataFrame:
    """Find slice-level coverage gaps across all windows requested by a warehouse's jobs.

    `upcoming` windows count as covered, so that uncovered time before them is reported as a gap.
    """
    bounds = {
        f"window_{bound}": col(f"{bound}_text").cast("timestamp")
        for bound in ("start", "end")
    }
    slices = warehouse.landing.read().withColumns(
        {**bounds, "answered": col("accepted")}
    )
    columns = [*MARKET_FEED_KEYS, *bounds, "answered"]
    requested = (
        warehouse.window_log.read()
        .select(*columns)
        .unionByName(slices.select(*columns))
    )
    if upcoming is not None:
        requested = requested.unionByName(
            upcoming.withColumn("answered", lit(True)).select(*columns)
        )
    requested = requested.filter(col("window_end") > col("window_start"))
    return uncovered(requested, requested.filter("answered"))


def get_run_outcomes(windows: DataFrame) -> DataFrame:
    """Mark each run as succeeded if all its windows are `answered`, and as failed otherwise.

    `loaded_until` is the time of a successful run's last accepted response.
    """

    def concat_matching_feeds(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("feed")))), ",")

    succeeded = every("answered")
    return windows.groupBy(*RUN_KEYS).agg(
        when(succeeded, "succeeded").otherwise("failed").alias("status"),
        concat_matching_feeds(col("backfill")).alias("backfilled_feeds"),
        concat_matching_feeds(~col("answered")).alias("failed_feeds"),
        when(succeeded, F.max("answered_at")).alias("loaded_until"),
    )


def _add_response_status(
    windows: DataFrame, response_log: DataFrame, min_responses: Column
) -> DataFrame:
    """Flag whether each window has enough accepted responses, and add the time of the latest."""
    response_stats = (
        response_log.filter("accepted")
        .groupBy(*RUN_FEED_KEYS)
        .agg(count("*").alias("answers"), F.max("received_at").alias("answered_at"))
    )
    is_answered = zeroifnull("answers") >= min_responses
    return windows.join(response_stats, RUN_FEED_KEYS, "left").withColumn(
        "answered", is_answered
    )


def _read_prior_history(
    warehouse: Warehouse, feed: Feed, job_prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Return a feed's first-load candidates from non-daily loads and from other daily jobs."""
    table = warehouse.raw(feed)
    daily_loads = set(table.loads(DAILY_JOB_PREFIX))
    return (
        get_first_load_candidates(warehouse, feed, set(table.loads()) - daily_loads),
        get_first_load_candidates(
            warehouse, feed, daily_loads - set(table.loads(job_prefix)), of_runs=True
        ),
    )


def _get_publishable_rows(raw: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return each day's first load, unless it came after its market's last successful run.

    If a day's first load is past the watermark then so are its reloads, so it is safe to
    deduplicate before joining the per-market watermarks.
    """
    watermarks = run_log.groupBy("market_id").agg(
        F.max("loaded_until").alias("loaded_until")
    )
    return (
        restore_gas_day_timestamp(deduplicate_loads(raw))
        .join(watermarks, "market_id")
        .filter(col("created_dt") <= col("loaded_until"))
        .drop("loaded_until")
    )
