"""Queries for loading the raw tables: window planning, requests, ingestion and maintenance."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gasday.feeds import FEEDS, MEASURES, PRICES, VOLUMES, Feed, Field, FieldType
from gasday.jobs import ingest
from gasday.jobs.backfill import backfill_empty_histories
from gasday.jobs.compaction import compact_history
from gasday.jobs.daily import find_coverage_gaps
from gasday.operators.load_windows import (
    plan_catch_up_windows,
    plan_windows,
    scan_windows,
    slice_requests,
)
from gasday.operators.responses import VALID
from gasday.plans import audits
from gasday.sources.data_folder import (
    query_raw_tables,
    read_history,
    read_table,
    union_feeds,
)
from gasday.sources.service import FeedService, fetch_windows
from gasday.sources.warehouse import Warehouse

ANNOTATED_VOLUMES = VOLUMES.extended(
    Field("revision", "revision", FieldType.INTEGER, required=False),
    Field("note", "note", FieldType.STRING, required=False),
)

VERSIONS_IN_RANGE_SQL = """
    SELECT 'prices' AS feed, id, market_id, gas_day, ref_price_eur_tcm, ref_price_tl_tcm,
           ref_price_usd_tcm, ref_price_usd_mmbtu, NULL AS trade_volume, created_dt
    FROM raw_prices WHERE gas_day >= :start AND gas_day < :end
    UNION ALL
    SELECT 'volumes', id, market_id, gas_day, NULL, NULL, NULL, NULL, trade_volume, created_dt
    FROM raw_volumes WHERE gas_day >= :start AND gas_day < :end
"""


def load_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental load or a 360-day backfill for each run and feed."""
    return plan_windows(
        read_table(spark, data_dir, "load_runs"), read_history(spark, data_dir)
    )


def request_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each load window into requests of at most 30 days, with their JSON bodies."""
    return slice_requests(load_window_plan(spark, data_dir))


def catch_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests that would fill coverage gaps left by skipped and failed runs."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.window_log.loads() or warehouse.landing.is_declared():
        gaps = find_coverage_gaps(warehouse)
    else:
        gaps = audits.unfetched_intervals(spark, data_dir)
    return slice_requests(plan_catch_up_windows(gaps)).drop("run_id")


def live_feed_fetch(
    spark: SparkSession,
    data_dir: str,
    service: FeedService,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch every run's windows from the service in parallel; return the landed responses."""
    landing = Warehouse.at(spark, output_dir).landing
    return fetch_windows(load_window_plan(spark, data_dir), service, landing)


def feed_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records within their run's backfill or incremental window."""
    responses = read_table(spark, data_dir, "feed_responses")
    return scan_windows(responses, load_window_plan(spark, data_dir))


def ingest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append accepted price responses to a copy of the raw prices; return the whole table."""
    return _append_to_history(Warehouse.at(spark, output_dir), data_dir, PRICES)


def ingest_volumes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append accepted volume responses to a copy of the raw volumes; return the whole table."""
    return _append_to_history(Warehouse.at(spark, output_dir), data_dir, VOLUMES)


def ingest_declared_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = ANNOTATED_VOLUMES,
) -> DataFrame:
    """Load a feed into a new table using only its declared schema; return that table."""
    warehouse = Warehouse.at(spark, output_dir)
    ingest.ingest_responses(
        warehouse, _read_feed_responses(spark, data_dir, feed), (feed,)
    )
    raw_df = warehouse.raw(feed).read()
    return raw_df.select(
        "response_id", "item_index", "market_id", "gas_day", *feed.columns
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every valid item and quarantine the rest; return each with its status."""
    warehouse = Warehouse.at(spark, output_dir)
    ingest.ingest_with_quarantine(
        warehouse, read_table(spark, data_dir, "feed_responses")
    )
    valid_df = union_feeds(lambda feed: warehouse.raw(feed).read()).withColumn(
        "status", lit(VALID)
    )
    quarantined_df = warehouse.quarantine.read().withColumnRenamed("reason", "status")
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "response_id", "item_index", "market_id", "feed", "status", "gas_day", *MEASURES
    )


def rejected_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds; return the logged rejections with their reason, item and body."""
    warehouse = Warehouse.at(spark, output_dir)
    ingest.ingest_responses(warehouse, read_table(spark, data_dir, "feed_responses"))
    rejected_df = warehouse.response_log.read().filter(~col("accepted"))
    return rejected_df.select(*rejected_df.drop("accepted", "body").columns, "body")


def backfill_until_loaded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    headers: Mapping[str, str] | None = None,
    parameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Backfill each empty history atomically, retrying until it loads; return the attempts."""
    warehouse = Warehouse.at(spark, output_dir)
    ingest.copy_history(warehouse, data_dir)
    runs, responses = (
        read_table(spark, data_dir, name) for name in ("load_runs", "feed_responses")
    )
    attempts = backfill_empty_histories(warehouse, runs, responses, headers, parameters)
    return attempts.drop("request_body", "request_query", "request_headers")


def ingest_delimited_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each semicolon-delimited file atomically; return the loaded rows."""
    warehouse = Warehouse.at(spark, output_dir)
    ingest.ingest_exports(warehouse, read_table(spark, data_dir, "feed_exports"))
    return warehouse.export_rows.read()


def raw_range_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 9, 9, tzinfo=UTC),
    end: datetime = datetime(2025, 2, 4, 9, tzinfo=UTC),
) -> DataFrame:
    """Extract all stored versions of the gas days in [`start`, `end`) with an ad-hoc SQL query."""
    return query_raw_tables(
        spark, data_dir, VERSIONS_IN_RANGE_SQL, {"start": start, "end": end}
    )


def raw_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the raw tables by removing duplicates from reloads; return the remaining rows."""
    warehouse = Warehouse.at(spark, output_dir)
    compact_history(
        {feed: read_table(spark, data_dir, feed.table) for feed in FEEDS}, warehouse
    )
    compacted_df = union_feeds(lambda feed: warehouse.raw(feed).read())
    return compacted_df.select("feed", "id", "market_id", "gas_day", "created_dt")


def _read_feed_responses(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses").filter(
        col("feed") == feed.name
    )


def _append_to_history(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    ingest.copy_history(warehouse, data_dir, (feed,))
    ingest.ingest_responses(
        warehouse, _read_feed_responses(warehouse.spark, data_dir, feed), (feed,)
    )
    return (
        warehouse.raw(feed)
        .read()
        .select("market_id", "gas_day", *feed.columns, "created_dt")
    )
