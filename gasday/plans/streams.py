"""Streaming jobs that replay a stored table in micro-batches until all input is processed.

Each job resumes from its checkpoint when called again with the same `output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasday.feeds import MEASURES
from gasday.jobs.ingest import copy_history
from gasday.operators.versions import get_latest_daily_rows
from gasday.sources.data_folder import read_table, union_feeds
from gasday.sources.warehouse import Warehouse
from gasday.streaming import alerts, cards, loading, monitors, pairing
from gasday.streaming.runtime import replay_table


def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream landed responses into initially empty raw tables; return the union of both tables."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = replay_table(warehouse, data_dir, "feed_responses")
    loading.start_ingest(warehouse, responses).awaitTermination()
    raw_rows = union_feeds(lambda feed: warehouse.raw(feed).read())
    return raw_rows.select("feed", "market_id", "gas_day", *MEASURES, "created_dt")


def stream_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mart as responses stream into copies of the raw tables; return the mart."""
    warehouse = Warehouse.at(spark, output_dir)
    copy_history(warehouse, data_dir)
    loading.catch_up_mart(
        warehouse, replay_table(warehouse, data_dir, "feed_responses")
    )
    return get_latest_daily_rows(warehouse.mart.read()).drop("ts")


def stream_current_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live price card per market from raw price loads, including corrections."""
    warehouse = Warehouse.at(spark, output_dir)
    prices = replay_table(warehouse, data_dir, "raw_prices")
    cards.start_price_cards(warehouse, prices).awaitTermination()
    return cards.get_price_cards_table(warehouse).read().drop("days")


def stream_monthly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly volume totals from raw volume loads, deduplicating reloaded days."""
    warehouse = Warehouse.at(spark, output_dir)
    volumes = replay_table(warehouse, data_dir, "raw_volumes")
    cards.start_monthly_volumes(warehouse, volumes).awaitTermination()
    return cards.get_monthly_volumes_table(warehouse).read()


def stream_correction_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert each time a response reports a new lira price for a stored day."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = replay_table(warehouse, data_dir, "feed_responses")
    stored_prices = read_table(spark, data_dir, "raw_prices")
    alerts.start_correction_alerts(
        warehouse, responses, stored_prices
    ).awaitTermination()
    return alerts.correction_alerts(warehouse).read()


def stream_feed_pairing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each run's price and volume responses, and report any unmatched responses."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = replay_table(warehouse, data_dir, "feed_responses")
    pairing.start_feed_pairing(warehouse, responses).awaitTermination()
    return pairing.feed_pairing(warehouse)


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each feed's failure rate and record throughput in sliding one-hour windows."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = replay_table(warehouse, data_dir, "feed_responses")
    monitors.start_feed_health(warehouse, responses).awaitTermination()
    return monitors.feed_health(warehouse).read()


def stream_failure_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group bursts of failed responses into incidents per market, so retries raise one alert."""
    warehouse = Warehouse.at(spark, output_dir)
    responses = replay_table(warehouse, data_dir, "feed_responses")
    monitors.start_failure_incidents(warehouse, responses).awaitTermination()
    return monitors.failure_incidents(warehouse).read()
