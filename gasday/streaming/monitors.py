"""Streaming monitors that derive feed health metrics and failure incidents from responses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from gasday.feeds import PRICES
from gasday.functions.dates import add_duration, time_bucket, utc_date
from gasday.sources.keyed_table import KeyedTable
from gasday.sources.warehouse import Warehouse
from gasday.streaming.ledger import start_monitor
from gasday.streaming.runtime import BatchHandler

HEALTH_WINDOW = "1 hour"
HEALTH_STEP = "15 minutes"
INCIDENT_GAP = timedelta(minutes=30)

_HEALTH_KEYS = ["feed", "window_start"]
_INCIDENT_KEYS = ["market_id", "day"]
_HEALTH_COUNTS = ["response_count", "rejected_count", "http_error_count", "item_count"]


def feed_health(warehouse: Warehouse) -> KeyedTable:
    schema = {"feed": "string", "window_start": "timestamp"}
    schema |= dict.fromkeys(_HEALTH_COUNTS, "bigint")
    path = warehouse.path("feed_health")
    return KeyedTable(
        warehouse.spark, path, schema, _HEALTH_KEYS, by_month="window_start"
    )


def start_feed_health(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count each feed's responses, rejections, HTTP errors and items in sliding windows."""
    accepted = col("accepted")
    status = col("http_status")
    window_start = window("received_at", HEALTH_WINDOW, HEALTH_STEP)["start"]

    def count_by_window(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("feed", window_start.alias("window_start")).agg(
            count("*").alias("response_count"),
            count_if(~accepted).alias("rejected_count"),
            count_if(status.isNull() | ~status.between(200, 299)).alias(
                "http_error_count"
            ),
            F.sum(when(accepted, col("item_count")).otherwise(0)).alias("item_count"),
        )

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _HEALTH_COUNTS]
        return counts_df.groupBy(*_HEALTH_KEYS).agg(*sums)

    handler = _make_upsert_handler(
        feed_health(warehouse), count_by_window, merge_counts
    )
    return start_monitor(warehouse, "feed_health", responses, handler, every)


@dataclass(frozen=True)
class IncidentTable:
    """Stores incidents split by UTC day, so that a batch rewrites only the days it affects."""

    days: KeyedTable
    gap: timedelta

    def read(self) -> DataFrame:
        return _merge_incidents(self.days.read(), ["market_id"], self.gap)


def failure_incidents(
    warehouse: Warehouse, gap: timedelta = INCIDENT_GAP
) -> IncidentTable:
    schema = {
        "market_id": "bigint",
        "day": "date",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "failure_count": "bigint",
        "price_failures": "bigint",
    }
    path = warehouse.path("failure_incidents")
    return IncidentTable(
        KeyedTable(warehouse.spark, path, schema, _INCIDENT_KEYS, by_month="day"), gap
    )


def start_failure_incidents(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    gap: timedelta = INCIDENT_GAP,
) -> StreamingQuery:
    """Sessionize each market's rejected responses into incidents more than `gap` apart.

    Failures in the same `gap`-sized time bucket always share an incident, so they are
    pre-aggregated. This bounds each market's input to the window function by the number of
    buckets. The results are then merged with that day's stored incidents, where a late failure
    may combine two incidents into one.
    """

    def aggregate_failures(batch_df: DataFrame) -> DataFrame:
        failures_df = batch_df.filter(~col("accepted")).select(
            "market_id",
            utc_date("received_at").alias("day"),
            time_bucket("received_at", gap).alias("slot"),
            col("received_at").alias("started_at"),
            col("received_at").alias("ended_at"),
            lit(1).alias("failure_count"),
            (col("feed") == PRICES.name).cast("int").alias("price_failures"),
        )
        return (
            failures_df.groupBy(*_INCIDENT_KEYS, "slot")
            .agg(*_incident_aggregates())
            .drop("slot")
        )

    daily_table = failure_incidents(warehouse).days
    handler = _make_upsert_handler(
        daily_table,
        aggregate_failures,
        lambda df: _merge_incidents(df, _INCIDENT_KEYS, gap),
    )
    return start_monitor(warehouse, "failure_incidents", responses, handler, every)


def _merge_incidents(
    intervals_df: DataFrame, keys: list[str], gap: timedelta
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "is_new", col("started_at") > add_duration(prev_max_end, gap)
        )
        .withColumn("incident", count_if("is_new").over(window_spec))
        .groupBy(*keys, "incident")
        .agg(*_incident_aggregates())
        .drop("incident")
    )


def _incident_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failure_count").alias("failure_count"),
        F.sum("price_failures").alias("price_failures"),
    ]


def _make_upsert_handler(
    table: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> BatchHandler:
    """Return an idempotent handler that merges each batch's aggregates into `table` by key."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not table.has_batch(batch_name):
            summary_df = aggregate(batch_df)
            table.update(
                merge(table.read(among=summary_df).unionByName(summary_df)), batch_name
            )

    return upsert_batch
