"""Streaming ingestion of responses into the raw tables and the mart."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gasday.feeds import FEEDS
from gasday.jobs.ingest import ingest_responses
from gasday.jobs.mart import upsert_new_loads
from gasday.sources.data_folder import union_feeds
from gasday.sources.tables import MAX_PENDING_WRITES
from gasday.sources.warehouse import Warehouse
from gasday.streaming import runtime


def start_ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Run the batch ingest job on each micro-batch of responses.

    The response log provides exactly-once semantics: duplicate deliveries and replayed batches
    add no rows.
    """
    for feed in FEEDS:
        warehouse.raw(feed).create()

    def ingest_batch(batch_df: DataFrame, _: str) -> None:
        ingest_responses(warehouse, batch_df, check_stored_ids=False)
        after_batch()

    return runtime.start(responses, warehouse.checkpoint("ingest"), ingest_batch, every)


def start_mart(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    max_pending: int = MAX_PENDING_WRITES,
    retention: timedelta | None = None,
    history_first: bool = True,
) -> StreamingQuery:
    """Ingest each batch, then upsert the affected days into the mart as new versions.

    Stored history is merged up front if `history_first` is set, otherwise with the first batch.
    After that, a batch's cost depends on its own rows and months, not on the size of the history.
    """

    def update_mart() -> None:
        upsert_new_loads(warehouse, max_pending, retention)

    if history_first:
        update_mart()
    return start_ingest(warehouse, responses, every, update_mart)


def catch_up_mart(warehouse: Warehouse, responses: DataFrame) -> None:
    """Process the backlog of responses and block until the mart is up to date.

    A new mart merges its history with the first batch, to avoid rereading and rewriting days that
    were just published. Rows with a null `market_id` only match within a single merge, so a
    history that contains any is merged separately.
    """
    history_first = warehouse.mart.exists() or _has_null_market_ids(warehouse)
    start_mart(warehouse, responses, history_first=history_first).awaitTermination()
    # The history may still be unmerged if no batch ran.
    upsert_new_loads(warehouse)


def _has_null_market_ids(warehouse: Warehouse) -> bool:
    """Check the raw tables for null market IDs. Parquet null counts avoid a full scan."""
    history_df = union_feeds(lambda feed: warehouse.raw(feed).read())
    return history_df.filter("market_id IS NULL").count() > 0
