"""Ingest responses and downloaded files into the append-only tables.

Ingestion is idempotent: each job logs the deliveries it has processed and skips redeliveries. The
log is written last, under the load name, so a load missing from the log belongs to an interrupted
job. The next job does not append that load's deliveries again, even if its input batch differs.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnull, lit, overlay, when

from gasday.feeds import FEEDS, Feed
from gasday.operators.constraints import require_raw_keys
from gasday.operators.exports import parse_exports, extract_valid_lines
from gasday.operators.responses import (
    VALID,
    extract_accepted_rows,
    first_invalid_index,
    parse_responses,
    rejection_reason,
    explode_items,
)
from gasday.session import cached, run_concurrently
from gasday.sources.data_folder import read_markets, read_table, table_path
from gasday.sources.deliveries import (
    Period,
    deduplicate_deliveries,
    has_period,
    read_log_for_period,
    exclude_unlogged_deliveries,
)
from gasday.sources.paths import SharedPath
from gasday.sources.tables import AppendTable
from gasday.sources.warehouse import Warehouse

TEXT_BYTES_PER_TASK = 16 << 20


def append_raw(
    table: AppendTable,
    df: DataFrame,
    load_name: str | None = None,
    check_stored_ids: bool = True,
) -> None:
    """Append `df` atomically, failing on a null `gas_day` or a duplicate `id`.

    The table is created if it does not exist. Without an `id` column, rows get random UUIDs with
    a prefix derived from the load name. Only stored ids with that prefix can collide, so other
    ingested loads are pruned, and copied history is filtered rather than shuffled. Recurring jobs
    disable `check_stored_ids` to skip that scan as well.
    """
    loads = table.loads() if check_stored_ids else []
    if "id" in df.columns:
        stored_df = table.read(loads)
    else:
        id_prefix = _get_id_prefix(load_name or uuid.uuid4().hex)
        df = df.withColumn("id", overlay(F.uuid(), lit(id_prefix), 1))
        candidate_loads = [
            name
            for name in loads
            if not has_period(name) or _get_id_prefix(name) == id_prefix
        ]
        stored_df = table.read(candidate_loads).filter(col("id").startswith(id_prefix))
    # Sorting by gas day lets date-filtered scans skip most of a load that also holds backfills.
    sorted_df = df.sortWithinPartitions("gas_day")
    table.append(sorted_df, load_name, partial(require_raw_keys, stored=stored_df))


def copy_history(
    warehouse: Warehouse, data_dir: str, feeds: tuple[Feed, ...] = FEEDS
) -> None:
    """Seed each raw table that has no loads yet from the matching table in `data_dir`."""

    def copy_feed(feed: Feed) -> None:
        if not warehouse.raw(feed).loads():
            warehouse.raw(feed).append(
                read_table(warehouse.spark, data_dir, feed.table)
            )

    run_concurrently(warehouse.spark, copy_feed, feeds)


def copy_markets(warehouse: Warehouse, data_dir: str) -> None:
    """Publish the market register from `data_dir`, if present, for downstream reports."""
    spark = warehouse.spark
    source_path = table_path(data_dir, "markets")
    if (
        source_path != warehouse.path("markets")
        and SharedPath(spark, source_path).exists()
    ):
        warehouse.markets.replace(read_markets(spark, data_dir))


def ingest_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: tuple[Feed, ...] = FEEDS,
    *,
    job: str = "",
    check_stored_ids: bool = True,
) -> Period:
    """Append the items of accepted responses to their feed's raw table.

    One invalid item rejects its whole response, which is logged with the rejection reason and
    body; other responses still load. New load names are prefixed with `job`. Returns the period
    under which these responses are logged.
    """
    with _open_response_load(warehouse, responses, feeds, job) as load:
        _append_by_feed(
            warehouse, feeds, extract_accepted_rows(load.parsed), load, check_stored_ids
        )
    return load.period


def ingest_with_quarantine(
    warehouse: Warehouse, responses: DataFrame, feeds: tuple[Feed, ...] = FEEDS
) -> None:
    """Append valid items and quarantine invalid ones with their rejection reason and content.

    A response without an `items` array is quarantined whole, as bad_envelope at index -1.
    """
    metadata_cols = ("response_id", "market_id", "feed", "received_at")
    with _open_response_load(warehouse, responses, feeds) as load:
        items_df = explode_items(load.parsed, *metadata_cols)
        valid_df = items_df.filter(col("status") == VALID).withColumnRenamed(
            "received_at", "created_dt"
        )
        invalid_items_df = items_df.filter(col("status") != VALID).select(
            *metadata_cols, "item_index", col("status").alias("reason"), "content"
        )
        invalid_envelopes_df = load.parsed.filter(isnull("items")).select(
            *metadata_cols,
            lit(-1).alias("item_index"),
            lit("bad_envelope").alias("reason"),
            col("body").alias("content"),
        )
        quarantine_df = load.missing_from(
            warehouse.quarantine, invalid_items_df.unionByName(invalid_envelopes_df)
        )
        warehouse.quarantine.append(quarantine_df, load.name)
        _append_by_feed(warehouse, feeds, valid_df, load, check_stored_ids=True)


def ingest_exports(
    warehouse: Warehouse, exports: DataFrame, delimiter: str = ";"
) -> None:
    """Append the lines of delimited files. A file with any invalid line is rejected and logged."""
    log = warehouse.export_log
    period = Period.of(exports, "content")
    new_df = deduplicate_deliveries(
        exports, "export_id", read_log_for_period(log, period)
    )
    parsed_df = parse_exports(
        _repartition_by_text_size(new_df, "export_id", period.text_bytes), delimiter
    )
    with _open_logged_load(parsed_df, log, period, "export_id", "content") as load:
        table = warehouse.export_rows
        lines_df = extract_valid_lines(load.parsed.filter("accepted"))
        table.append(load.missing_from(table, lines_df), load.name)


@dataclass(frozen=True)
class _LoadBatch:
    """A batch of `parsed` deliveries being appended, each identified by the `key` column."""

    name: str
    period: Period
    parsed: DataFrame
    key: str
    log: AppendTable

    def missing_from(self, table: AppendTable, df: DataFrame) -> DataFrame:
        return exclude_unlogged_deliveries(df, self.key, table, self.log, self.period)


def _open_response_load(
    warehouse: Warehouse, responses: DataFrame, feeds: tuple[Feed, ...], job: str = ""
) -> AbstractContextManager[_LoadBatch]:
    """Open a load of new responses, retrying unknown_feed rejections whose feed is now declared."""
    log = warehouse.response_log
    period = Period.of(responses, "body")
    is_known_feed = col("feed").isin([feed.name for feed in feeds])
    is_processed = ~(is_known_feed & col("reason").eqNullSafe("unknown_feed"))
    new_df = deduplicate_deliveries(
        responses, "response_id", read_log_for_period(log, period).filter(is_processed)
    )
    new_df = _repartition_by_text_size(new_df, "response_id", period.text_bytes)
    parsed_df = parse_responses(new_df, feeds).withColumns(
        {"item_index": first_invalid_index(), "item_count": array_size("items")}
    )
    return _open_logged_load(parsed_df, log, period, "response_id", "body", job)


def _repartition_by_text_size(df: DataFrame, key: str, text_bytes: int) -> DataFrame:
    """Repartition a large load by `key` to limit the amount of text per partition.

    Spark sizes tasks by compressed shuffle size, a poor estimate of the parsed rows each task
    caches, and caps the task count at the session's number of shuffle partitions.
    """
    num_partitions = math.ceil(text_bytes / TEXT_BYTES_PER_TASK)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, key) if num_partitions > parallelism else df


@contextmanager
def _open_logged_load(
    parsed: DataFrame,
    log: AppendTable,
    period: Period,
    key: str,
    text: str,
    job: str = "",
) -> Iterator[_LoadBatch]:
    """Cache the parsed deliveries for a load's writes, and log them once all writes succeed."""
    parsed = parsed.withColumns(
        {"reason": rejection_reason(), text: when(~col("accepted"), col(text))}
    )
    load = _LoadBatch(
        period.name_load(job + uuid.uuid4().hex), period, parsed, key, log
    )
    with cached(parsed):
        # Materialize the cache first, or concurrent writes would each parse uncached partitions.
        parsed.select(key).write.format("noop").mode("append").save()
        yield load
        log.append(parsed, load.name)


def _append_by_feed(
    warehouse: Warehouse,
    feeds: Iterable[Feed],
    df: DataFrame,
    load: _LoadBatch,
    check_stored_ids: bool,
) -> None:
    """Append to each feed's raw table concurrently. One failing feed does not stop the others."""

    def append_feed(feed: Feed) -> None:
        table = warehouse.raw(feed)
        feed_df = df.filter(col("feed") == feed.name)
        append_raw(
            table, load.missing_from(table, feed_df), load.name, check_stored_ids
        )

    run_concurrently(df.sparkSession, append_feed, feeds)


def _get_id_prefix(load_name: str) -> str:
    return sha256(load_name.encode()).hexdigest()[:8]
