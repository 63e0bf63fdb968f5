"""Definitions of the warehouse tables that the jobs maintain under one root folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds

from gasday.feeds import MEASURES, Feed
from gasday.schemas import (
    FEED_EXPORTS,
    FEED_RESPONSES,
    MARKET_DAY_KEYS,
    MARKET_FEED_KEYS,
    MARKETS,
    MART_ROWS,
    RAW_DECIMAL,
    Schema,
    raw_schema,
)
from gasday.session import new_scratch_path
from gasday.sources.data_folder import table_path
from gasday.sources.keyed_table import KeyedTable
from gasday.sources.tables import (
    AppendTable,
    Check,
    MonthlyTable,
    PublishedSet,
    PublishedTable,
)

_ITEM_POSITION_SCHEMA: Schema = {"response_id": "bigint", "item_index": "int"}
_WINDOW_SCHEMA: Schema = {"window_start": "timestamp", "window_end": "timestamp"}


class RawTable(AppendTable):
    """A feed's append-only history. Rows from a response record its ID and their item index."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed) -> None:
        super().__init__(spark, path, {**raw_schema(feed), **_ITEM_POSITION_SCHEMA})

    def append(
        self, df: DataFrame, load: str | None = None, check: Check | None = None
    ) -> None:
        lineage_defaults = {
            name: lit(None) for name in _ITEM_POSITION_SCHEMA if name not in df.columns
        }
        super().append(df.withColumns(lineage_defaults), load, check)


class MartTable(MonthlyTable):
    """The mart table, partitioned by month with files sorted by `sort_by`.

    A day may have several rows. The one with the highest `ts` supersedes the others. A writer that
    knows the table's maximum `ts` stores it as the version label.
    """

    partition_by = ("month",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema = MART_ROWS,
        sort_by: Sequence[str] = MARKET_DAY_KEYS,
    ) -> None:
        super().__init__(spark, path, schema, "gas_day", sort_by)

    def widened(
        self, columns: Schema, sort_by: Sequence[str] = MARKET_DAY_KEYS
    ) -> MartTable:
        """Return this table with `columns` added to its schema. Other readers don't see them."""
        return MartTable(
            self.spark, self.folder.uri, {**self.schema, **columns}, sort_by
        )

    def replace_month(self, df: DataFrame, month: date) -> None:
        """Overwrite only the `month` partition. All rows of `df` must fall within that month."""
        self._publish(
            df, lambda folder: not folder.endswith(f"={month.replace(day=1)}")
        )

    def next_ts(self) -> datetime:
        """Return a refresh timestamp, in whole seconds, later than every stored `ts`."""
        if label := self.versions.current().label:
            return next_version_ts(datetime.fromisoformat(label))
        max_ts_seconds = self.read().agg(F.max(unix_seconds("ts"))).first()[0] or 0
        return next_version_ts(datetime.fromtimestamp(max_ts_seconds, UTC))

    def _lay_out(self, df: DataFrame) -> DataFrame:
        if self.sort_by[0] != "gas_day":
            return super()._lay_out(df)
        # When sorting by day, range partition so that each file covers its own range of days.
        sort_cols = ("month", *self.sort_by)
        with_month_df = df.withColumn("month", self._month())
        return with_month_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )


def next_version_ts(previous: datetime) -> datetime:
    """Return the later of the current time in whole seconds and `previous` plus one second."""
    return max(
        datetime.now(UTC).replace(microsecond=0), previous + timedelta(seconds=1)
    )


@dataclass(frozen=True)
class Warehouse:
    """Table locations. The root is itself a data folder, so every report can be run on it."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at `root`, defaulting to a new one in the shared scratch folder."""
        return cls(spark, root or new_scratch_path(spark))

    def path(self, table: str) -> str:
        return table_path(self.root, table)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/_checkpoints/{stream_name}"

    def raw(self, feed: Feed) -> RawTable:
        return RawTable(self.spark, self.path(feed.table), feed)

    def first_loads(self, feed: Feed, from_runs: bool = False) -> PublishedTable:
        """Return the table of the earliest raw row for each market and day.

        This saves the daily job a full history scan. Rows loaded by daily runs are stored in a
        separate table because they may need to be deferred.
        """
        name = f"first_{feed.name}_of_runs" if from_runs else f"first_{feed.name}"
        return PublishedTable(self.spark, self.path(name), raw_schema(feed))

    @property
    def mart(self) -> MartTable:
        return MartTable(self.spark, self.path("mart_rows"))

    @property
    def markets(self) -> PublishedTable:
        return PublishedTable(self.spark, self.path("markets"), MARKETS)

    @property
    def dashboard(self) -> PublishedSet:
        return PublishedSet(self.spark, f"{self.root}/dashboard")

    @property
    def landing(self) -> AppendTable:
        """Unmodified responses from the service, each with the slice that was requested."""
        schema = {
            **FEED_RESPONSES,
            "slice_no": "int",
            "attempts": "int",
            "accepted": "boolean",
        }
        schema |= {"start_text": "string", "end_text": "string"}
        return AppendTable(self.spark, self.path("feed_responses"), schema)

    @property
    def response_log(self) -> AppendTable:
        """Every response processed by ingest. Rejected ones include their body and a reason."""
        schema = {**FEED_RESPONSES, "accepted": "boolean", "reason": "string"}
        schema |= {"item_index": "int", "item_count": "bigint"}
        return AppendTable(self.spark, self.path("response_log"), schema)

    @property
    def quarantine(self) -> AppendTable:
        schema = {
            **_ITEM_POSITION_SCHEMA,
            "market_id": "bigint",
            "feed": "string",
            "received_at": "timestamp",
            "reason": "string",
            "content": "string",
        }
        return AppendTable(self.spark, self.path("quarantine"), schema)

    @property
    def export_rows(self) -> AppendTable:
        schema = {
            "export_id": "bigint",
            "line_no": "int",
            "market_id": "bigint",
            "feed": "string",
            "gas_day": "date",
            **dict.fromkeys(MEASURES, RAW_DECIMAL),
            "created_dt": "timestamp",
        }
        return AppendTable(self.spark, self.path("export_rows"), schema)

    @property
    def export_log(self) -> AppendTable:
        """Every file processed by ingest. Rejected ones include their content and a reason."""
        schema = {**FEED_EXPORTS, "accepted": "boolean", "reason": "string"}
        return AppendTable(self.spark, self.path("export_log"), schema)

    @property
    def run_log(self) -> AppendTable:
        schema = {
            "run_id": "bigint",
            "market_id": "bigint",
            "status": "string",
            "backfilled_feeds": "string",
            "failed_feeds": "string",
            "loaded_until": "timestamp",
        }
        return AppendTable(self.spark, self.path("run_log"), schema)

    @property
    def window_log(self) -> AppendTable:
        """The request window per run and feed. `answered` is true if it was fetched in full."""
        schema = {
            "run_id": "bigint",
            "market_id": "bigint",
            "feed": "string",
            **_WINDOW_SCHEMA,
        }
        schema |= {
            "backfill": "boolean",
            "answered": "boolean",
            "answered_at": "timestamp",
        }
        return AppendTable(self.spark, self.path("window_log"), schema)

    @property
    def backfill_log(self) -> KeyedTable:
        """Backfill attempts per market and feed, from the last job that found its history empty."""
        schema = {
            "market_id": "bigint",
            "feed": "string",
            "attempt_no": "int",
            "run_id": "bigint",
        }
        schema |= {**_WINDOW_SCHEMA, "outcome": "string"}
        schema |= dict.fromkeys(
            ["request_body", "request_query", "request_headers"], "string"
        )
        return KeyedTable(
            self.spark, self.path("backfill_log"), schema, MARKET_FEED_KEYS
        )
