"""A table with upserts that read and rewrite only the affected keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from gasday.schemas import Schema
from gasday.sources.tables import MAX_PENDING_WRITES, MonthlyTable, PublishedTable


class KeyedTable:
    """A merge-on-read table in which an upsert supersedes all earlier rows with the same keys.

    Updates are appended and resolved at read time. Once more than `max_pending` accumulate,
    compaction drops the superseded rows. If `by_month` names a date or timestamp key column,
    reads and compaction are limited to the month partitions of the affected keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        max_pending: int = MAX_PENDING_WRITES,
        by_month: str | None = None,
    ) -> None:
        table_args = spark, path, {**schema, "update_no": "bigint"}
        self.table = (
            MonthlyTable(*table_args, by_month, keys)
            if by_month
            else PublishedTable(*table_args)
        )
        self.keys = list(keys)
        self.max_pending = max_pending

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in `among`."""
        if among is None:
            df = self.table.read()
        else:
            keys_df = among.select(*self.keys).distinct()
            df = self.table.read_near(among).join(keys_df, self.keys, "left_semi")
        return self._newest(df).select(*self.table.schema).drop("update_no")

    def update(self, df: DataFrame, batch_id: str) -> None:
        """Upsert `df` by key and label the new version with `batch_id`."""
        next_version = self.table.versions.current().number + 1
        self.table.add(df.withColumn("update_no", lit(next_version)), label=batch_id)
        self.table.compact(self._newest, self.max_pending)

    def last_batch(self) -> str | None:
        return self.table.versions.current().label

    def has_batch(self, batch_id: str) -> bool:
        """Return whether `batch_id` was committed last; a stream only replays its last batch."""
        return self.last_batch() == batch_id

    def _newest(self, df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*self.keys).orderBy(desc("update_no")))
        return df.withColumn("place", rank).filter(col("place") == 1).drop("place")
