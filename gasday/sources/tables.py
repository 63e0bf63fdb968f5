"""Atomic writes to Parquet folders.

Spark's built-in append exposes files as they are moved in, and its overwrite deletes the target
before the replacement exists. Here, rows are staged in a hidden folder, validated, and committed
with a single rename. A process only deletes files that it wrote itself. Each table assumes one
writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from gasday.functions.dates import month_start, utc_date
from gasday.schemas import Schema, conform_to_schema, to_ddl
from gasday.session import TIMESTAMP_PUSHDOWN_SETTINGS, run_concurrently, defaults
from gasday.sources.paths import SharedPath

MAX_PENDING_WRITES = 20

Check = Callable[[DataFrame], None]


class ParquetTable:
    """A folder of Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.schema = schema

    def create(self) -> None:
        """Create the table if it does not exist. Raise if an existing column's type has changed."""
        schema_file = self.folder / "_schema.json"
        if not schema_file.exists():
            schema_file.publish_text(json.dumps(dict(self.schema)))
        for name, data_type in json.loads(schema_file.read_text()).items():
            if self.schema.get(name, data_type) != data_type:
                raise ValueError(f"{self.folder.uri} stores {name} as {data_type}")

    def is_declared(self) -> bool:
        """Return whether the folder has a schema file, as opposed to only plain Parquet files."""
        return (self.folder / "_schema.json").exists()

    def _write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.create()
        with defaults(df.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
            df.write.partitionBy(*partition_by).parquet((self.folder / folder).uri)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_df = self.spark.range(1).select(
                *(lit(None).alias(name) for name in self.schema)
            )
            return conform_to_schema(null_df, self.schema).filter(lit(False))
        paths = [(self.folder / name).uri for name in folders]
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)


class AppendTable(ParquetTable):
    """An append-only table with a `load=<name>` partition per load, readable as plain Parquet."""

    def loads(self, prefix: str = "") -> list[str]:
        return [
            name.removeprefix("load=") for name in self.folder.names(f"load={prefix}*")
        ]

    def has_load(self, load: str) -> bool:
        return (self.folder / f"load={load}").exists()

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, defaulting to all currently committed loads."""
        return self._read(
            [f"load={load}" for load in (self.loads() if loads is None else loads)]
        )

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def append(
        self, df: DataFrame, load: str | None = None, check: Check | None = None
    ) -> None:
        """Append `df` atomically, skipping the write if a load with this name already exists.

        `check` validates the staged rows and can raise to abort the append.
        """
        load = load or uuid.uuid4().hex
        if self.has_load(load):
            return
        staging_folder = _new_folder_path(self.folder, "_staging")
        try:
            self._write(conform_to_schema(df, self.schema), staging_folder)
            if check:
                check(self._read([staging_folder]))
            (self.folder / staging_folder).rename(self.folder / f"load={load}")
        finally:
            (self.folder / staging_folder).remove_if_own()


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and optional label, valid from `since` (epoch seconds)."""

    number: int = 0
    folders: Sequence[str] = ()
    label: str | None = None
    since: float = 0

    @property
    def writes(self) -> set[str]:
        """The IDs of the distinct writes that produced this version's folders."""
        return {folder.split("/")[1] for folder in self.folders}


class VersionLog:
    """A commit log of numbered manifest files. The latest lists the current data folders."""

    def __init__(self, table_folder: SharedPath) -> None:
        self.folder = table_folder / "_versions"
        self.data = table_folder / "_data"

    def current(self) -> Version:
        names = self.folder.names("*.json")
        return self._load(names[-1]) if names else Version()

    def held(self) -> list[Version]:
        """Return the retained (unexpired) versions, oldest first."""
        oldest = max(self.folder.names("*.first"), default="")
        return [
            self._load(name) for name in self.folder.names("*.json") if name > oldest
        ]

    def commit(
        self,
        base_version: Version,
        folders: Sequence[str],
        label: str | None = None,
        at: datetime | None = None,
    ) -> Version:
        """Commit the version after `base_version`, failing if a concurrent writer already has."""
        since = at.timestamp() if at else time.time()
        version = Version(base_version.number + 1, list(folders), label, since)
        (self.folder / f"{version.number:010d}.json").publish_text(
            json.dumps(vars(version))
        )
        return version

    def unused_folders(self) -> list[str]:
        """Return the orphaned data folders left by expired versions and aborted writes."""
        used = {write for version in self.held() for write in version.writes}
        return [
            (self.data / write).uri
            for write in self.data.names("*")
            if write not in used
        ]

    def free(self, retention: timedelta) -> list[str]:
        """Expire versions superseded at least `retention` before the current one took effect.

        Expiry is first recorded in a single marker file, so an interruption leaves all retained
        versions intact. Orphaned data written by this process is then deleted. Orphaned folders
        written by earlier processes are returned for their owner to delete.
        """
        retained = self.held()
        before_cutoff = [
            v.number
            for v in retained
            if v.since <= retained[-1].since - retention.total_seconds()
        ]
        if before_cutoff and before_cutoff[-1] > retained[0].number:
            marker = f"{before_cutoff[-1]:010d}.first"
            (self.folder / marker).publish_text("")
            for name in filter(marker.__gt__, self.folder.names("*")):
                (self.folder / name).remove_if_own()
        for folder in self.unused_folders():
            SharedPath(self.data.spark, folder).remove_if_own()
        return self.unused_folders()

    def _load(self, name: str) -> Version:
        return Version(**json.loads((self.folder / name).read_text()))


class PublishedTable(ParquetTable):
    """A versioned table whose readers see the previous snapshot until the next is committed."""

    partition_by: tuple[str, ...] = ()

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.folder)

    def exists(self) -> bool:
        return self.versions.folder.exists()

    def create(self) -> None:
        super().create()
        self.versions.folder.make_folder()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current or given version as a snapshot that later writes do not affect."""
        return self._read((version or self.versions.current()).folders)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current version, pruned to the partitions that `df` would be written to."""
        return self.read()

    def replace(
        self,
        df: DataFrame,
        *,
        check: Check | None = None,
        label: str | None = None,
        at: datetime | None = None,
    ) -> None:
        """Overwrite the table with `df`, unless `check` raises on the written rows."""
        self._publish(df, lambda folder: False, check, label, at)

    def add(self, df: DataFrame, *, label: str | None = None) -> None:
        """Append `df` in a new version without rewriting existing data."""
        self._publish(df, lambda folder: True, None, label)

    def compact(
        self,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_pending: int = MAX_PENDING_WRITES,
    ) -> None:
        """Compact partitions with more than `max_pending` writes, applying `transform` to them."""
        version = self.versions.current()
        partitions = {
            folder: tuple(folder.split("/")[2:]) for folder in version.folders
        }
        write_counts = Counter(partitions.values())
        if to_compact := {
            folder
            for folder, key in partitions.items()
            if write_counts[key] > max_pending
        }:
            compacted_df = transform(self._read(sorted(to_compact)))
            self._publish(
                compacted_df,
                lambda folder: folder not in to_compact,
                None,
                version.label,
            )

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self.versions.commit(self.versions.current(), [])

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Repartition and sort rows for writing, adding the `partition_by` columns."""
        return df

    def _publish(
        self,
        df: DataFrame,
        should_retain: Callable[[str], bool],
        check: Check | None = None,
        label: str | None = None,
        at: datetime | None = None,
    ) -> None:
        base_version = self.versions.current()
        new_folders = [_new_folder_path(self.folder, "_data")]
        self._write(
            self._lay_out(conform_to_schema(df, self.schema)),
            new_folders[0],
            self.partition_by,
        )
        for column in self.partition_by:
            new_folders = [
                f"{parent}/{name}"
                for parent in new_folders
                for name in (self.folder / parent).names(f"{column}=*")
            ]
        if check:
            check(self._read(new_folders))
        self.versions.commit(
            base_version,
            [*filter(should_retain, base_version.folders), *new_folders],
            label,
            at,
        )


class MonthlyTable(PublishedTable):
    """A versioned table partitioned by the UTC month of `time_col` and sorted by `sort_by`."""

    partition_by = ("utc_month",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time_col: str,
        sort_by: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self.time, self.sort_by = time_col, sort_by

    def read_near(self, df: DataFrame) -> DataFrame:
        folders = self.versions.current().folders
        month_rows = (
            df.select(self._month().cast("string")).distinct().collect()
            if folders
            else []
        )
        months = {month for (month,) in month_rows}
        return self._read(
            [folder for folder in folders if folder.rpartition("=")[2] in months]
        )

    def _month(self) -> Column:
        return month_start(
            self.time if self.schema[self.time] == "date" else utc_date(self.time)
        )

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Rebalance to split large months and coalesce small ones without sampling, then sort."""
        (month_col,) = self.partition_by
        rebalanced_df = df.withColumn(month_col, self._month()).hint(
            "rebalance", month_col
        )
        return rebalanced_df.sortWithinPartitions(month_col, *self.sort_by)


class PublishedSet:
    """A group of tables that are published in a single atomic commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.versions = VersionLog(self.folder)

    def replace(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> None:
        base_version = self.versions.current()
        parent = _new_folder_path(self.folder, "_data")

        def write_table(name: str) -> None:
            tables[name].write.parquet((self.folder / parent / name).uri)

        run_concurrently(self.spark, write_table, tables)
        self.versions.commit(
            base_version, [f"{parent}/{name}" for name in tables], label
        )

    def read(self) -> dict[str, DataFrame]:
        return {
            folder.rpartition("/")[2]: self.spark.read.parquet(
                (self.folder / folder).uri
            )
            for folder in self.versions.current().folders
        }

    def expose(self, database: str) -> None:
        """Register a catalog view over each current table, for SQL clients and dashboard tools."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for folder in self.versions.current().folders:
            name = folder.rpartition("/")[2]
            location = (self.folder / folder).qualified()
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{location}`"
            )


def _new_folder_path(table_folder: SharedPath, parent: str) -> str:
    """Return an unused folder path under `parent`, relative to the table root."""
    return f"{parent}/{(table_folder / parent).new_child().uri.rpartition('/')[2]}"
