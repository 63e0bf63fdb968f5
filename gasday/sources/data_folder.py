"""Readers for a data directory that stores each table as a `<table>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gasday.feeds import FEEDS, PRICES, VOLUMES, Feed
from gasday.operators.versions import get_latest_daily_rows
from gasday.schemas import TABLES, to_ddl
from gasday.sources.tables import PublishedTable


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read plain Parquet or a published table's current version, using the declared schema."""
    path = table_path(data_dir, table)
    schema = TABLES[table]
    published_table = PublishedTable(spark, path, schema)
    if published_table.exists():
        return published_table.read()
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def read_payloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of raw payloads, repartitioning if it has too few files to use all cores.

    Parsing a payload costs over ten times as much as shuffling it.
    """
    df = read_table(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if len(df.inputFiles()) * 2 <= parallelism else df
    )


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def read_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw prices and raw volumes tables."""
    return read_table(spark, data_dir, PRICES.table), read_table(
        spark, data_dir, VOLUMES.table
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of all raw feed tables, with a `feed` column identifying the source."""
    return union_feeds(lambda feed: read_table(spark, data_dir, feed.table))


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mart, deduplicated to the latest row per market and day."""
    return get_latest_daily_rows(read_table(spark, data_dir, "mart_rows"))


def union_feeds(get_feed_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the per-feed DataFrames, adding a `feed` column. Missing columns are null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (get_feed_df(feed).select(lit(feed.name).alias("feed"), "*") for feed in FEEDS),
    )


def query_raw_tables(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query against `raw_prices` and `raw_volumes`, binding `:name` parameters."""
    for feed in FEEDS:
        read_table(spark, data_dir, feed.table).createOrReplaceTempView(feed.table)
    return spark.sql(sql, args=dict(parameters or {}))
