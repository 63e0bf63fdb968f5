"""Queries that build, publish and maintain the daily price and volume mart."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from gasday.functions.dates import month_start
from gasday.jobs.daily import run_daily
from gasday.jobs.dashboard import refresh_dashboard
from gasday.jobs.ingest import copy_history
from gasday.jobs.mart import (
    collapse_versions,
    publish_mart,
    refresh_nightly,
    replace_month,
    upsert_mart,
    upsert_new_loads,
    zero_filled_mart,
)
from gasday.operators.mart import build_instant_mart, build_mart, compare_marts
from gasday.operators.versions import (
    get_latest_daily_rows,
    get_latest_daily_rows_with_counts,
)
from gasday.reports.cards import build_headlines
from gasday.schemas import MARKET_DAY_KEYS
from gasday.sources.data_folder import read_daily, read_markets, read_raw, read_table
from gasday.sources.tables import Version
from gasday.sources.warehouse import MartTable, Warehouse


def mart_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart from each day's first loads and overwrite the published table."""
    mart = Warehouse.at(spark, output_dir).mart
    publish_mart(mart, build_mart(*read_raw(spark, data_dir)))
    return mart.read().drop("ts")


def daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds for all runs into copies of the raw tables, then publish the mart."""
    warehouse = Warehouse.at(spark, output_dir)
    daily_run_report(spark, data_dir, warehouse.root)
    return warehouse.mart.read().drop("ts")


def daily_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job and return each run's status and failed feeds."""
    warehouse = Warehouse.at(spark, output_dir)
    copy_history(warehouse, data_dir)
    runs = read_table(spark, data_dir, "load_runs")
    return run_daily(warehouse, runs, read_table(spark, data_dir, "feed_responses"))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mart and all three dashboard tables; return headline metrics per market."""
    warehouse = Warehouse.at(spark, output_dir)
    publish_mart(warehouse.mart, build_mart(*read_raw(spark, data_dir)))
    refresh_dashboard(warehouse)
    return build_headlines(**warehouse.dashboard.read())


def mart_latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from each day's latest loads, so that it includes corrections."""
    return build_mart(*read_raw(spark, data_dir), keep="last")


def mart_as_of(
    spark: SparkSession,
    data_dir: str,
    known_at: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Build a point-in-time mart from the latest loads at or before `known_at`."""
    raw_as_of = (
        raw.filter(col("created_dt") <= known_at) for raw in read_raw(spark, data_dir)
    )
    return build_mart(*raw_as_of, keep="last")


def mart_all_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, including price days that have no matching volume row."""
    return build_mart(*read_raw(spark, data_dir), all_price_days=True)


def mart_instant_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the first load of each timestamp on date, without deduplicating to daily grain."""
    return build_instant_mart(*read_raw(spark, data_dir))


def mart_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart using each market's local dates instead of UTC dates."""
    return build_mart(*read_raw(spark, data_dir), markets=read_markets(spark, data_dir))


def mart_not_null(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the mart with null measures filled with zero, or fail on nulls if `strict`."""
    mart = Warehouse.at(spark, output_dir).mart
    publish_mart(
        mart, build_mart(*read_raw(spark, data_dir)), "error" if strict else "zero"
    )
    return zero_filled_mart(mart).read().drop("ts").fillna(0, "zero_filled")


def mart_collapse_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored rows to each day's latest version and publish them, organized by day."""
    mart = Warehouse.at(spark, output_dir).mart
    return collapse_versions(mart, read_table(spark, data_dir, "mart_rows"))


def mart_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the days affected by new loads into a copy of the stored mart; return the result."""
    mart = _copy_stored_mart(spark, data_dir, output_dir)
    if output_dir == data_dir:
        changes = upsert_new_loads(Warehouse(spark, data_dir))
    else:
        changes = upsert_mart(mart, *read_raw(spark, data_dir))
    action = (
        when(isnull("merged"), "kept")
        .when(col("rows_merged") > 1, "replaced")
        .otherwise("inserted")
    )
    return (
        get_latest_daily_rows_with_counts(mart.read())
        .join(
            changes.select(*MARKET_DAY_KEYS, lit(True).alias("merged")),
            MARKET_DAY_KEYS,
            "left",
        )
        .withColumn("action", action)
        .drop("ts", "rows_merged", "merged")
    )


def mart_replace_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = date(2025, 1, 1),
) -> DataFrame:
    """Reload one month in a copy of the stored mart from raw history; return the whole mart."""
    mart = _copy_stored_mart(spark, data_dir, output_dir)
    replace_month(mart, *read_raw(spark, data_dir), month)
    is_reloaded = month_start("gas_day") == month.replace(day=1)
    return (
        get_latest_daily_rows(mart.read())
        .drop("ts")
        .withColumn("reloaded", is_reloaded)
    )


def mart_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    nights: int = 3,
    retention_hours: int = 24,
) -> DataFrame:
    """Run nightly refreshes and expire superseded mart versions; return the retained versions."""
    mart = Warehouse.at(spark, output_dir).mart
    refresh_nightly(
        mart, *read_raw(spark, data_dir), nights, timedelta(hours=retention_hours)
    )
    retained = reduce(
        DataFrame.unionByName, map(mart.read, [Version(), *mart.versions.held()])
    )
    return retained.select("ts", *retained.drop("ts").columns)


def mart_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that a full refresh would insert, delete or update in the stored mart."""
    return compare_marts(
        read_daily(spark, data_dir), build_mart(*read_raw(spark, data_dir))
    )


def _copy_stored_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> MartTable:
    mart = Warehouse.at(spark, output_dir).mart
    if mart.versions.current().number == 0:
        mart.replace(read_daily(spark, data_dir))
    return mart
