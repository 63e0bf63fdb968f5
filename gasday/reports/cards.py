"""The three dashboard cards and the headline metrics that summarize them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    row_number,
    sort_array,
    struct,
)

from gasday.feeds import LIRA, MART_MEASURES, VOLUME
from gasday.functions.dates import month_start
from gasday.functions.numbers import exact_difference, percent_change
from gasday.operators.series import market_window
from gasday.schemas import MARKET_DAY_KEYS, MARKET_MONTH_KEYS


def change_columns() -> list[Column]:
    """Return the `change` and `change_pct` columns, derived from `price` and `prev_price`."""
    price = col("price")
    prev_price = col("prev_price")
    return [
        exact_difference(price, prev_price).alias("change"),
        percent_change(price, prev_price).alias("change_pct"),
    ]


def get_latest_days(daily: DataFrame, num_days: int) -> DataFrame:
    """Collect each market's latest rows into a `days` array, newest first.

    Older rows are filtered out before the shuffle.
    """
    value_cols = [column for column in daily.columns if column not in MARKET_DAY_KEYS]
    recency_rank = row_number().over(market_window().orderBy(desc("gas_day")))
    return (
        daily.withColumn("recency", recency_rank)
        .filter(col("recency") <= num_days)
        .groupBy("market_id")
        .agg(
            sort_array(collect_list(struct("gas_day", *value_cols)), asc=False).alias(
                "days"
            )
        )
    )


def current_price_change(daily: DataFrame, price_col: str = LIRA) -> DataFrame:
    """Compare each market's latest price with its previous row, regardless of any date gap."""
    latest = get("days", 0)
    previous = get("days", 1)
    return (
        get_latest_days(daily.select(*MARKET_DAY_KEYS, price_col), 2)
        .select(
            "market_id",
            latest["gas_day"].alias("gas_day"),
            latest[price_col].alias("price"),
            previous["gas_day"].alias("prev_gas_day"),
            previous[price_col].alias("prev_price"),
        )
        .select("*", *change_columns())
    )


def monthly_volume(daily: DataFrame) -> DataFrame:
    """Compute the exact total volume per market and month, or null if all its volumes are null."""
    monthly_groups = daily.groupBy("market_id", month_start("gas_day").alias("month"))
    return monthly_groups.agg(F.sum(VOLUME).alias(VOLUME))


def daily_price_volume(
    daily: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Build a contiguous price and volume series per market, sorted by day and numbered from 1.

    The optional date bounds are inclusive and are pushed down to the mart scan.
    """
    if first_day:
        daily = daily.filter(col("gas_day") >= first_day)
    if last_day:
        daily = daily.filter(col("gas_day") <= last_day)
    day_no = row_number().over(market_window().orderBy("gas_day"))
    series = daily.select(*MARKET_DAY_KEYS, day_no.alias("day_no"), *MART_MEASURES)
    return series.sortWithinPartitions(*MARKET_DAY_KEYS)


def build_headlines(
    current_price: DataFrame, monthly_volume: DataFrame, daily_price_volume: DataFrame
) -> DataFrame:
    """Join the three cards into one row per market: price, latest month's volume and totals."""
    totals = daily_price_volume.groupBy("market_id").agg(
        F.sum(VOLUME).alias("total_volume"), count("*").alias("day_count")
    )
    return (
        current_price.withColumn("month", month_start("gas_day"))
        .join(monthly_volume, MARKET_MONTH_KEYS)
        .withColumnRenamed(VOLUME, "month_volume")
        .select(*MARKET_DAY_KEYS, "price", "prev_price", "change_pct", "month_volume")
        .join(totals, "market_id")
    )
