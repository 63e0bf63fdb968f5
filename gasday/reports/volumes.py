"""Traded volume reports: growth, rollups by area, and top markets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    grouping,
    isnotnull,
    month,
    row_number,
    struct,
    when,
    year,
)

from gasday.feeds import LIRA, VOLUME
from gasday.functions.dates import month_start
from gasday.functions.numbers import percent_change, positive_or_null
from gasday.operators.series import market_window
from gasday.operators.skew import choose_join_strategy
from gasday.reports.cards import monthly_volume
from gasday.schemas import MARKET_MONTH_KEYS
from gasday.session import materialize


def monthly_volume_growth(daily_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year volume growth, and year-to-date volume."""
    month_index = 12 * year("month") + month("month")

    def lagged_volume(months: int) -> Column:
        return F.max(VOLUME).over(
            market_window().orderBy(month_index).rangeBetween(-months, -months)
        )

    ytd_window = market_window(year("month")).orderBy("month")
    return (
        monthly_volume(daily_df)
        .withColumns(
            {"month_before": lagged_volume(1), "year_before": lagged_volume(12)}
        )
        .select(
            *MARKET_MONTH_KEYS,
            VOLUME,
            percent_change(col(VOLUME), col("month_before")).alias("mom_pct"),
            percent_change(col(VOLUME), col("year_before")).alias("yoy_pct"),
            F.sum(VOLUME).over(ytd_window).alias("ytd_volume"),
        )
    )


def volume_rollup(
    daily_df: DataFrame, markets_df: DataFrame, price_col: str = LIRA
) -> DataFrame:
    """Roll up volume and volume-weighted price by area, year and month, with a grand total.

    `level` distinguishes a null area produced by the rollup from that of markets with no area.
    """
    weight = when(isnotnull(price_col), positive_or_null(VOLUME))
    monthly_df = daily_df.groupBy(
        "market_id", month_start("gas_day").alias("month")
    ).agg(
        count("*").alias("days"),
        F.sum(VOLUME).alias(VOLUME),
        F.sum(weight * col(price_col)).alias("turnover"),
        F.sum(weight).alias("weight"),
    )
    level = (
        when(grouping("area") == 1, "total")
        .when(grouping("gas_year") == 1, "area")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    rollup_df = (
        monthly_df.join(markets_df.select("market_id", "area"), "market_id", "left")
        .withColumn("gas_year", year("month"))
        .rollup("area", "gas_year", "month")
        .agg(
            count_distinct("market_id").alias("market_count"),
            F.sum("days").alias("day_count"),
            F.sum(VOLUME).alias(VOLUME),
            (F.sum("turnover") / F.sum("weight")).alias("weighted_price"),
            level.alias("level"),
        )
    )
    return rollup_df.select("level", *rollup_df.columns[:-1])


def top_markets_by_volume(
    daily_df: DataFrame, markets_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top markets by volume, with their share and previous month's rank.

    To avoid sorting a whole month in one task, each task emits only its local top N. A top market's
    previous rank, even outside the top N, is the count of markets ranked at or above it.
    """
    volume = col(VOLUME)
    monthly_df = materialize(monthly_volume(daily_df).filter(volume > 0))
    rank = row_number().over(
        Window.partitionBy("month").orderBy(volume.desc(), "market_id")
    )
    top_df = materialize(
        monthly_df.withColumn("volume_rank", rank).filter(col("volume_rank") <= top_n)
    )
    join_hint = choose_join_strategy(top_df)

    prev_month_df = monthly_df.select(
        "market_id",
        add_months("month", 1).alias("month"),
        struct(-volume, "market_id").alias("standing"),
    )
    top_sort_keys_df = prev_month_df.join(
        top_df.select(*MARKET_MONTH_KEYS).hint(join_hint), MARKET_MONTH_KEYS
    )
    prev_ranks_df = (
        prev_month_df.select("month", col("standing").alias("rival"))
        .join(top_sort_keys_df.hint(join_hint), "month")
        .filter(col("rival") <= col("standing"))
        .groupBy(*MARKET_MONTH_KEYS)
        .agg(count("*").cast("int").alias("prev_rank"))
    )
    totals_df = monthly_df.groupBy("month").agg(
        F.sum(volume.cast("double")).alias("month_volume")
    )
    share = (100 * (volume / col("month_volume"))).alias("share_pct")
    return (
        top_df.join(totals_df, "month")
        .join(prev_ranks_df, MARKET_MONTH_KEYS, "left")
        .join(markets_df.select("market_id", "market_name"), "market_id", "left")
        .select(
            "month",
            "volume_rank",
            "market_id",
            "market_name",
            VOLUME,
            share,
            "prev_rank",
        )
    )
