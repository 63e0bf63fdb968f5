"""Approximate reports. Tasks pre-aggregate rows, so only fixed-size sketches are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    unix_micros,
    xxhash64,
)

from gasday.feeds import LIRA, MEASURES
from gasday.functions.dates import month_start, utc_date, utc_month
from gasday.schemas import MARKET_DAY_KEYS

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**15 HyperLogLog registers give distinct counts with a standard error of 0.6%.
DISTINCT_REGISTER_BITS = 15
# Enough counters to keep the error in a frequent item's count below 0.1% of all rows.
FREQUENT_ITEMS_TRACKED = 4_000

_MICROS_PER_HOUR = 3_600_000_000


def compute_price_bands(
    daily_df: DataFrame, markets_df: DataFrame, price_col: str = LIRA
) -> DataFrame:
    """Estimate p5, p50 and p95 prices by area and month. Markets with no area form one group."""
    prices_df = (
        daily_df.filter(isnotnull(price_col))
        .join(markets_df.select("market_id", "area"), "market_id", "left")
        .withColumn("month", month_start("gas_day"))
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return _approx_quantiles(
        prices_df,
        ["area", "month"],
        col(price_col).cast("double"),
        "price_count",
        quantiles,
    )


def compute_settling_time(history_df: DataFrame) -> DataFrame:
    """Estimate percentiles of hours from gas day start to last new values, by feed and month."""
    settled_df = (
        history_df.groupBy("feed", *MARKET_DAY_KEYS, *MEASURES)
        .agg(F.min("created_dt").alias("first_seen"))
        .groupBy("feed", *MARKET_DAY_KEYS)
        .agg(F.max("first_seen").alias("settled_at"))
        .withColumn("month", utc_month("gas_day"))
    )
    hours = (unix_micros("settled_at") - unix_micros("gas_day")) / _MICROS_PER_HOUR
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    return _approx_quantiles(
        settled_df, ["feed", "month"], hours, "day_count", quantiles
    )


def estimate_reload_ratio(history_df: DataFrame) -> DataFrame:
    """Estimate each feed's raw rows per distinct market day, by load month and overall (`all`)."""
    market_day_hash = xxhash64("market_id", utc_date("gas_day"))
    monthly_df = history_df.groupBy("feed", utc_month("created_dt").alias("month")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(market_day_hash, DISTINCT_REGISTER_BITS).alias("days"),
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_df.withColumn("load_month", explode(periods))
        .groupBy("feed", "load_month")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("days")).alias("distinct_days"),
        )
        .withColumn("rows_per_day", col("row_count") / col("distinct_days"))
    )


def find_reload_heavy_hitters(
    history_df: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Return markets estimated to have at least `min_share` of a feed's rows in a load month."""
    top_k = int(1 / min_share) + 1
    frequent_items = call_function(
        "approx_top_k", col("market_id"), lit(top_k), lit(FREQUENT_ITEMS_TRACKED)
    )
    return (
        history_df.groupBy("feed", utc_month("created_dt").alias("load_month"))
        .agg(count("*").alias("month_rows"), frequent_items.alias("frequent"))
        .select("*", inline("frequent").alias("market_id", "estimated_rows"))
        .filter(col("estimated_rows") >= min_share * col("month_rows"))
        .select("feed", "load_month", "market_id", "month_rows", "estimated_rows")
    )


def _approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    agg_df = df.groupBy(*keys).agg(
        count("*").alias(count_col), estimates.alias("quantiles")
    )
    return agg_df.select(*keys, count_col, *quantile_cols)
