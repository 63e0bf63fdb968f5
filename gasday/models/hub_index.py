"""Composition-adjusted daily price index for each hub."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, lit, log

from gasday.feeds import LIRA
from gasday.operators.series import market_window
from gasday.operators.skew import HOT_KEY_THRESHOLD, broadcast_if_small, split_hot_keys
from gasday.session import materialize, register_module_by_value

register_module_by_value(__name__)

HUB_DAY_KEY = ["hub_id", "gas_day"]


def hub_price_index(
    daily: DataFrame,
    markets: DataFrame,
    price_col: str = LIRA,
    num_passes: int = 10,
    max_task_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute each hub's daily price index, adjusted for which markets quoted that day.

    Log price is modelled with two fixed effects: a hub-day level and a market premium. Starting
    from zero premiums, each pass sets the levels, then the premiums, to the mean residual after
    subtracting the other effect.

    Hubs with up to `max_task_rows` quotes are fitted in a single task after one shuffle.
    Larger hubs stay distributed and need a join and an aggregation per pass.
    """
    quotes = materialize(
        daily.filter(col(price_col) > 0)
        .join(markets.select("market_id", "hub_id").dropna(), "market_id")
        .select(*HUB_DAY_KEY, "market_id", log(price_col).alias("log_price"))
    )
    small_hubs, large_hubs = split_hot_keys(quotes, ["hub_id"], max_task_rows)
    levels = small_hubs.groupBy("hub_id").applyInArrow(
        lambda hub: _fit_local(hub, num_passes),
        "hub_id bigint, gas_day date, market_count bigint, level double",
    )
    if not large_hubs.isEmpty():
        levels = levels.unionByName(_fit_distributed(large_hubs, num_passes))
    return levels.select(
        *HUB_DAY_KEY, "market_count", exp("level").alias("index_price")
    )


def _fit_local(hub: pa.Table, num_passes: int) -> pa.Table:
    days, day_idx, markets_per_day = np.unique(
        hub["gas_day"].to_numpy(), return_inverse=True, return_counts=True
    )
    _, market_idx, days_per_market = np.unique(
        hub["market_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    log_price = hub["log_price"].to_numpy()
    level = np.bincount(day_idx, log_price) / markets_per_day
    for _ in range(num_passes - 1):
        premium = np.bincount(market_idx, log_price - level[day_idx]) / days_per_market
        level = np.bincount(day_idx, log_price - premium[market_idx]) / markets_per_day
    hub_id = pa.repeat(hub["hub_id"][0], len(days))
    return pa.table(
        [hub_id, days, markets_per_day, level], [*HUB_DAY_KEY, "market_count", "level"]
    )


def _fit_distributed(quotes: DataFrame, num_passes: int) -> DataFrame:
    """Fit hub-day levels while keeping the quotes partitioned by market.

    As long as the levels can be broadcast, each pass shuffles only partial aggregates.
    """

    def estimate_levels(df: DataFrame, premium: Column) -> DataFrame:
        residuals = df.withColumn("rest", col("log_price") - premium)
        return residuals.groupBy(*HUB_DAY_KEY).agg(
            count("*").alias("market_count"), avg("rest").alias("level")
        )

    premium = avg(col("log_price") - col("level")).over(market_window())
    quotes = quotes.repartition("market_id").sortWithinPartitions("market_id").persist()
    try:
        levels = estimate_levels(quotes, lit(0.0))
        for _ in range(num_passes - 1):
            levels = estimate_levels(
                quotes.join(broadcast_if_small(levels), HUB_DAY_KEY), premium
            )
        return materialize(levels)
    finally:
        quotes.unpersist()
