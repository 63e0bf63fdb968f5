"""Holt's exponential smoothing of price level and trend."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from gasday.feeds import LIRA
from gasday.operators.series import apply_to_series
from gasday.schemas import MARKET_DAY_KEYS
from gasday.session import register_module_by_value

register_module_by_value(__name__)


def smooth_prices(
    daily: DataFrame,
    price_col: str = LIRA,
    level_gain: float = 0.3,
    trend_gain: float = 0.1,
) -> DataFrame:
    """Compute the `smoothed` level and `trend` of positive prices per market, one step per row."""

    @arrow_udf("array<struct<smoothed: double, trend: double>>")
    def smooth(series: pa.Array) -> pa.Array:
        return _apply_holt_smoothing(series, level_gain, trend_gain)

    prices = daily.filter(col(price_col) > 0).select(
        *MARKET_DAY_KEYS, col(price_col).alias("price")
    )
    fitted = apply_to_series(
        prices, "price", lambda series: smooth(series.cast("array<double>")), "fit"
    )
    return fitted.select(*MARKET_DAY_KEYS, "price", "fit.*")


def _apply_holt_smoothing(
    series: pa.ListArray, level_gain: float, trend_gain: float
) -> pa.ListArray:
    """Smooth a batch of series, vectorized across markets so Python loops only over days."""
    prices = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    level = prices.copy()
    trend = np.zeros_like(prices)
    for step in range(1, lengths.max(initial=0)):
        idx = offsets[:-1][lengths > step] + step
        prev_level = level[idx - 1]
        prev_trend = trend[idx - 1]
        level[idx] = level_gain * prices[idx] + (1 - level_gain) * (
            prev_level + prev_trend
        )
        trend[idx] = (
            trend_gain * (level[idx] - prev_level) + (1 - trend_gain) * prev_trend
        )
    fit = pa.StructArray.from_arrays([level, trend], ["smoothed", "trend"])
    return pa.ListArray.from_arrays(offsets, fit)
