"""Segment price histories into regimes of stable level and volatility."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    lag,
    log,
    pandas_udf,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from gasday.feeds import LIRA
from gasday.functions.numbers import array_median
from gasday.operators.series import (
    apply_to_series,
    ordered_market_window,
    market_window,
)
from gasday.schemas import MARKET_DAY_KEYS
from gasday.session import register_module_by_value

register_module_by_value(__name__)

# A log price further than this from the centred five-row rolling median is treated as an outlier.
OUTLIER_THRESHOLD = 0.5
# Variance floor that keeps the log variance of a constant segment finite.
_MIN_VARIANCE = 1e-10


def detect_price_regimes(
    daily: DataFrame, price_col: str = LIRA, min_days: int = 14, penalty: float = 4.0
) -> DataFrame:
    """Return one row per market and price regime, with the change from the previous regime.

    Each regime has at least `min_days` positive prices, unless the whole history is shorter. A
    higher `penalty` yields fewer regimes. Isolated outliers are replaced first so they do not
    trigger change points. `mean_price` is the geometric mean, and `volatility` is the standard
    deviation of log returns within the regime.
    """

    @pandas_udf("array<int>")
    def find_regime_starts(series: pd.Series) -> pd.Series:
        return series.map(
            lambda levels: _find_segment_starts(levels, min_days, penalty)
        )

    rolling_median = array_median(col("around"))
    level = when(
        F.abs(log(price_col) - rolling_median) > OUTLIER_THRESHOLD, rolling_median
    ).otherwise(log(price_col))
    levels = (
        daily.where(col(price_col) > 0)
        .withColumn(
            "around",
            collect_list(log(price_col)).over(
                ordered_market_window().rowsBetween(-2, 2)
            ),
        )
        .select(*MARKET_DAY_KEYS, level.alias("level"))
        .withColumns(
            {
                "place": row_number().over(ordered_market_window()) - 1,
                "step": col("level") - lag("level").over(ordered_market_window()),
            }
        )
    )
    within_regime_return = when(col("place") > col("start"), col("step"))
    regimes = (
        apply_to_series(levels, "level", find_regime_starts, "start")
        .groupBy("market_id", "start")
        .agg(
            F.min("gas_day").alias("start_day"),
            F.max("gas_day").alias("end_day"),
            count("*").alias("day_count"),
            exp(avg("level")).alias("mean_price"),
            stddev_samp(within_regime_return).alias("volatility"),
        )
    )
    window = market_window().orderBy("start")
    level_change = col("mean_price") / lag("mean_price").over(window) - 1
    return regimes.select(
        "market_id",
        row_number().over(window).alias("regime_no"),
        *regimes.columns[2:],
        (100 * level_change).alias("level_change_pct"),
        try_divide("volatility", lag("volatility").over(window)).alias(
            "volatility_ratio"
        ),
    )


def _find_segment_starts(
    levels: np.ndarray, min_days: int, penalty: float
) -> np.ndarray:
    """Return the start index of the segment containing each day.

    Uses binary segmentation: split at the best change point while its score exceeds the penalty.
    """
    starts = np.zeros(len(levels), dtype=np.int32)
    pending = [(0, len(levels))]
    while pending:
        start, end = pending.pop()
        starts[start:end] = start
        splits = np.arange(min_days, end - start - min_days + 1)
        if len(splits) == 0:
            continue
        scores = _score_change_points(levels[start:end], splits)
        if scores.max() > penalty * np.log(len(levels)):
            best_split = start + splits[scores.argmax()]
            pending += [(start, best_split), (best_split, end)]
    return starts


def _score_change_points(levels: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return twice the log-likelihood gain of each split, summed over level and volatility.

    Autocorrelated prices have an effective sample size below their day count, so the level score
    is discounted by the autocorrelation remaining after the split. The return spanning a split is
    excluded from both sides, which favours splitting on the exact day of a jump.
    """
    n, returns = len(levels), np.diff(levels)
    left_var = _prefix_variances(levels, splits)
    right_var = _prefix_variances(levels[::-1], n - splits)
    pooled_var = (splits * left_var + (n - splits) * right_var) / n
    left_return_var = _prefix_variances(returns, splits - 1)
    right_return_var = _prefix_variances(returns[::-1], n - splits - 1)
    pooled_return_var = (
        (splits - 1) * left_return_var + (n - splits - 1) * right_return_var
    ) / (n - 2)

    autocorrelation = np.clip(1 - pooled_return_var / (2 * pooled_var), 0, 0.9)
    effective_n = n * (1 - autocorrelation) / (1 + autocorrelation)
    level_score = effective_n * np.log(max(levels.var(), _MIN_VARIANCE) / pooled_var)
    return_var = max(returns.var(), _MIN_VARIANCE)
    volatility_score = (splits - 1) * np.log(return_var / left_return_var) + (
        n - splits - 1
    ) * np.log(return_var / right_return_var)
    return level_score + volatility_score


def _prefix_variances(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the variance of `values[:n]` for each `n` in `lengths`."""
    centred = values - values[0]
    mean = centred.cumsum()[lengths - 1] / lengths
    return np.maximum(
        (centred**2).cumsum()[lengths - 1] / lengths - mean**2, _MIN_VARIANCE
    )
