"""Anomaly detection that ranks each market's days by deviation from its own baseline."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    log,
    median,
    row_number,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from gasday.feeds import DOLLAR, EURO, LIRA, VOLUME
from gasday.functions.basics import clamp, total
from gasday.functions.numbers import array_median, positive_or_null
from gasday.operators.series import ordered_market_window, market_window
from gasday.operators.skew import broadcast_if_small
from gasday.schemas import MARKET_DAY_KEYS
from gasday.session import materialize

# Maps each signal to the predictor it is regressed on.
EXPLAINED_BY = {
    "price": "hub",
    "volume": "price",
    "lira_per_usd": "price",
    "usd_per_eur": "lira_per_usd",
}
# The log of a non-positive amount is undefined, so treat it as 1/1000 of the baseline.
COLLAPSE_LOG_THRESHOLD = math.log(1e-3)
# Values beyond this many robust standard deviations are excluded from the regression fit.
MAX_INLIER_SIGMAS = 6
# Cap on the log price deviation that a single market contributes to its hub's mean.
MAX_HUB_MOVE = 0.1
# Floor on a signal's standard deviation, since rounding alone causes this much noise.
MIN_SCALE = 1e-3
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_TO_SIGMA = 1.4826


def score_days(daily: DataFrame, markets: DataFrame, min_days: int = 14) -> DataFrame:
    """Score and rank each day for markets that have a signal on at least `min_days` days.

    Four signals are compared with each day's neighbouring rows: the lira price, the
    weekday-adjusted volume, and two implied exchange rates. Per market, price is regressed on the
    rest of the hub and the other signals on their predictors. The residuals are converted to
    robust z-scores (the `_z` columns), and `score` is their Euclidean norm. `day_rank` is 1 for a
    market's most anomalous day, and `main_signal` is the signal with the largest absolute z-score.
    """
    z_columns = [f"{signal}_z" for signal in EXPLAINED_BY]
    max_deviation = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(signal).alias("signal"))
            for name, signal in zip(z_columns, EXPLAINED_BY)
        )
    )
    day_rank = row_number().over(market_window().orderBy(desc("score"), "gas_day"))
    return (
        _add_hub_deviations(_compute_log_deviations(daily), markets)
        .withColumns(
            {f"ordinary_{signal}": _mask_outliers(signal) for signal in EXPLAINED_BY}
        )
        .withColumns({signal: _residual(signal) for signal in EXPLAINED_BY})
        .withColumns(
            {f"{signal}_z": _z_score(signal, min_days) for signal in EXPLAINED_BY}
        )
        .filter(coalesce(*z_columns).isNotNull())
        .withColumn(
            "score", sqrt(total(zeroifnull(col(name) ** 2) for name in z_columns))
        )
        .select(
            *MARKET_DAY_KEYS,
            "hub_id",
            "score",
            day_rank.alias("day_rank"),
            max_deviation["signal"].alias("main_signal"),
            *z_columns,
        )
    )


def _compute_log_deviations(daily: DataFrame) -> DataFrame:
    """Compute each log signal minus its median over the two preceding and two following rows."""

    def log_deviation(signal: str, is_non_positive: Column) -> Column:
        neighbours = array(
            *(
                lag(signal, offset).over(ordered_market_window())
                for offset in (-2, -1, 1, 2)
            )
        )
        baseline = array_median(array_compact(neighbours))
        return (
            when(is_non_positive, COLLAPSE_LOG_THRESHOLD)
            .otherwise(col(signal) - baseline)
            .alias(signal)
        )

    log_volume = log(positive_or_null(VOLUME))
    log_signals = {
        "price": log(positive_or_null(LIRA)),
        "volume": log_volume
        - median(log_volume).over(market_window(weekday("gas_day"))),
        "lira_per_usd": log(positive_or_null(LIRA) / positive_or_null(DOLLAR)),
        "usd_per_eur": log(positive_or_null(DOLLAR) / positive_or_null(EURO)),
    }
    return (
        daily.repartition("market_id")
        .withColumns(log_signals)
        .select(
            *MARKET_DAY_KEYS,
            log_deviation("price", col(LIRA) <= 0),
            log_deviation("volume", col(VOLUME) <= 0),
            log_deviation("lira_per_usd", (col(LIRA) > 0) & (col(DOLLAR) <= 0)),
            log_deviation("usd_per_eur", (col(DOLLAR) > 0) & (col(EURO) <= 0)),
        )
    )


def _add_hub_deviations(deviations: DataFrame, markets: DataFrame) -> DataFrame:
    """Add `ordinary_hub`: the mean price deviation of the hub's other markets on the same day."""
    hub_day_keys = ["hub_id", "gas_day"]
    deviations = materialize(
        deviations.join(markets.select("market_id", "hub_id"), "market_id", "left")
    )
    clamped_deviation = clamp(col("price"), -MAX_HUB_MOVE, MAX_HUB_MOVE)
    hub_totals = (
        deviations.dropna(subset="hub_id")
        .groupBy(*hub_day_keys)
        .agg(
            F.sum(clamped_deviation).alias("hub_total"),
            count(clamped_deviation).alias("hub_markets"),
        )
    )
    peer_mean = try_divide(col("hub_total") - clamped_deviation, col("hub_markets") - 1)
    return deviations.join(
        broadcast_if_small(hub_totals), hub_day_keys, "left"
    ).withColumn("ordinary_hub", peer_mean)


def _robust_stddev(signal: str) -> Column:
    """Estimate the per-market standard deviation of a zero-centred signal from its MAD."""
    mad = median(F.abs(signal)).over(market_window())
    return greatest(MAD_TO_SIGMA * mad, lit(MIN_SCALE))


def _mask_outliers(signal: str) -> Column:
    return when(
        F.abs(signal) <= MAX_INLIER_SIGMAS * _robust_stddev(signal), col(signal)
    )


def _residual(signal: str) -> Column:
    """Return the residual of a signal's least-squares regression on its predictor.

    Outliers are excluded from the fit, and an outlying predictor leaves the signal unadjusted.
    """
    x = col(f"ordinary_{EXPLAINED_BY[signal]}")
    y = col(f"ordinary_{signal}")
    sum_of_squares = F.sum(when(y.isNotNull(), x * x + MIN_SCALE**2)).over(
        market_window()
    )
    return col(signal) - zeroifnull(
        x * F.sum(x * y).over(market_window()) / sum_of_squares
    )


def _z_score(signal: str, min_days: int) -> Column:
    has_min_days = count(signal).over(market_window()) >= min_days
    return when(has_min_days, col(signal) / _robust_stddev(signal))
