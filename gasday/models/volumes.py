"""Per-market models of traded volume: forecasting, imputation and price elasticity.

The models use log volume to be independent of market size, and are fitted with window functions
and aggregations over each market's daily rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    median,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from gasday.feeds import LIRA, VOLUME
from gasday.functions.basics import clamp, total
from gasday.functions.numbers import positive_or_null
from gasday.operators.series import calendar_range_window, market_window
from gasday.schemas import MARKET_DAY_KEYS

# Deviations from the weekday's typical log volume are clipped to this magnitude.
MAX_DEVIATION = 1.0
# Half-life, in days, of an observation's weight in the forecast level.
LEVEL_HALF_LIFE = 7
# AR(1) coefficient: the fraction of a residual that carries over to the next day.
PERSISTENCE = 0.5
# Imputation weights by window radius in days. Weights of overlapping windows are summed.
NEIGHBOUR_WEIGHTS = {1: 1.0, 14: 0.03}


def forecast_volumes(
    daily: DataFrame,
    start: date,
    horizon: int = 14,
    recent_days: int = 28,
    min_recent: int = 14,
) -> DataFrame:
    """Forecast `horizon` days from `start` for active markets, using only earlier data.

    A market is active if it has at least `min_recent` positive volumes in the last `recent_days`;
    their mean is the `baseline`. The forecast is the weekday's typical volume, adjusted by the
    recent level and the decayed residual of the last observation.
    """
    volumes = daily.filter(col(VOLUME) > 0).select(*MARKET_DAY_KEYS, VOLUME)
    age = datediff(lit(start), "gas_day")
    deviation = col("deviation")
    recent = when(age <= recent_days, col("known"))
    weight = 0.5 ** (age / LEVEL_HALF_LIFE)
    by_weekday = [
        F.max(when(col("weekday") == day, col("typical"))) for day in range(7)
    ]
    fitted = (
        _decompose_weekly_seasonality(
            volumes.filter(col("gas_day") < start), positive_or_null(VOLUME)
        )
        .groupBy("market_id")
        .agg(
            count(recent).alias("recent_count"),
            avg(recent).alias("baseline"),
            array(*(coalesce(day, avg("typical")) for day in by_weekday)).alias(
                "typical"
            ),
            try_divide(F.sum(weight * deviation), F.sum(weight)).alias("level"),
            F.max(struct("gas_day", deviation)).alias("last"),
        )
        .filter(col("recent_count") >= min_recent)
    )
    decay = PERSISTENCE ** datediff("gas_day", "last.gas_day")
    residual = (col("last.deviation") - col("level")) * decay
    forecast = exp(get("typical", weekday("gas_day")) + col("level") + residual)
    forecast_days = sequence(lit(start), date_add(lit(start), horizon - 1))
    return (
        fitted.withColumn("gas_day", explode(forecast_days))
        .select(*MARKET_DAY_KEYS, "baseline", forecast.alias("forecast"))
        .join(volumes.filter(col("gas_day") >= start), MARKET_DAY_KEYS, "left")
        .select(*MARKET_DAY_KEYS, col(VOLUME).alias("actual"), "baseline", "forecast")
    )


def impute_volumes(
    daily: DataFrame, holdout: Column | None = None, min_known: int = 14
) -> DataFrame:
    """Impute null volumes from the weekday's typical volume and neighbouring observations.

    For evaluation, positive volumes on rows matching `holdout` are withheld from the model, imputed
    as well, and reported as `actual`. `baseline` is the market's mean known volume.
    """
    is_holdout = (col(VOLUME) > 0) & (lit(False) if holdout is None else holdout)

    def weighted_sum(value: Column) -> Column:
        return total(
            weight * F.sum(value).over(calendar_range_window(-radius, radius))
            for radius, weight in NEIGHBOUR_WEIGHTS.items()
        )

    deviation_sum, total_weight = map(
        weighted_sum, (zeroifnull("deviation"), isnotnull("known").cast("int"))
    )
    return (
        _decompose_weekly_seasonality(
            daily.select(*MARKET_DAY_KEYS, VOLUME),
            when(~is_holdout, positive_or_null(VOLUME)),
        )
        .withColumns(
            {
                "actual": when(is_holdout, col(VOLUME)),
                "known_count": count("known").over(market_window()),
                "baseline": avg("known").over(market_window()),
                "estimate": exp(
                    col("typical") + zeroifnull(try_divide(deviation_sum, total_weight))
                ),
            }
        )
        .filter((col("known_count") >= min_known) & (isnull(VOLUME) | is_holdout))
        .select(*MARKET_DAY_KEYS, "actual", "baseline", "estimate")
    )


def estimate_price_elasticity(
    daily: DataFrame, price_col: str = LIRA, min_days: int = 30
) -> DataFrame:
    """Regress log volume on log price per market, using OLS with weekday fixed effects.

    Demeaning within each weekday removes the fixed effects, so the fit needs only the centred
    sums of squares for a market's seven weekdays.
    """
    x, y = log(price_col), log(VOLUME)
    has_variance = F.min(x) < F.max(x)
    weekday_stats = (
        daily.filter((col(price_col) > 0) & (col(VOLUME) > 0))
        .groupBy("market_id", weekday("gas_day"))
        .agg(
            count("*").alias("days"),
            when(has_variance, regr_sxx(y, x)).alias("xx"),
            when(has_variance, regr_sxy(y, x)).alias("xy"),
            regr_syy(y, x).alias("yy"),
        )
    )
    slope = try_divide(F.sum("xy"), F.sum("xx"))
    residual_ss = F.abs(F.sum("yy") - slope * F.sum("xy"))
    return (
        weekday_stats.groupBy("market_id")
        .agg(
            F.sum("days").alias("day_count"),
            slope.alias("elasticity"),
            sqrt(residual_ss / F.sum("days")).alias("rmse"),
        )
        .filter(col("day_count") >= min_days)
    )


def _decompose_weekly_seasonality(daily: DataFrame, known_volume: Column) -> DataFrame:
    """Decompose the log of `known_volume` into a `typical` weekday value and a `deviation`.

    Weekday medians give an initial estimate that is robust to outliers. It is then corrected
    against a centred two-week moving average so that longer-term seasonality does not leak into
    the weekly profile.
    """
    weekday_window = market_window("weekday")
    log_volume = log("known")
    deviation = clamp(log_volume - col("typical"), -MAX_DEVIATION, MAX_DEVIATION)
    initial_estimate = coalesce(
        median(log_volume).over(weekday_window), avg(log_volume).over(market_window())
    )
    return (
        daily.repartition("market_id")
        .withColumns({"known": known_volume, "weekday": weekday("gas_day")})
        .withColumn("typical", initial_estimate)
        .withColumn(
            "bias", deviation - avg(deviation).over(calendar_range_window(-7, 7))
        )
        .withColumn(
            "typical", col("typical") + zeroifnull(avg("bias").over(weekday_window))
        )
        .withColumn("deviation", deviation)
    )
