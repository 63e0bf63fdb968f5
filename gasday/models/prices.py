"""One-step-ahead price forecasts for each market."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, isnotnull, least, lit, log, when

from gasday.feeds import LIRA
from gasday.functions.basics import clamp
from gasday.models.regression import fit_linear_score
from gasday.operators.series import ordered_market_window
from gasday.schemas import MARKET_DAY_KEYS
from gasday.session import materialize

# Log returns beyond this are treated as outliers or structural breaks and excluded from training.
JUMP_THRESHOLD = 0.2
# Returns below this tend to persist and larger ones to revert, so each gets its own coefficient.
SMALL_STEP_THRESHOLD = 0.06


def forecast_prices(daily: DataFrame, cutoff: date, price_col: str = LIRA) -> DataFrame:
    """Forecast positive prices one step ahead from `cutoff` onward, training on earlier prices.

    A regression pooled over all markets predicts the log return from the change of weekday, the
    days elapsed and the previous return. Each forecast uses only prices from earlier rows.
    """

    def lag(value: Column | str, offset: int) -> Column:
        return F.lag(value, offset).over(ordered_market_window())

    def is_inlier(log_return: Column) -> Column:
        return F.abs(log_return) < JUMP_THRESHOLD

    log_price = log(price_col)
    weekday = F.weekday("gas_day")
    lag_1, lag_2, lag_3 = (lag(log_price, offset) for offset in (1, 2, 3))
    prev_return = lag_1 - lag_2
    is_small = F.abs(prev_return) < SMALL_STEP_THRESHOLD
    prev_is_outlier = ~is_inlier(prev_return) & is_inlier(lag_2 - lag_3)
    elapsed_days = datediff("gas_day", lag("gas_day", 1))
    features = {
        "elapsed": least(elapsed_days, lit(30)),
        "momentum": when((elapsed_days == 1) & is_small, prev_return).otherwise(0),
        "rebound": when(~is_small & is_inlier(prev_return), prev_return).otherwise(0),
        **{
            f"into_weekday_{day}": (weekday == day).cast("int")
            - (lag(weekday, 1) == day).cast("int")
            for day in range(1, 7)
        },
    }
    features_df = materialize(
        daily.filter(col(price_col) > 0)
        .select(
            *MARKET_DAY_KEYS,
            col(price_col).alias("price"),
            lag(price_col, 1).alias("last_price"),
            when(prev_is_outlier, lag_2).otherwise(lag_1).alias("anchor"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(isnotnull("last_price"))
        .withColumn("step", log("price") - col("anchor"))
    )
    train_df = features_df.filter((col("gas_day") < cutoff) & is_inlier(col("step")))
    prior = dict.fromkeys(features, 0.0)
    predicted_return = clamp(
        fit_linear_score(train_df, prior, "step", "gaussian", penalty=0.1),
        -JUMP_THRESHOLD,
        JUMP_THRESHOLD,
    )
    return features_df.filter(col("gas_day") >= cutoff).select(
        *MARKET_DAY_KEYS,
        "price",
        "last_price",
        exp(col("anchor") + predicted_return).alias("forecast"),
    )
