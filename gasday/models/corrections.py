"""Predict which newly loaded daily prices will be corrected by a later load."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    unix_micros,
    weekday,
    when,
)

from gasday.feeds import LIRA
from gasday.functions.dates import add_duration, utc_date, utc_midnight
from gasday.models.regression import fit_linear_score
from gasday.operators.series import market_window
from gasday.operators.versions import truncate_gas_day, load_order
from gasday.schemas import MARKET_DAY_KEYS
from gasday.session import materialize

# Prices older than this many days at first load are usually final.
SETTLED_AFTER_DAYS = 10
# Prior correction rate for each market, and its weight as a pseudo-count of days.
PRIOR_RATE, PRIOR_DAYS = 0.1, 10
# Prior coefficients in log odds, which matter most when training data is scarce.
HEURISTIC_WEIGHTS = {
    "is_missing": 2.0,
    "is_disputed": 1.0,
    "is_settled": -1.0,
    "market_record": 1.0,
}


def correction_risk(prices: DataFrame, cutoff: date) -> DataFrame:
    """Predict lira price correction `risk` for reloaded days first loaded on or after `cutoff`.

    Expects raw prices. A logistic regression is trained on the table as of the cutoff, and scores
    each day from its first load and its market's correction history before the cutoff.
    `corrected` indicates whether the latest load actually differs from the first.
    """
    cutoff_ts = utc_midnight(cutoff)
    loaded_at = col("created_dt")
    first = col("first")
    latest_order = load_order(prices, "last")
    age = datediff(utc_date(first["created_dt"]), "gas_day")
    # Local noon falls on the same UTC date in nearly every time zone.
    market_weekday = weekday(
        utc_date(add_duration(first["instant"], timedelta(hours=12)))
    )
    features = {
        "is_missing": first[LIRA].isNull(),
        "is_unrounded": ~first[LIRA].eqNullSafe(F.round(first[LIRA], 2)),
        "is_disputed": ~first[LIRA].eqNullSafe(col("highest_in_first_load")),
        "is_weekend": market_weekday >= 5,
        "is_settled": age > SETTLED_AFTER_DAYS,
        "log_age": log1p(greatest(age, lit(0))),
    }

    def is_corrected_by(version_col: str) -> Column:
        is_reloaded = col(version_col)["created_dt"] > first["created_dt"]
        return when(is_reloaded, ~col(version_col)[LIRA].eqNullSafe(first[LIRA]))

    features_df = materialize(
        truncate_gas_day(prices)
        .groupBy(*MARKET_DAY_KEYS)
        .agg(
            load_order(prices).winner().alias("first"),
            latest_order.winner().alias("last"),
            latest_order.winner(among=loaded_at < cutoff_ts).alias("last_known"),
            F.max(struct(-unix_micros(loaded_at), LIRA))[LIRA].alias(
                "highest_in_first_load"
            ),
        )
        .select(
            *MARKET_DAY_KEYS,
            (first["created_dt"] >= cutoff_ts).alias("is_new"),
            is_corrected_by("last").alias("corrected"),
            is_corrected_by("last_known").alias("label"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(isnotnull("corrected"))
        .withColumn("market_record", _market_correction_log_odds())
    )
    train_df = features_df.filter(isnotnull("label"))
    prior = dict.fromkeys(features, 0.0) | HEURISTIC_WEIGHTS
    score = fit_linear_score(train_df, prior, "label", "binomial", penalty=1.0)
    risk = 1 / (1 + exp(-score))
    return features_df.filter("is_new").select(
        *MARKET_DAY_KEYS, "corrected", risk.alias("risk")
    )


def _market_correction_log_odds() -> Column:
    """Return leave-one-out correction log odds over the market's unsettled pre-cutoff days."""
    outcome = when(~col("is_settled"), col("label"))

    def count_other_days(corrected: bool) -> Column:
        matches = outcome.eqNullSafe(corrected).cast("int")
        return F.sum(matches).over(market_window()) - matches

    return log(
        (count_other_days(True) + PRIOR_DAYS * PRIOR_RATE)
        / (count_other_days(False) + PRIOR_DAYS * (1 - PRIOR_RATE))
    )
