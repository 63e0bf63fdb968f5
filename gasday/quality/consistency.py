"""Consistency checks of raw values against export files and across markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from gasday.feeds import DOLLAR, DOLLAR_MMBTU, EURO, LIRA, VOLUME
from gasday.functions.dates import utc_date
from gasday.functions.numbers import positive_or_null
from gasday.operators.exports import parse_exports, extract_valid_lines
from gasday.operators.medians import compute_exact_medians
from gasday.operators.skew import BROADCAST_ROWS, broadcast_if_small
from gasday.operators.versions import deduplicate_loads
from gasday.operators.zones import one_load_per_market_day
from gasday.schemas import FEED_DAY_KEYS, MARKET_DAY_KEYS
from gasday.session import materialize

# Conversion rates implied by a row's prices, as (numerator, denominator) columns.
IMPLIED_RATES = {
    "lira_per_usd": (LIRA, DOLLAR),
    "usd_per_eur": (DOLLAR, EURO),
    "mmbtu_per_tcm": (DOLLAR, DOLLAR_MMBTU),
}

_SERIES_KEYS = ["feed", "market_id"]


def reconcile_exports(
    exports: DataFrame, history: DataFrame, markets: DataFrame
) -> DataFrame:
    """Reconcile each day's latest exported lira price or volume with its latest raw load.

    Export files use local market dates, so raw timestamps are converted to match. Valid lines
    are included even if an invalid line would cause their file to be rejected.
    """
    amount = coalesce(LIRA, VOLUME)
    latest_first_window = Window.partitionBy(*FEED_DAY_KEYS).orderBy(
        *map(desc, ("created_dt", "export_id", "line_no"))
    )
    latest_exports = materialize(
        extract_valid_lines(parse_exports(exports))
        .select(
            *FEED_DAY_KEYS,
            "created_dt",
            "export_id",
            "line_no",
            amount.alias("export_amount"),
        )
        .withColumn("place", row_number().over(latest_first_window))
        .filter(col("place") == 1)
        .select(*FEED_DAY_KEYS, "export_amount")
    )
    filtered_history = _prefilter_history(history, latest_exports)
    latest_loads = one_load_per_market_day(
        filtered_history, markets, "last", _SERIES_KEYS
    ).select(*FEED_DAY_KEYS, "created_dt", amount.alias("raw_amount"))
    status = (
        when(isnull("created_dt"), "no_raw")
        .when(col("export_amount") == col("raw_amount"), "equal")
        .otherwise("different")
    )
    return latest_exports.join(latest_loads, FEED_DAY_KEYS, "left").select(
        *FEED_DAY_KEYS, "export_amount", "raw_amount", status.alias("status")
    )


def find_currency_outliers(
    prices: DataFrame, tolerance: float = 0.02, min_markets: int = 3
) -> DataFrame:
    """Find implied rates outside a relative `tolerance` of that day's cross-market median."""
    rate_structs = [
        struct(
            lit(name).alias("ratio_name"),
            (positive_or_null(numerator) / positive_or_null(denominator)).alias(
                "ratio"
            ),
        )
        for name, (numerator, denominator) in IMPLIED_RATES.items()
    ]
    implied_rates = deduplicate_loads(prices).select(
        *MARKET_DAY_KEYS, inline(array(*rate_structs))
    )
    ratios = materialize(implied_rates.filter(isnotnull("ratio")))
    group_keys = ["gas_day", "ratio_name"]
    medians = compute_exact_medians(ratios, group_keys, "ratio").filter(
        col("count") >= min_markets
    )
    median = col("median")
    return (
        ratios.join(broadcast_if_small(medians), group_keys)
        .filter(F.abs(col("ratio") - median) > tolerance * median)
        .select(
            *ratios.columns,
            median.alias("median_ratio"),
            col("count").alias("market_count"),
        )
    )


def _prefilter_history(history: DataFrame, exported_days: DataFrame) -> DataFrame:
    """Filter history to the exported date ranges, if the ranges are small enough to broadcast."""
    # A local market date differs from the UTC date by at most one day.
    start_date = date_sub(F.min("gas_day"), 1)
    end_date = date_add(F.max("gas_day"), 1)
    date_ranges = materialize(
        exported_days.groupBy(*_SERIES_KEYS).agg(
            start_date.alias("first"), end_date.alias("last")
        )
    )
    if date_ranges.count() > BROADCAST_ROWS:
        return history
    is_in_range = utc_date("gas_day").between(col("first"), col("last"))
    return (
        history.join(broadcast(date_ranges), _SERIES_KEYS)
        .filter(is_in_range)
        .select(*history.columns)
    )
