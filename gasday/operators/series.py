"""Window functions over each market's daily time series.

Inputs must have one row per market and day, so partition size is bounded by the number of days
regardless of how often the market was reloaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    datediff,
    inline_outer,
    lag,
    log,
    sort_array,
    struct,
    unix_date,
    when,
)


def market_window(*keys: str | Column) -> WindowSpec:
    return Window.partitionBy("market_id", *keys)


def ordered_market_window() -> WindowSpec:
    return market_window().orderBy(unix_date("gas_day"))


def calendar_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a range window from `start_offset` to `end_offset` days after the current row.

    The frame contains fewer rows when days are missing.
    """
    return ordered_market_window().rangeBetween(start_offset, end_offset)


def previous_day_value(value: Column) -> Column:
    """Return `value` on the previous calendar date, or null if the market has no row for it."""
    is_consecutive = (
        datediff("gas_day", lag("gas_day").over(ordered_market_window())) == 1
    )
    return when(is_consecutive, lag(value).over(ordered_market_window()))


def log_return(price: Column) -> Column:
    """Compute the log return of a positive price relative to the previous calendar date."""
    return log(price / previous_day_value(price))


def apply_to_series(
    daily_df: DataFrame,
    value_col: str,
    series_fn: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col` using a recursive calculation that window functions cannot express.

    `series_fn` maps the array of a market's values, ordered by day, to an array of the same length.
    """
    non_key_cols = [
        column for column in daily_df.columns if column not in ("market_id", "gas_day")
    ]
    series_df = daily_df.groupBy("market_id").agg(
        sort_array(collect_list(struct("gas_day", *non_key_cols))).alias("row")
    )
    result_df = series_df.withColumn(output_col, series_fn(col("row")[value_col]))
    return result_df.select(
        "market_id", inline_outer(arrays_zip("row", output_col))
    ).select("market_id", "row.*", output_col)
