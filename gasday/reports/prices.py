"""Price reports: daily changes, monthly OHLC bars, rolling statistics, spikes and spreads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    covar_pop,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    rint,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from gasday.feeds import DOLLAR, EURO, LIRA, MART_PRICES, VOLUME
from gasday.functions.basics import evaluate_once
from gasday.functions.dates import month_start
from gasday.functions.numbers import array_median, exact_difference, positive_or_null
from gasday.operators.series import (
    calendar_range_window,
    ordered_market_window,
    log_return,
)
from gasday.operators.skew import broadcast_if_small
from gasday.reports.cards import change_columns
from gasday.schemas import MARKET_DAY_KEYS, MART_SCALE
from gasday.session import materialize

CURRENCIES = {"eur": EURO, "tl": LIRA, "usd": DOLLAR}


def daily_price_changes(daily_df: DataFrame) -> DataFrame:
    """Compute the price change from each market's previous row in all three currencies."""
    previous = F.lag(struct("gas_day", *MART_PRICES)).over(ordered_market_window())
    quotes = [
        struct(
            lit(currency).alias("currency"),
            col(price_col).alias("price"),
            col("previous.gas_day").alias("prev_gas_day"),
            col("previous")[price_col].alias("prev_price"),
        )
        for currency, price_col in CURRENCIES.items()
    ]
    return (
        daily_df.withColumn("previous", previous)
        .select(*MARKET_DAY_KEYS, inline(array(*quotes)))
        .select("*", *change_columns())
    )


def monthly_price_bars(daily_df: DataFrame, price_col: str = LIRA) -> DataFrame:
    """Compute monthly OHLC, mean and volume-weighted prices, ignoring days with a null price."""
    weight = positive_or_null(VOLUME)
    return (
        daily_df.filter(isnotnull(price_col))
        .groupBy("market_id", month_start("gas_day").alias("month"))
        .agg(
            F.count("*").alias("price_days"),
            min_by(price_col, "gas_day").alias("open_price"),
            F.max(price_col).alias("high_price"),
            F.min(price_col).alias("low_price"),
            max_by(price_col, "gas_day").alias("close_price"),
            (F.sum(price_col).cast("double") / F.count("*")).alias("mean_price"),
            (F.sum(weight * col(price_col)) / F.sum(weight)).alias("weighted_price"),
        )
    )


def rolling_price_volume(daily_df: DataFrame, price_col: str = LIRA) -> DataFrame:
    """Compute mean price, total volume and volatility over trailing calendar-day windows.

    Rolling sums are differences of cumulative sums. This is exact and costs two decimal additions
    per row, whereas a sliding sum would cost one per day in the window.
    """

    def cumulative_totals(column: str, days_ago: int) -> Column:
        window = calendar_range_window(Window.unboundedPreceding, -days_ago)
        return struct(
            F.sum(column).over(window).alias("sum"),
            F.count(column).over(window).alias("count"),
        )

    def rolling_sum_and_count(prefix: str, days: int) -> tuple[Column, Column]:
        current = col(f"{prefix}_0")
        lagged = col(f"{prefix}_{days}")
        rolling_sum = exact_difference(current["sum"], zeroifnull(lagged["sum"]))
        return rolling_sum, current["count"] - lagged["count"]

    def rolling_mean_price(days: int) -> Column:
        total, count = rolling_sum_and_count("price", days)
        return try_divide(total.cast("double"), count)

    volume, volume_days = rolling_sum_and_count("volume", 30)
    return daily_df.withColumns(
        {
            "return": log_return(positive_or_null(price_col)),
            **{
                f"price_{days_ago}": cumulative_totals(price_col, days_ago)
                for days_ago in (0, 7, 30)
            },
            **{
                f"volume_{days_ago}": cumulative_totals(VOLUME, days_ago)
                for days_ago in (0, 30)
            },
        }
    ).select(
        *MARKET_DAY_KEYS,
        rolling_mean_price(7).alias("price_mean_7d"),
        rolling_mean_price(30).alias("price_mean_30d"),
        when(volume_days > 0, volume).alias("volume_30d"),
        stddev_samp("return")
        .over(calendar_range_window(-29, 0))
        .alias("volatility_30d"),
    )


def calendar_filled_series(daily_df: DataFrame, price_col: str = LIRA) -> DataFrame:
    """Return one row per date in each market's history, forward-filling missing prices."""
    cumulative_window = ordered_market_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    priced_day = when(isnotnull(price_col), col("gas_day"))
    days_to_next = datediff(lead("gas_day").over(ordered_market_window()), "gas_day")
    has_row = col("offset") == 0
    day = date_add("gas_day", "offset")
    return (
        daily_df.withColumns(
            {
                "price": last(price_col, ignorenulls=True).over(cumulative_window),
                "price_day": F.max(priced_day).over(cumulative_window),
                "missing_days": zeroifnull(days_to_next - 1),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), "missing_days")))
        .select(
            "market_id",
            day.alias("gas_day"),
            has_row.alias("has_row"),
            "price",
            datediff(day, "price_day").alias("price_age_days"),
            when(has_row, col(VOLUME)).alias(VOLUME),
        )
    )


def price_spikes(
    daily_df: DataFrame,
    price_col: str = LIRA,
    history_days: int = 30,
    min_history: int = 10,
    threshold: float = 10.0,
) -> DataFrame:
    """Return prices more than `threshold` median absolute deviations from the trailing median.

    Prices are compared as integer multiples of the mart's smallest unit. Doubles represent these
    exactly for any realistic price, so rounding errors do not affect prices at the threshold.
    """
    scale_factor = 10.0**MART_SCALE
    history = collect_list("ticks").over(calendar_range_window(-history_days, -1))
    median, mad = col("median"), col("mad")
    abs_deviations = transform("history", lambda x: F.abs(x - median))
    return (
        daily_df.filter(isnotnull(price_col))
        .withColumn("ticks", rint(col(price_col) * scale_factor))
        .withColumn("history", history)
        .filter(array_size("history") >= min_history)
        .withColumn("median", evaluate_once(array_median(col("history"))))
        .withColumn("mad", evaluate_once(array_median(abs_deviations)))
        .filter((mad > 0) & (F.abs(col("ticks") - median) > threshold * mad))
        .select(
            *MARKET_DAY_KEYS,
            col(price_col).alias("price"),
            array_size("history").cast("bigint").alias("history_days"),
            (median / scale_factor).alias("median_price"),
            (mad / scale_factor).alias("mad"),
            ((col("ticks") - median) / mad).alias("score"),
        )
    )


def price_volume_correlation(
    daily_df: DataFrame, price_col: str = LIRA, max_lag: int = 7, min_pairs: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of each market's price with its volume `lag_days` later.

    Lagged volumes are computed in a single window pass to avoid a self-join per lag.
    """
    lags = range(-max_lag, max_lag + 1)
    lagged_volumes = array(
        *(F.max("volume").over(calendar_range_window(lag, lag)) for lag in lags)
    )
    has_variance = (F.min("price") < F.max("price")) & (
        F.min("volume") < F.max("volume")
    )
    pearson = try_divide(
        covar_pop("price", "volume"), stddev_pop("price") * stddev_pop("volume")
    )
    return (
        daily_df.select(
            *MARKET_DAY_KEYS,
            col(price_col).cast("double").alias("price"),
            col(VOLUME).cast("double").alias("volume"),
        )
        .withColumn("later_volumes", lagged_volumes)
        .select(
            "market_id", "price", posexplode("later_volumes").alias("place", "volume")
        )
        .filter(isnotnull("price") & isnotnull("volume"))
        .groupBy("market_id", (col("place") - max_lag).alias("lag_days"))
        .agg(
            F.count("*").alias("pair_count"),
            when(has_variance, pearson).alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def benchmark_price_spread(
    daily_df: DataFrame,
    markets_df: DataFrame,
    price_col: str = LIRA,
    max_age_days: int = 7,
) -> DataFrame:
    """Compute each market's spread to the latest price of its hub's highest-volume market.

    Each benchmark quote is exploded over the days on which it is the latest. This turns the as-of
    join into an equi-join, so even the largest hub is distributed across partitions by day.
    """
    daily_df = materialize(
        daily_df.select(*MARKET_DAY_KEYS, col(price_col).alias("price"), VOLUME)
    )
    benchmark_lookup_df = broadcast_if_small(_with_benchmarks(daily_df, markets_df))
    prices_df = (
        daily_df.filter(isnotnull("price"))
        .drop(VOLUME)
        .join(benchmark_lookup_df, "market_id")
    )
    is_benchmark = col("market_id") == col("benchmark_id")
    days_to_next = datediff(lead("gas_day").over(ordered_market_window()), "gas_day")
    quotes_df = (
        prices_df.filter(is_benchmark)
        .withColumn("max_age", least(days_to_next - 1, lit(max_age_days)))
        .withColumn("age", explode(sequence(lit(0), "max_age")))
        .select(
            "benchmark_id",
            col("gas_day").alias("benchmark_day"),
            col("price").alias("benchmark_price"),
            date_add("gas_day", "age").alias("gas_day"),
        )
    )
    spread = exact_difference(col("price"), col("benchmark_price"))
    return (
        prices_df.filter(~is_benchmark)
        .join(quotes_df, ["benchmark_id", "gas_day"], "left")
        .select(
            *MARKET_DAY_KEYS,
            "benchmark_id",
            "price",
            "benchmark_day",
            "benchmark_price",
        )
        .withColumn("spread", spread)
    )


def _with_benchmarks(daily_df: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Map each market that has a hub to the hub's highest-volume market, as `benchmark_id`."""
    hub_markets_df = materialize(
        daily_df.groupBy("market_id")
        .agg(zeroifnull(F.sum(VOLUME)).alias(VOLUME))
        .join(markets_df.select("market_id", "hub_id").dropna(), "market_id")
    )
    top_market_id = F.min(struct(-col(VOLUME), "market_id"))["market_id"]
    benchmarks_df = hub_markets_df.groupBy("hub_id").agg(
        top_market_id.alias("benchmark_id")
    )
    return hub_markets_df.join(broadcast_if_small(benchmarks_df), "hub_id").drop(
        "hub_id", VOLUME
    )
