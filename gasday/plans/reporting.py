"""Dashboard cards and market reports. Prices are in lira unless stated otherwise."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gasday.reports import cards, prices, sketches, volumes
from gasday.sources.data_folder import read_daily, read_history, read_markets


def current_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest price and its change from the previous available day."""
    return cards.current_price_change(read_daily(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume by market and month."""
    return cards.monthly_volume(read_daily(spark, data_dir))


def daily_price_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return each market's daily prices and traded volume, sorted by day."""
    return cards.daily_price_volume(read_daily(spark, data_dir), first_day, last_day)


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day price changes over the full history, in all three currencies."""
    return prices.daily_price_changes(read_daily(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly open, high, low, close, mean and volume-weighted prices per market."""
    return prices.monthly_price_bars(read_daily(spark, data_dir))


def rolling_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, trailing volume and volatility for every market day."""
    return prices.rolling_price_volume(read_daily(spark, data_dir))


def calendar_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily series per market by forward-filling the last known price."""
    return prices.calendar_filled_series(read_daily(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers relative to the median of the preceding 30 days."""
    return prices.price_spikes(read_daily(spark, data_dir))


def price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's volume with its price at leads and lags of up to a week."""
    return prices.price_volume_correlation(read_daily(spark, data_dir))


def benchmark_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily price spread to the most traded market at its hub."""
    return prices.benchmark_price_spread(
        read_daily(spark, data_dir), read_markets(spark, data_dir)
    )


def monthly_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year volume growth, with a year-to-date total."""
    return volumes.monthly_volume_growth(read_daily(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and VWAP by area, year and month, with subtotals and a grand total."""
    return volumes.volume_rollup(
        read_daily(spark, data_dir), read_markets(spark, data_dir)
    )


def top_markets_by_volume(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each month's top markets by volume, with their share and previous month's rank."""
    daily = read_daily(spark, data_dir)
    return volumes.top_markets_by_volume(daily, read_markets(spark, data_dir), top)


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper price quantiles per area and month."""
    return sketches.compute_price_bands(
        read_daily(spark, data_dir), read_markets(spark, data_dir)
    )


def approx_reload_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct market days in the raw tables and the resulting reload ratio."""
    return sketches.estimate_reload_ratio(read_history(spark, data_dir))


def approx_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long daily values take to become final, to help size the lookback window."""
    return sketches.compute_settling_time(read_history(spark, data_dir))


def approx_heavy_reloaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the markets that account for most of each month's raw table growth."""
    return sketches.find_reload_heavy_hitters(read_history(spark, data_dir))
