"""Forecasts, indexes and clustering. The default dates hold out the last weeks as a test set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from gasday.models import (
    anomalies,
    corrections,
    coupling,
    hub_index,
    prices,
    profiles,
    regimes,
    smoothing,
    volumes,
)
from gasday.sources.data_folder import read_daily, read_markets, read_table

# Days of the month whose volumes are held out to measure imputation accuracy.
TEST_DAYS = (7, 17, 27)


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed price level and trend over each market's full history."""
    return smoothing.smooth_prices(read_daily(spark, data_dir))


def hub_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per hub that stays continuous as its constituents change."""
    return hub_index.hub_price_index(
        read_daily(spark, data_dir), read_markets(spark, data_dir)
    )


def coupled_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the markets at each hub whose prices move together, directly or transitively."""
    return coupling.find_coupled_groups(
        read_daily(spark, data_dir), read_markets(spark, data_dir)
    )


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Forecast each market's next price from `cutoff` onward, training on earlier data."""
    return prices.forecast_prices(read_daily(spark, data_dir), cutoff)


def volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 2, 1)
) -> DataFrame:
    """Forecast each active market's daily volume for the two weeks from `start`."""
    return volumes.forecast_volumes(read_daily(spark, data_dir), start)


def missing_volume_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null volumes, along with held-out volumes used to measure accuracy."""
    is_holdout = dayofmonth("gas_day").isin(*TEST_DAYS)
    return volumes.impute_volumes(read_daily(spark, data_dir), is_holdout)


def correction_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 15)
) -> DataFrame:
    """Predict each new price day's probability of correction, training on data before `cutoff`."""
    return corrections.correction_risk(
        read_table(spark, data_dir, "raw_prices"), cutoff
    )


def volume_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each market's volume, controlling for day of week."""
    return volumes.estimate_price_elasticity(read_daily(spark, data_dir))


def market_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster markets by weekly trading profile, independent of market size."""
    return profiles.cluster_markets(read_daily(spark, data_dir), clusters)


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each market's days by how far prices and volume deviate from its baseline."""
    return anomalies.score_days(
        read_daily(spark, data_dir), read_markets(spark, data_dir)
    )


def price_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each market's regimes of stable price level and volatility, with change points."""
    return regimes.detect_price_regimes(read_daily(spark, data_dir))
