"""Feed completeness checks: unmatched days, date gaps, stale markets and unfetched intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from gasday.feeds import FEEDS, PRICES, VOLUME, VOLUMES, Feed
from gasday.functions.dates import month_start, utc_date
from gasday.functions.numbers import to_mart_scale
from gasday.operators.load_windows import (
    is_forced_backfill,
    explode_feeds,
    window_start,
)
from gasday.operators.responses import parse_responses
from gasday.operators.series import ordered_market_window
from gasday.operators.skew import compute_preceding_max
from gasday.operators.versions import truncate_gas_day, deduplicate_loads
from gasday.schemas import MARKET_DAY_KEYS, MARKET_FEED_KEYS, RUN_KEYS, RUN_FEED_KEYS
from gasday.session import materialize


def feed_coverage(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Count days in one or both feeds per market and month, and sum the volume the mart drops."""
    price_days = (
        truncate_gas_day(prices)
        .select(*MARKET_DAY_KEYS, lit(True).alias(PRICES.name))
        .distinct()
    )
    volume_days = deduplicate_loads(volumes).withColumn(VOLUMES.name, lit(True))
    has_price = isnotnull(PRICES.name)
    has_volume = isnotnull(VOLUMES.name)
    dropped_volume = F.sum(when(~has_price, to_mart_scale(col(VOLUME))))
    return (
        price_days.join(volume_days, MARKET_DAY_KEYS, "full")
        .groupBy("market_id", month_start("gas_day").alias("month"))
        .agg(
            count_if(has_price & has_volume).alias("both_days"),
            count_if(~has_volume).alias("price_only_days"),
            count_if(~has_price).alias("volume_only_days"),
            zeroifnull(dropped_volume).alias("dropped_volume"),
        )
    )


def missing_day_gaps(history: DataFrame) -> DataFrame:
    """Find missing date ranges between the first and last day of each feed and market.

    `other_feed_days` counts the missing days present in the other feed, i.e. the mart rows a
    refetch would restore. It equals the number of rows within the gap in the union of both feeds'
    days.
    """
    preceding_window = ordered_market_window().rowsBetween(
        Window.unboundedPreceding, -1
    )

    def get_previous_day(feed: Feed) -> Column:
        return F.max(when(col(feed.name), struct("gas_day", "place"))).over(
            preceding_window
        )

    def build_gap_struct(feed: Feed) -> Column:
        previous_day = when(col(feed.name), get_previous_day(feed))
        return struct(lit(feed.name).alias("feed"), previous_day.alias("last"))

    return (
        truncate_gas_day(history)
        .groupBy(*MARKET_DAY_KEYS)
        .agg(*(bool_or(col("feed") == feed.name).alias(feed.name) for feed in FEEDS))
        .withColumn("place", row_number().over(ordered_market_window()))
        .withColumn("gaps", array(*map(build_gap_struct, FEEDS)))
        .select(*MARKET_DAY_KEYS, "place", inline("gaps"))
        .select(
            "feed",
            "market_id",
            date_add("last.gas_day", 1).alias("gap_start"),
            date_sub("gas_day", 1).alias("gap_end"),
            (datediff("gas_day", "last.gas_day") - 1).alias("missing_days"),
            (col("place") - col("last.place") - 1)
            .cast("bigint")
            .alias("other_feed_days"),
        )
        .filter(col("missing_days") > 0)
    )


def feed_freshness(
    history: DataFrame, markets: DataFrame, max_days_behind: int = 2
) -> DataFrame:
    """Classify each feed of every listed or loaded market as empty, stale or current.

    Lag is measured from the date of the latest load across all markets, so the result does not
    depend on wall-clock time.
    """

    def build_freshness_struct(feed: Feed) -> Column:
        matches_feed = col("feed") == feed.name
        return struct(
            lit(feed.name).alias("feed"),
            utc_date(F.max(when(matches_feed, col("gas_day")))).alias("last_day"),
            F.max(when(matches_feed, col("created_dt"))).alias("last_loaded"),
        )

    status = (
        when(isnull("last_day"), "empty")
        .when(col("days_behind") > max_days_behind, "stale")
        .otherwise("current")
    )
    listed_markets = markets.select("market_id", lit(True).alias("listed"))
    feed_stats = materialize(
        history.unionByName(listed_markets, allowMissingColumns=True)
        .groupBy("market_id")
        .agg(
            count("listed").alias("listings"),
            array(*map(build_freshness_struct, FEEDS)).alias("feeds"),
        )
        .select("market_id", (col("listings") > 0).alias("is_listed"), inline("feeds"))
        .select("feed", "market_id", "is_listed", "last_day", "last_loaded")
    )
    as_of_date = feed_stats.agg(utc_date(F.max("last_loaded"))).scalar()
    feed_lag = feed_stats.withColumn("days_behind", datediff(as_of_date, "last_day"))
    return feed_lag.withColumn("status", status)


def unfetched_intervals(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the intervals in each market's run history with no accepted response for a feed."""
    runs = runs.filter(col("interval_end") > col("interval_start"))
    runs = runs.withColumnRenamed("interval_end", "window_end")
    accepted_keys = (
        parse_responses(responses).filter("accepted").select(*RUN_FEED_KEYS).distinct()
    )
    return uncovered(
        explode_feeds(runs).withColumnRenamed("interval_start", "window_start"),
        runs.join(accepted_keys, RUN_KEYS).withColumn(
            "window_start", window_start(is_forced_backfill())
        ),
    )


def uncovered(expected_intervals: DataFrame, covered_intervals: DataFrame) -> DataFrame:
    """Find coverage gaps per market and feed within the overall span of `expected_intervals`.

    A gap occurs wherever a covered interval starts after all earlier ones have ended. Zero-length
    sentinel intervals at both ends of the span let the same logic find leading and trailing gaps.
    """
    span = array(F.min("window_start"), F.max("window_end")).alias("span")
    sentinels = (
        expected_intervals.groupBy(*MARKET_FEED_KEYS)
        .agg(span)
        .select(*MARKET_FEED_KEYS, explode("span").alias("window_start"))
        .withColumn("window_end", col("window_start"))
    )
    intervals = sentinels.unionByName(covered_intervals.select(*sentinels.columns))
    return (
        compute_preceding_max(intervals, MARKET_FEED_KEYS, "window_start", "window_end")
        .withColumnsRenamed({"earlier_max": "gap_start", "window_start": "gap_end"})
        .filter(col("gap_start") < col("gap_end"))
        .select(*MARKET_FEED_KEYS, "gap_start", "gap_end")
    )
