"""Plan the load window for each run and feed, and the requests that fetch it."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
    xxhash64,
)

from gasday.feeds import FEEDS, MEASURES
from gasday.functions.dates import (
    format_iso_timestamp,
    add_duration,
    truncate_to_seconds,
)
from gasday.operators.responses import parse_responses, explode_items
from gasday.operators.skew import broadcast_if_small
from gasday.schemas import RUN_FEED_KEYS

# Backfill lookback period and maximum time range per request.
LOOKBACK = timedelta(days=360)
SLICE_LENGTH = timedelta(days=30)
# Daily boundary between consecutive schedule intervals.
RUN_TIME = time(9, tzinfo=UTC)


def build_scheduled_runs(
    markets: DataFrame, run_date: date, force_backfill: bool = False
) -> DataFrame:
    """Build one scheduled run per market for `run_date`, with a deterministic run id."""
    interval_end = datetime.combine(run_date, RUN_TIME)
    return markets.select(
        xxhash64("market_id", lit(interval_end), lit(force_backfill)).alias("run_id"),
        "market_id",
        lit("scheduled").alias("run_type"),
        lit(interval_end - timedelta(days=1)).alias("interval_start"),
        lit(interval_end).alias("interval_end"),
        lit(force_backfill).alias("force_backfill"),
    )


def explode_feeds(df: DataFrame) -> DataFrame:
    """Explode each row into one row per feed, with the feed name in `feed`."""
    return df.withColumn("feed", explode(lit([feed.name for feed in FEEDS])))


def is_forced_backfill() -> Column:
    """Return whether a run forces a backfill, treating a null flag as false."""
    return col("force_backfill").eqNullSafe(True)


def window_start(is_backfill: Column, lookback: timedelta = LOOKBACK) -> Column:
    return when(is_backfill, add_duration("interval_start", -lookback)).otherwise(
        col("interval_start")
    )


def plan_windows(
    runs: DataFrame, history: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Plan an incremental or backfill window for each run and feed.

    A run backfills when forced, or when it is a market's first run and `history` (raw rows with
    a `feed` column) is empty for that market and feed. Later runs assume the first run populated
    the table. Empty markets are joined back on the unique run id to avoid skew from hot markets.
    """
    first_runs = runs.groupBy("market_id").agg(
        F.min(struct("interval_start", "run_id"))["run_id"].alias("run_id")
    )
    initial_loads = (
        explode_feeds(first_runs)
        .join(
            history.select("feed", "market_id").distinct(),
            ["feed", "market_id"],
            "left_anti",
        )
        .select(*RUN_FEED_KEYS, lit(True).alias("is_empty"))
    )
    return (
        explode_feeds(runs)
        .join(initial_loads, RUN_FEED_KEYS, "left")
        .withColumn("is_empty", isnotnull("is_empty"))
        .withColumn("backfill", col("is_empty") | is_forced_backfill())
        .select(
            "run_id",
            "feed",
            "market_id",
            "is_empty",
            "backfill",
            truncate_to_seconds(window_start(col("backfill"), lookback)).alias(
                "window_start"
            ),
            truncate_to_seconds("interval_end").alias("window_end"),
        )
    )


def plan_catch_up_windows(gaps: DataFrame) -> DataFrame:
    """Plan one window per unfetched interval, widened to whole seconds, with its own run id."""
    rounded_end = truncate_to_seconds(
        add_duration("gap_end", timedelta(seconds=1, microseconds=-1))
    )
    return gaps.select(
        xxhash64("market_id", "feed", "gap_start").alias("run_id"),
        "feed",
        "market_id",
        truncate_to_seconds("gap_start").alias("window_start"),
        rounded_end.alias("window_end"),
    )


def slice_requests(
    windows: DataFrame, slice_length: timedelta = SLICE_LENGTH
) -> DataFrame:
    """Split each window into contiguous requests of at most `slice_length`, with JSON bodies."""
    step = int(slice_length.total_seconds())
    start = unix_seconds("window_start")
    end = unix_seconds("window_end")
    bounds = timestamp_seconds("from"), timestamp_seconds(
        least(col("from") + step, end)
    )
    return (
        windows.filter(end > start)
        .select(
            "*", posexplode(sequence(start, end - 1, lit(step))).alias("place", "from")
        )
        .select(
            "run_id",
            "feed",
            (col("place") + 1).alias("slice_no"),
            "market_id",
            format_iso_timestamp(bounds[0]).alias("start_text"),
            format_iso_timestamp(bounds[1]).alias("end_text"),
            request_body(*bounds).alias("request_body"),
        )
    )


def slice_count(slice_length: timedelta) -> Column:
    """Return the number of requests that `slice_requests` generates for a window."""
    window_seconds = unix_seconds("window_end") - unix_seconds("window_start")
    return ceil(window_seconds / slice_length.total_seconds())


def request_body(start: Column | str, end: Column | str) -> Column:
    """Build the JSON request body for the time range from `start` to `end`."""
    return to_json(
        struct(
            format_iso_timestamp(start).alias("startDate"),
            format_iso_timestamp(end).alias("endDate"),
        )
    )


def scan_windows(responses: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the valid items within their run's window (start inclusive, end exclusive)."""
    bound_cols = ["window_start", "window_end"]
    gas_day = col("gas_day")
    joined = responses.join(
        broadcast_if_small(windows.select(*RUN_FEED_KEYS, *bound_cols)), RUN_FEED_KEYS
    )
    parsed = parse_responses(joined.dropDuplicates(["response_id"]))
    return (
        explode_items(parsed, "response_id", *RUN_FEED_KEYS, *bound_cols)
        .filter((gas_day >= col("window_start")) & (gas_day < col("window_end")))
        .select("response_id", "item_index", *RUN_FEED_KEYS, "gas_day", *MEASURES)
    )
