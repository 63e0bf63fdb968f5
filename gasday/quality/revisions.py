"""Change tracking for daily values across loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from gasday.feeds import MEASURES, PRICES, VOLUME
from gasday.functions.dates import month_start, utc_month
from gasday.functions.numbers import exact_difference, to_mart_scale
from gasday.operators.skew import (
    HOT_KEY_THRESHOLD,
    split_hot_keys,
    time_block,
    with_previous_value,
)
from gasday.operators.versions import truncate_gas_day, load_order
from gasday.schemas import FEED_DAY_KEYS, MARKET_DAY_KEYS, MARKET_MONTH_KEYS


def deduplicate_prices_with_lineage(prices: DataFrame) -> DataFrame:
    """Return each market day's first load, with its source row ID and the row and load counts.

    Counts are aggregated separately over three columns to avoid shuffling full duplicate rows.
    """
    price_rows = truncate_gas_day(prices)
    counts = price_rows.groupBy(*MARKET_DAY_KEYS).agg(
        count("*").alias("row_count"), count_distinct("created_dt").alias("load_count")
    )
    lineage_cols = [
        col("id").alias("source_id"),
        col("instant").alias("source_instant"),
    ]
    return (
        load_order(prices, "first", "id")
        .pick(price_rows, MARKET_DAY_KEYS)
        .select(*MARKET_DAY_KEYS, *lineage_cols, *PRICES.columns, "created_dt")
        .join(counts, MARKET_DAY_KEYS)
    )


def ignored_corrections(history: DataFrame) -> DataFrame:
    """Find measures whose latest load differs from the first load, which the mart uses."""
    first_load = col("first")
    last_load = col("last")
    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            first_load["created_dt"].alias("first_loaded"),
            last_load["created_dt"].alias("last_loaded"),
            first_load[measure].alias("first_amount"),
            last_load[measure].alias("last_amount"),
        )
        for measure in MEASURES
    ]
    return (
        truncate_gas_day(history)
        .groupBy(*FEED_DAY_KEYS)
        .agg(
            *(
                load_order(history, keep).winner().alias(keep)
                for keep in ("first", "last")
            )
        )
        .filter(first_load["created_dt"] < last_load["created_dt"])
        .select(*FEED_DAY_KEYS, inline(array(*measure_structs)))
        .filter(~col("first_amount").eqNullSafe(col("last_amount")))
    )


def load_change_audit(
    history: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Count each load's new, repeated and changed days, relative to each day's previous load.

    Non-skewed days are compared after a single shuffle. Days with more than `hot_key_threshold`
    rows are aggregated map-side and compared in hourly buckets.
    """

    def aggregate_day_loads(df: DataFrame) -> DataFrame:
        day_loads = df.groupBy(*FEED_DAY_KEYS, "created_dt").agg(
            load_order(history).winner().alias("row"), count("*").alias("row_count")
        )
        return day_loads.withColumn(
            "row", struct(*(f"row.{measure}" for measure in MEASURES))
        )

    non_skewed, skewed = split_hot_keys(
        truncate_gas_day(history), FEED_DAY_KEYS, hot_key_threshold
    )
    previous_row = lag("row").over(
        Window.partitionBy(*FEED_DAY_KEYS).orderBy("created_dt")
    )
    return (
        aggregate_day_loads(non_skewed.repartition(*FEED_DAY_KEYS))
        .withColumn("previous", previous_row)
        .unionByName(
            with_previous_value(
                aggregate_day_loads(skewed), FEED_DAY_KEYS, "created_dt", "row"
            )
        )
        .groupBy("feed", "market_id", "created_dt")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_if(isnull("previous")).alias("new_days"),
            count_if(col("previous") == col("row")).alias("repeated_days"),
            count_if(col("previous") != col("row")).alias("changed_days"),
            F.min("gas_day").alias("first_day"),
            F.max("gas_day").alias("last_day"),
        )
    )


def price_revision_history(
    prices: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history of each day's prices, with a validity period per version.

    Non-skewed days need a single shuffle. Days with more than `hot_key_threshold` rows are
    versioned in hourly buckets, which are then merged.
    """

    def deduplicate_within_loads(df: DataFrame) -> DataFrame:
        deduplicated = load_order(prices).pick(df, [*MARKET_DAY_KEYS, "created_dt"])
        return deduplicated.select(
            *MARKET_DAY_KEYS, "created_dt", struct(*PRICES.columns).alias("prices")
        )

    non_skewed, skewed = split_hot_keys(
        truncate_gas_day(prices), MARKET_DAY_KEYS, hot_key_threshold
    )
    bucketed_loads = deduplicate_within_loads(skewed).withColumn(
        "block", time_block("created_dt")
    )
    return (
        _versions(
            deduplicate_within_loads(non_skewed.repartition(*MARKET_DAY_KEYS)),
            MARKET_DAY_KEYS,
        )
        .unionByName(
            _merge_bucket_versions(
                _versions(bucketed_loads, [*MARKET_DAY_KEYS, "block"])
            )
        )
        .select(
            *MARKET_DAY_KEYS,
            col("version_no").cast("int"),
            "prices.*",
            "valid_from",
            "valid_to",
            "load_count",
        )
    )


def monthly_volume_vintages(volumes: DataFrame) -> DataFrame:
    """Compute each monthly volume as of the end of every month in which it received a load.

    Each day's latest row per load month is converted to a delta from its previous load month.
    Cumulative sums of the deltas produce all vintages without rescanning the month for each one.
    """
    loads = truncate_gas_day(volumes).withColumns(
        {"month": month_start("gas_day"), "known_in": utc_month("created_dt")}
    )
    latest_loads = (
        load_order(volumes, "last")
        .pick(loads, [*MARKET_DAY_KEYS, "known_in"])
        .withColumns(
            {
                "days": lit(1),
                "filled": isnotnull(VOLUME).cast("int"),
                VOLUME: zeroifnull(to_mart_scale(col(VOLUME))),
            }
        )
        .repartition(*MARKET_MONTH_KEYS)
    )

    def lag_or_zero(column: str) -> Column:
        day_window = Window.partitionBy(*MARKET_MONTH_KEYS, "gas_day").orderBy(
            "known_in"
        )
        return zeroifnull(lag(column).over(day_window))

    def cumulative_sum(column: str) -> Column:
        return F.sum(F.sum(column)).over(
            Window.partitionBy(*MARKET_MONTH_KEYS).orderBy("known_in")
        )

    return (
        latest_loads.withColumns(
            {
                "days": col("days") - lag_or_zero("days"),
                "filled": col("filled") - lag_or_zero("filled"),
                VOLUME: exact_difference(col(VOLUME), lag_or_zero(VOLUME)),
            }
        )
        .groupBy(*MARKET_MONTH_KEYS, "known_in")
        .agg(
            cumulative_sum("days").alias("day_count"),
            when(cumulative_sum("filled") > 0, cumulative_sum(VOLUME)).alias(VOLUME),
        )
    )


def _versions(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each key's consecutive loads with equal `prices` into versions, numbered from 1."""
    load_window = Window.partitionBy(*keys).orderBy("created_dt")
    valid_to = lead("valid_from").over(Window.partitionBy(*keys).orderBy("version_no"))
    return (
        loads.withColumn(
            "is_new", ~lag("prices").over(load_window).eqNullSafe(col("prices"))
        )
        .withColumn("version_no", count_if("is_new").over(load_window))
        .groupBy(*keys, "version_no", "prices")
        .agg(F.min("created_dt").alias("valid_from"), count("*").alias("load_count"))
        .withColumn("valid_to", valid_to)
    )


def _merge_bucket_versions(bucket_versions: DataFrame) -> DataFrame:
    """Renumber per-bucket versions and merge those that span bucket boundaries.

    The window over the whole market day processes only one summary row per bucket.
    """
    bucket_window = Window.partitionBy(*MARKET_DAY_KEYS).orderBy("block")
    continues_previous = lag("closing").over(bucket_window).eqNullSafe(col("opening"))
    bucket_summaries = (
        bucket_versions.groupBy(*MARKET_DAY_KEYS, "block")
        .agg(
            count("*").alias("pieces"),
            F.min("valid_from").alias("opened_at"),
            min_by("prices", "version_no").alias("opening"),
            max_by("prices", "version_no").alias("closing"),
        )
        .withColumn("new_versions", col("pieces") - continues_previous.cast("int"))
        .select(
            *MARKET_DAY_KEYS,
            "block",
            (F.sum("new_versions").over(bucket_window) - col("pieces")).alias("offset"),
            lead("opened_at").over(bucket_window).alias("closed_at"),
        )
    )
    return (
        bucket_versions.join(bucket_summaries, [*MARKET_DAY_KEYS, "block"])
        .groupBy(
            *MARKET_DAY_KEYS,
            (col("offset") + col("version_no")).alias("version_no"),
            "prices",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("load_count").alias("load_count"),
            max_by(coalesce("valid_to", "closed_at"), "valid_from").alias("valid_to"),
        )
    )
