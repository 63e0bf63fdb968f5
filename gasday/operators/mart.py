"""Build the daily mart by joining one price row and one volume row per market and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gasday.feeds import LIRA, MART_MEASURES, MART_PRICES, PRICES, VOLUME, VOLUMES
from gasday.functions.basics import total
from gasday.functions.numbers import to_mart_scale
from gasday.operators.versions import (
    KeepStrategy,
    truncate_gas_day,
    load_order,
    deduplicate_loads,
)
from gasday.operators.zones import one_load_per_market_day
from gasday.schemas import MARKET_DAY_KEYS, MART_DECIMAL


def build_mart(
    prices: DataFrame,
    volumes: DataFrame,
    *,
    keep: KeepStrategy = "first",
    all_price_days: bool = False,
    markets: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate both raw tables and join them on market and day.

    By default, the first load of each day is kept, days are UTC dates, and a day must be in both
    feeds. `keep="last"` applies corrections. `all_price_days` keeps days without a volume
    row and adds `has_volume_row`. With `markets`, days use each market's local time zone.

    Each side is shuffled once, by market and day, and the join reuses that partitioning.
    """

    def deduplicate_by_day(raw_df: DataFrame) -> DataFrame:
        if markets is None:
            return deduplicate_loads(raw_df, keep)
        return one_load_per_market_day(raw_df, markets, keep)

    return _join_days(
        deduplicate_by_day(prices), deduplicate_by_day(volumes), all_price_days
    )


def build_instant_mart(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Join the first load of each instant on market and date, without deduplicating by day."""

    def deduplicate_by_instant(
        raw_df: DataFrame, instant_alias: str, *measures: str
    ) -> DataFrame:
        first_loads = load_order(raw_df).pick(
            truncate_gas_day(raw_df), ["market_id", "instant"]
        )
        return first_loads.select(
            *MARKET_DAY_KEYS, col("instant").alias(instant_alias), *measures
        )

    return (
        deduplicate_by_instant(prices, "price_instant", *MART_PRICES)
        .join(
            deduplicate_by_instant(volumes, "volume_instant", VOLUME), MARKET_DAY_KEYS
        )
        .select(*MARKET_DAY_KEYS, "price_instant", "volume_instant", *mart_measures())
    )


def day_winners(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Select each feed's first load and the latest `loaded_at` per market and day, in one pass.

    Each first load is a struct column named after its feed. The smallest struct takes precedence.
    """
    raw_by_feed = {PRICES.name: prices, VOLUMES.name: volumes}
    tagged_prices, tagged_volumes = (
        truncate_gas_day(df).withColumn("feed", lit(name))
        for name, df in raw_by_feed.items()
    )
    first_load_aggs = (
        load_order(df).winner(among=col("feed") == name).alias(name)
        for name, df in raw_by_feed.items()
    )
    grouped = tagged_prices.unionByName(
        tagged_volumes, allowMissingColumns=True
    ).groupBy(*MARKET_DAY_KEYS)
    return grouped.agg(*first_load_aggs, F.max("created_dt").alias("loaded_at"))


def merge_first_loads(earlier_loads: DataFrame, later_loads: DataFrame) -> DataFrame:
    """Merge two `day_winners` results into one row per market and day."""
    first_load_aggs = (F.min(feed.name).alias(feed.name) for feed in (PRICES, VOLUMES))
    grouped = earlier_loads.unionByName(later_loads).groupBy(*MARKET_DAY_KEYS)
    return grouped.agg(*first_load_aggs, F.max("loaded_at").alias("loaded_at"))


def build_mart_from_first_loads(first_loads: DataFrame) -> DataFrame:
    """Build the same rows as `build_mart` from the output of `day_winners`."""
    price = col(PRICES.name)
    volume = col(VOLUMES.name)
    return (
        first_loads.filter(price.isNotNull() & volume.isNotNull())
        .withColumns(
            {**{name: price[name] for name in MART_PRICES}, VOLUME: volume[VOLUME]}
        )
        .select(*MARKET_DAY_KEYS, *mart_measures())
    )


def zero_fill(mart: DataFrame) -> DataFrame:
    """Fill null measures with zero and count the replacements per row in `zero_filled`."""
    zero = lit(0).cast(MART_DECIMAL)
    return mart.withColumns(
        {
            **{measure: coalesce(measure, zero) for measure in MART_MEASURES},
            "zero_filled": total(
                isnull(measure).cast("int") for measure in MART_MEASURES
            ),
        }
    )


def compare_marts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the days that replacing `stored` with `rebuilt` would add, remove or change."""
    old, new = col("stored"), col("fresh")
    changed_cols = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in MART_MEASURES)
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        stored.select(*MARKET_DAY_KEYS, struct(*MART_MEASURES).alias("stored"))
        .join(
            rebuilt.select(*MARKET_DAY_KEYS, struct(*MART_MEASURES).alias("fresh")),
            MARKET_DAY_KEYS,
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *MARKET_DAY_KEYS,
            change_type.alias("difference"),
            when(change_type == "changed", changed_cols).alias("changed_columns"),
            old[LIRA].alias("stored_price"),
            new[LIRA].alias("fresh_price"),
            old[VOLUME].alias("stored_volume"),
            new[VOLUME].alias("fresh_volume"),
        )
    )


def mart_measures() -> list[Column]:
    """Return the four measure columns converted to the mart's decimal scale, keeping their names."""
    return [to_mart_scale(col(measure)).alias(measure) for measure in MART_MEASURES]


def _join_days(
    prices: DataFrame, volumes: DataFrame, all_price_days: bool = False
) -> DataFrame:
    joined = prices.select(*MARKET_DAY_KEYS, *MART_PRICES).join(
        volumes.select(*MARKET_DAY_KEYS, VOLUME, "created_dt"),
        MARKET_DAY_KEYS,
        "left" if all_price_days else "inner",
    )
    flag_cols = (
        [isnotnull("created_dt").alias("has_volume_row")] if all_price_days else []
    )
    return joined.select(*MARKET_DAY_KEYS, *mart_measures(), *flag_cols)
