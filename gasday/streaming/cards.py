"""Dashboard cards updated incrementally from streams of raw loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    dayofmonth,
    get,
    inline,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from gasday.feeds import LIRA, PRICES, VOLUME
from gasday.functions.dates import month_start
from gasday.functions.numbers import exact_array_sum, percent_change, to_mart_scale
from gasday.operators.versions import truncate_gas_day, load_order
from gasday.reports.cards import get_latest_days
from gasday.schemas import (
    MARKET_DAY_KEYS,
    MARKET_MONTH_KEYS,
    MART_DECIMAL,
    RAW_DECIMAL,
    to_ddl,
)
from gasday.sources.keyed_table import KeyedTable
from gasday.sources.warehouse import Warehouse
from gasday.streaming import runtime

_PRICE_DAY_SCHEMA = {
    "gas_day": "date",
    "instant": "timestamp",
    "created_dt": "timestamp",
    **dict.fromkeys(PRICES.columns, RAW_DECIMAL),
}


def get_price_cards_table(warehouse: Warehouse) -> KeyedTable:
    """Return the market cards table. `days` holds two raw rows for merging with later loads."""
    schema = {
        "market_id": "bigint",
        "gas_day": "date",
        "price": MART_DECIMAL,
        "prev_gas_day": "date",
        "prev_price": MART_DECIMAL,
        "change_pct": "double",
        "days": f"array<struct<{to_ddl(_PRICE_DAY_SCHEMA)}>>",
    }
    return KeyedTable(
        warehouse.spark, warehouse.path("live_price_cards"), schema, ["market_id"]
    )


def start_price_cards(
    warehouse: Warehouse, prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update each market's price and percent change from the latest loads of its last two days.

    A day evicted from a card can never be among the last two again, so the cards are the only
    state required. The merge is idempotent, so batches are safe to replay.
    """
    cards = get_price_cards_table(warehouse)
    latest = get("days", 0)
    previous = get("days", 1)
    card_cols = {
        "gas_day": latest["gas_day"],
        "price": to_mart_scale(latest[LIRA]),
        "prev_gas_day": previous["gas_day"],
        "prev_price": to_mart_scale(previous[LIRA]),
    }
    card_cols["change_pct"] = percent_change(
        card_cols["price"], card_cols["prev_price"]
    )

    def upsert_cards(batch_df: DataFrame, batch_name: str) -> None:
        combined_df = (
            cards.read(among=batch_df)
            .select("market_id", inline("days"))
            .unionByName(batch_df)
        )
        latest_loads_df = load_order(combined_df, "last").pick(
            combined_df, MARKET_DAY_KEYS
        )
        cards.update(
            get_latest_days(latest_loads_df, 2).withColumns(card_cols), batch_name
        )

    loads_df = truncate_gas_day(prices).select("market_id", *_PRICE_DAY_SCHEMA)
    return runtime.start(
        loads_df, warehouse.checkpoint("price_cards"), upsert_cards, every
    )


def get_monthly_volumes_table(warehouse: Warehouse) -> KeyedTable:
    schema = {
        "market_id": "bigint",
        "month": "date",
        "day_count": "bigint",
        VOLUME: MART_DECIMAL,
    }
    path = warehouse.path("live_monthly_volume")
    return KeyedTable(
        warehouse.spark, path, schema, MARKET_MONTH_KEYS, by_month="month"
    )


def start_monthly_volumes(
    warehouse: Warehouse, volumes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update monthly volume totals, counting only the earliest load of each day.

    The state for each market and month has one slot per day, holding that day's earliest row. This
    keeps its size fixed, deduplicates reloads before the shuffle, and lets an earlier load that
    arrives late replace the stored row.
    """
    ordering = load_order(volumes)
    day_of_month = col("day_of_month")
    earliest_per_day = array(
        *(ordering.winner(among=day_of_month == day) for day in range(1, 32))
    )
    total = exact_array_sum(transform(col("days")[VOLUME], to_mart_scale))
    monthly_df = (
        truncate_gas_day(volumes)
        .withColumn("day_of_month", dayofmonth("gas_day"))
        .groupBy("market_id", month_start("gas_day").alias("month"))
        .agg(array_compact(earliest_per_day).alias("days"))
        .select(
            *MARKET_MONTH_KEYS,
            array_size("days").alias("day_count"),
            total.alias(VOLUME),
        )
    )
    checkpoint = warehouse.checkpoint("monthly_volume")
    totals_table = get_monthly_volumes_table(warehouse)
    handler = runtime.with_adaptive_execution(volumes.sparkSession, totals_table.update)
    return runtime.start(monthly_df, checkpoint, handler, every, output_mode="update")
