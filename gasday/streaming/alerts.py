"""Alerts for price corrections, which the mart ignores because it keeps each day's first load."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gasday.feeds import LIRA, PRICES
from gasday.operators.responses import extract_accepted_rows, parse_responses
from gasday.operators.skew import broadcast_if_small
from gasday.operators.versions import truncate_gas_day, deduplicate_loads
from gasday.schemas import MARKET_DAY_KEYS, RAW_DECIMAL
from gasday.sources.tables import MonthlyTable
from gasday.sources.warehouse import Warehouse
from gasday.streaming import runtime


def correction_alerts(warehouse: Warehouse) -> MonthlyTable:
    return _get_daily_price_table(
        warehouse, "correction_alerts", "new_price", "stored_price"
    )


def start_correction_alerts(
    warehouse: Warehouse,
    responses: DataFrame,
    stored_prices: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Emit one alert for each new lira price reported for a day in `stored_prices`.

    Alerts are deduplicated against the alert table, so reloaded values, duplicate deliveries and
    replayed batches do not alert again. Alerts and baseline prices are partitioned by month, and
    each batch reads only the months it touches. The batch is broadcast if it is small enough.
    """
    alerts = correction_alerts(warehouse)
    baseline = _get_baseline_prices_table(warehouse, stored_prices)
    parsed_df = parse_responses(responses.filter(col("feed") == PRICES.name), (PRICES,))
    reported_df = truncate_gas_day(extract_accepted_rows(parsed_df)).select(
        *MARKET_DAY_KEYS, col(LIRA).alias("new_price")
    )

    def write_alerts(batch_df: DataFrame, batch_name: str) -> None:
        prices_df = broadcast_if_small(batch_df.distinct())
        joined_df = prices_df.join(baseline.read_near(prices_df), MARKET_DAY_KEYS)
        corrections_df = joined_df.filter(
            ~col("new_price").eqNullSafe(col("stored_price"))
        )
        alerts.add(
            corrections_df.subtract(alerts.read_near(prices_df)), label=batch_name
        )
        alerts.compact()

    return runtime.start(
        reported_df, warehouse.checkpoint("correction_alerts"), write_alerts, every
    )


def _get_baseline_prices_table(
    warehouse: Warehouse, prices_df: DataFrame
) -> MonthlyTable:
    """Build the table of each day's first lira price, or reuse it if the input files match."""
    table = _get_daily_price_table(warehouse, "alert_baseline", "stored_price")
    files = prices_df.inputFiles()
    fingerprint = sha256("\n".join(sorted(files)).encode()).hexdigest()
    if not files or table.versions.current().label != fingerprint:
        table.replace(
            deduplicate_loads(prices_df).withColumnRenamed(LIRA, "stored_price"),
            label=fingerprint,
        )
    return table


def _get_daily_price_table(
    warehouse: Warehouse, name: str, *price_cols: str
) -> MonthlyTable:
    schema = {
        "market_id": "bigint",
        "gas_day": "date",
        **dict.fromkeys(price_cols, RAW_DECIMAL),
    }
    return MonthlyTable(
        warehouse.spark, warehouse.path(name), schema, "gas_day", MARKET_DAY_KEYS
    )
