"""Exactly-once processing of streamed responses, regardless of when duplicates arrive.

Each monitor first appends a batch's new responses to its own ledger, then processes those rows.
Ledger rows stay small by storing the validation result instead of the response body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size
from pyspark.sql.streaming import StreamingQuery

from gasday.operators.responses import parse_responses
from gasday.schemas import FEED_RESPONSES, Schema
from gasday.sources.deliveries import (
    Period,
    deduplicate_deliveries,
    read_log_for_period,
)
from gasday.sources.tables import AppendTable
from gasday.sources.warehouse import Warehouse
from gasday.streaming import runtime

LEDGER_SCHEMA: Schema = {
    **{name: data_type for name, data_type in FEED_RESPONSES.items() if name != "body"},
    "accepted": "boolean",
    "item_count": "int",
}


def get_ledger_table(warehouse: Warehouse, monitor_name: str) -> AppendTable:
    return AppendTable(
        warehouse.spark, warehouse.path(f"{monitor_name}_ledger"), LEDGER_SCHEMA
    )


def start_monitor(
    warehouse: Warehouse,
    monitor_name: str,
    responses: DataFrame,
    handler: runtime.BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Call `handler` with the ledger rows for each batch's new responses and their load name.

    A replayed batch yields the same validation results and load name.
    """
    ledger = get_ledger_table(warehouse, monitor_name)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        period = Period.of(batch_df)
        load = period.name_load(batch_name)
        seen_df = read_log_for_period(ledger, period)
        ledger.append(
            deduplicate_deliveries(
                _validate_responses(batch_df), "response_id", seen_df
            ),
            load,
        )
        handler(ledger.read([load]), load)

    return runtime.start(
        responses, warehouse.checkpoint(monitor_name), process_batch, every
    )


def _validate_responses(responses: DataFrame) -> DataFrame:
    parsed_df = parse_responses(responses).withColumn("item_count", array_size("items"))
    return parsed_df.select(*LEDGER_SCHEMA)
