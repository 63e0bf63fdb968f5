"""Table schemas. Tables are always read with these explicit schemas, never by inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gasday.feeds import FEEDS, MART_MEASURES, Feed, FieldType

Schema = Mapping[str, str]

RAW_DECIMAL = FieldType.DECIMAL.value
MART_SCALE = 10
MART_DECIMAL = f"decimal(38,{MART_SCALE})"

MARKET_DAY_KEYS = ["market_id", "gas_day"]
FEED_DAY_KEYS = ["feed", *MARKET_DAY_KEYS]
MARKET_FEED_KEYS = ["market_id", "feed"]
MARKET_MONTH_KEYS = ["market_id", "month"]
RUN_KEYS = ["run_id", "market_id"]
RUN_FEED_KEYS = [*RUN_KEYS, "feed"]

MARKETS: Schema = {
    "market_id": "bigint",
    "market_name": "string",
    "hub_id": "bigint",
    "area": "string",
    "time_zone": "string",
}
LOAD_RUNS: Schema = {
    "run_id": "bigint",
    "market_id": "bigint",
    "run_type": "string",
    "interval_start": "timestamp",
    "interval_end": "timestamp",
    "force_backfill": "boolean",
}
FEED_RESPONSES: Schema = {
    "response_id": "bigint",
    "run_id": "bigint",
    "market_id": "bigint",
    "feed": "string",
    "received_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
FEED_EXPORTS: Schema = {
    "export_id": "bigint",
    "market_id": "bigint",
    "feed": "string",
    "received_at": "timestamp",
    "content": "string",
}
MART_ROWS: Schema = {
    "market_id": "bigint",
    "gas_day": "date",
    **dict.fromkeys(MART_MEASURES, MART_DECIMAL),
    "ts": "timestamp",
}


def raw_schema(feed: Feed) -> Schema:
    """Build the schema of a feed's append-only raw table from its field definitions."""
    return {
        "id": "string",
        "market_id": "bigint",
        "gas_day": "timestamp",
        **{field.column: field.type.value for field in feed.fields},
        "created_dt": "timestamp",
    }


TABLES: Mapping[str, Schema] = {
    "markets": MARKETS,
    "load_runs": LOAD_RUNS,
    "feed_responses": FEED_RESPONSES,
    "feed_exports": FEED_EXPORTS,
    **{feed.table: raw_schema(feed) for feed in FEEDS},
    "mart_rows": MART_ROWS,
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns from `df` by name, in schema order, and cast to its types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )
