"""Validation of response payloads against the declared feed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_distinct,
    explode,
)

from gasday.feeds import FEEDS, Feed
from gasday.functions import documents
from gasday.functions.basics import any_of
from gasday.operators.responses import is_invalid, parse_envelopes, parse_responses


def audit_responses(responses: DataFrame, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Report the outcome, item counts and valid date range of each response for a declared feed.

    Responses are parsed before duplicate deliveries are counted, to avoid shuffling their bodies.
    """
    metadata_cols = ["response_id", "market_id", "feed", "http_status"]
    audit_cols = {
        "outcome": col("outcome"),
        "item_count": array_size("items").cast("bigint"),
        "invalid_count": array_size(F.filter("items", is_invalid)).cast("bigint"),
        "first_gas_day": array_min("items.record.gas_day"),
        "last_gas_day": array_max("items.record.gas_day"),
    }
    declared_responses = responses.filter(
        col("feed").isin([feed.name for feed in feeds])
    )
    return (
        parse_responses(declared_responses, feeds)
        .withColumns(audit_cols)
        .groupBy(*metadata_cols, *audit_cols)
        .agg(count("*").alias("deliveries"))
        .select(*metadata_cols, "deliveries", *audit_cols)
    )


def detect_schema_drift(
    responses: DataFrame, feeds: tuple[Feed, ...] = FEEDS
) -> DataFrame:
    """Profile each key and JSON type in the feeds' items, with counts and first/last seen times."""
    is_declared = any_of(
        (col("feed") == feed.name) & col("key_name").isin(*feed.keys) for feed in feeds
    )
    metadata_cols = ["feed", "market_id", "received_at"]
    return (
        parse_envelopes(responses.dropDuplicates(["response_id"]), feeds)
        .select(*metadata_cols, explode("elements").alias("element"))
        .select(
            *metadata_cols,
            explode(documents.to_variant_map(col("element"))).alias(
                "key_name", "value"
            ),
        )
        .groupBy(
            "feed", "key_name", documents.json_type(col("value")).alias("json_type")
        )
        .agg(
            is_declared.alias("is_declared"),
            count("*").alias("item_count"),
            count_distinct("market_id").alias("market_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("key_name", documents.strip_sentinels(col("key_name")))
    )
