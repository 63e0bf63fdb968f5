"""Validate JSON feed responses against their declared schemas.

Each response is validated within its own row using array functions. This avoids a shuffle, accepts
or rejects the whole response before items are exploded, and works the same in batch and streaming.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    get,
    lit,
    map_contains_key,
    nullif,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    when,
)

from gasday.feeds import FEEDS, Feed, Field, FieldType, get_distinct_fields
from gasday.functions import documents
from gasday.functions.basics import any_of, evaluate_once, let
from gasday.functions.dates import parse_instant
from gasday.functions.numbers import is_numeric, parse_decimal

VALID = "valid"


def parse_envelopes(responses: DataFrame, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Add `elements` (the body's `items` as variants) and `envelope_fault` (why parsing failed).

    The error codes are unknown_feed, no_body, not_json and no_items. The HTTP status is ignored
    because it does not indicate whether the body is valid.
    """
    documents.allow_duplicate_keys(responses.sparkSession)
    body, document = col("body"), col("document")
    is_known_feed = col("feed").isin([feed.name for feed in feeds])
    elements = when(is_known_feed, documents.get_array_field(document, "items"))
    error_code = (
        when(~is_known_feed, "unknown_feed")
        .when(body.isNull() | (body == ""), "no_body")
        .when(~documents.is_json(document), "not_json")
        .when(col("elements").isNull(), "no_items")
    )
    return (
        responses.withColumn("document", evaluate_once(documents.parse_document(body)))
        .withColumn("elements", evaluate_once(elements))
        .withColumn("envelope_fault", error_code)
        .drop("document")
    )


def parse_responses(responses: DataFrame, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Add each response's typed `items`, validation `outcome` and `accepted` flag.

    Each item has a `status`, plus its parsed `record` if valid or its JSON `content` if invalid.
    The outcome is an envelope error code, or one of empty, bad_items and loadable. A response is
    accepted if it has an `items` array with no invalid items.
    """
    items = _parse_items_by_feed(feeds, responses.sparkSession.sparkContext)
    outcome = coalesce(
        "envelope_fault",
        when(array_size("items") == 0, "empty")
        .when(exists("items", is_invalid), "bad_items")
        .otherwise("loadable"),
    )
    return (
        parse_envelopes(responses, feeds)
        .withColumn("items", evaluate_once(items))
        .withColumn("outcome", outcome)
        .withColumn("accepted", col("outcome").isin("empty", "loadable"))
        .drop("elements", "envelope_fault")
    )


def is_invalid(item: Column) -> Column:
    return item["status"] != VALID


def rejection_reason() -> Column:
    """Return why a response or file was rejected: its first item error, or else its outcome."""
    first_error = get(F.filter("items", is_invalid), 0)["status"]
    return when(~col("accepted"), coalesce(first_error, "outcome"))


def first_invalid_index() -> Column:
    """Return the zero-based index of a parsed response's first invalid item, or null if none."""
    return nullif(array_position(transform("items", is_invalid), True), lit(0)) - 1


def explode_items(parsed: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Explode items into `passthrough_cols`, `item_index`, `status`, `content` and record fields."""
    exploded = parsed.select(
        *passthrough_cols, posexplode("items").alias("item_index", "item")
    )
    return exploded.select("*", "item.status", "item.content", "item.record.*").drop(
        "item"
    )


def extract_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the items of accepted responses as raw rows, using `received_at` as the load time."""
    loaded_at = col("received_at").alias("created_dt")
    accepted_items = explode_items(
        parsed.filter("accepted"), "response_id", "feed", "market_id", loaded_at
    )
    return accepted_items.drop("status", "content")


@lru_cache(maxsize=16)
def _parse_items_by_feed(feeds: tuple[Feed, ...], _context: SparkContext) -> Column:
    """Build the expression that parses items according to their feed's schema.

    Cached per SparkContext because the expression is large and every micro-batch needs it.
    """
    all_fields = get_distinct_fields(feeds)
    return coalesce(
        *(
            when(col("feed") == feed.name, _parse_items(feed, all_fields))
            for feed in feeds
        )
    )


def _parse_items(feed: Feed, all_fields: list[Field]) -> Column:
    def build_item(element: Column, raw_values: Column, record: Column) -> Column:
        return let(
            _item_status(feed, raw_values, record),
            lambda status: struct(
                status.alias("status"),
                when(status == VALID, record).alias("record"),
                when(status != VALID, documents.to_json_text(element)).alias("content"),
            ),
        )

    def parse_element(element: Column, raw_values: Column) -> Column:
        record_expr = _parse_record(feed, all_fields, element, raw_values)
        return let(record_expr, lambda record: build_item(element, raw_values, record))

    return transform(
        "elements",
        lambda element: let(
            documents.to_string_map(element),
            lambda raw_values: parse_element(element, raw_values),
        ),
    )


def _parse_record(
    feed: Feed, all_fields: list[Field], element: Column, raw_values: Column
) -> Column:
    """Parse an item into a typed struct, with nulls for invalid values and other feeds' fields."""

    def parse_field(key: str, field_type: FieldType) -> Column:
        text = documents.get_field_text(raw_values, key)
        if field_type is FieldType.DECIMAL:
            return parse_decimal(text)
        if field_type is FieldType.INSTANT:
            return parse_instant(text)
        return when(
            _has_type(documents.to_variant_map(element)[key], field_type),
            text.try_cast(field_type.value),
        )

    feed_cols = {
        field.column: parse_field(field.key, field.type) for field in feed.fields
    }
    return struct(
        parse_field(feed.day_key, FieldType.INSTANT).alias("gas_day"),
        *(
            feed_cols.get(field.column, lit(None).cast(field.type.value)).alias(
                field.column
            )
            for field in all_fields
        ),
    )


def _has_type(variant: Column, field_type: FieldType) -> Column:
    if field_type is FieldType.INTEGER:
        return schema_of_variant(variant) == "BIGINT"
    return documents.json_type(variant) == field_type.value


def _item_status(feed: Feed, raw_values: Column, record: Column) -> Column:
    def is_missing(key: str) -> Column:
        # The lookup is much cheaper than scanning the keys, and nearly always short-circuits.
        return raw_values[key].isNull() & ~map_contains_key(raw_values, key)

    def is_unparseable(field: Field) -> Column:
        return record[field.column].isNull() & raw_values[field.key].isNotNull()

    def is_non_numeric(field: Field) -> Column:
        return is_unparseable(field) & ~is_numeric(
            documents.get_field_text(raw_values, field.key)
        )

    decimal_fields = [field for field in feed.fields if field.type is FieldType.DECIMAL]
    other_fields = [
        field for field in feed.fields if field.type is not FieldType.DECIMAL
    ]
    return (
        when(raw_values.isNull(), "not_object")
        .when(any_of(map(is_missing, feed.required_keys)), "missing_key")
        .when(record["gas_day"].isNull(), "bad_day")
        .when(any_of(map(is_non_numeric, decimal_fields)), "not_number")
        .when(any_of(map(is_unparseable, decimal_fields)), "out_of_range")
        .when(any_of(map(is_unparseable, other_fields)), "wrong_type")
        .otherwise(VALID)
    )
