"""Validate downloaded feed files: delimited text with locale-specific dates and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    get,
    lit,
    reverse,
    struct,
    transform,
    try_element_at,
    when,
)

from gasday.feeds import FEEDS, MEASURES, Feed
from gasday.functions.basics import any_of, evaluate_once, let
from gasday.functions.dates import parse_written_date
from gasday.functions.delimited import split_fields, split_lines
from gasday.functions.numbers import parse_local_decimal
from gasday.operators.responses import VALID, is_invalid, explode_items
from gasday.schemas import RAW_DECIMAL


def parse_exports(exports: DataFrame, delimiter: str = ";") -> DataFrame:
    """Add `items`, `outcome` and `accepted` to each file, as `parse_responses` does for JSON.

    Each data line produces one item. Column order varies, so each file is parsed using its own
    header. A file missing a column required by its feed has null `items`.
    """
    lines = col("lines")
    items = coalesce(
        *(
            when(_has_required_columns(feed), _parse_items(feed, delimiter))
            for feed in FEEDS
        )
    )
    outcome = (
        when(~col("feed").isin([feed.name for feed in FEEDS]), "unknown_feed")
        .when(col("header").isNull(), "no_content")
        .when(col("items").isNull(), "missing_key")
        .when(array_size("items") == 0, "empty")
        .when(exists("items", is_invalid), "bad_items")
        .otherwise("loadable")
    )
    return (
        exports.withColumn("lines", evaluate_once(split_lines(col("content"))))
        .withColumn("header", split_fields(get(lines, 0), delimiter))
        .withColumn("items", evaluate_once(items))
        .withColumn("outcome", outcome)
        .withColumn("accepted", col("outcome").isin("empty", "loadable"))
        .drop("lines", "header")
    )


def extract_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return one row per valid data line. `line_no` is the 1-based data line number in its file."""
    loaded_at = col("received_at").alias("created_dt")
    return (
        explode_items(parsed, "export_id", "market_id", "feed", loaded_at)
        .filter(col("status") == VALID)
        .withColumn("line_no", col("item_index") + 1)
        .select(
            "export_id",
            "line_no",
            "market_id",
            "feed",
            "gas_day",
            *MEASURES,
            "created_dt",
        )
    )


def _has_required_columns(feed: Feed) -> Column:
    missing = array_except(lit(list(feed.keys)), "header")
    return (col("feed") == feed.name) & (array_size(missing) == 0)


def _parse_items(feed: Feed, delimiter: str) -> Column:
    def to_item(line: Column, fields: Column, record: Column) -> Column:
        status = (
            when(array_size(fields) != array_size("header"), "field_count")
            .when(record["gas_day"].isNull(), "bad_day")
            .when(
                any_of(record[column].isNull() for column in feed.columns), "not_number"
            )
            .otherwise(VALID)
        )
        return struct(
            status.alias("status"), record.alias("record"), line.alias("content")
        )

    def parse_line(line: Column, fields: Column) -> Column:
        return let(
            _parse_record(feed, fields), lambda record: to_item(line, fields, record)
        )

    return transform(
        F.slice("lines", 2, array_size("lines")),
        lambda line: let(
            split_fields(line, delimiter), lambda fields: parse_line(line, fields)
        ),
    )


def _parse_record(feed: Feed, fields: Column) -> Column:
    def get_field(key: str) -> Column:
        # Search from the end so a duplicate column resolves to its last occurrence, as in JSON.
        return try_element_at(
            fields, -array_position(reverse("header"), key).cast("int")
        )

    measures = {
        field.column: parse_local_decimal(get_field(field.key)) for field in feed.fields
    }
    return struct(
        parse_written_date(get_field(feed.day_key)).alias("gas_day"),
        *(
            measures.get(column, lit(None).cast(RAW_DECIMAL)).alias(column)
            for column in MEASURES
        ),
    )
