"""Checks for NOT NULL and uniqueness constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from gasday.feeds import FEEDS
from gasday.functions import documents
from gasday.functions.basics import let
from gasday.functions.dates import parse_instant
from gasday.operators.responses import parse_envelopes


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def require_raw_keys(rows: DataFrame, stored: DataFrame) -> None:
    """Raise if raw rows have a null day, a null id or a duplicate id, including `stored` ids."""
    keys = rows.select("id", isnull("gas_day").alias("no_day")).unionByName(
        stored.select("id"), allowMissingColumns=True
    )
    counts = keys.groupBy("id").agg(
        F.count("*").alias("rows"), count_if("no_day").alias("nulls")
    )
    if counts.filter("id IS NULL OR rows > 1 OR nulls > 0").isEmpty():
        return
    _raise_on_violations(
        counts.agg(
            F.sum("nulls").alias("null gas_day"),
            F.sum(when(isnull("id"), col("rows"))).alias("null id"),
            count_if(isnotnull("id") & (col("rows") > 1)).alias("repeated id"),
        )
    )


def require_not_null(rows: DataFrame, columns: Sequence[str]) -> None:
    _raise_on_violations(
        rows.agg(
            *(count_if(isnull(column)).alias(f"null {column}") for column in columns)
        )
    )


def check_staged_rows(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Count the violations per feed and market that loading every delivery as is would cause.

    A staged id combines a response and an item position, so a redelivered response duplicates
    exactly one id per item. Duplicates are therefore counted per response, without exploding items.
    """
    day_key = coalesce(
        *(when(col("feed") == feed.name, feed.day_key) for feed in FEEDS)
    )
    null_day_items = F.filter(
        "elements",
        lambda element: let(
            documents.get_field_text(documents.to_string_map(element), day_key),
            parse_instant,
        ).isNull(),
    )
    staged = (
        parse_envelopes(responses)
        .withColumns(
            {"ids": array_size("elements"), "null_days": array_size(null_day_items)}
        )
        .filter(col("ids") > 0)
    )
    stored = history.withColumns(
        {"ids": lit(1), "null_days": isnull("gas_day").cast("int")}
    )
    count_cols = ("row_count", "null_day_rows", "repeated_ids")
    return (
        _count_violations(staged, "response_id")
        .unionByName(_count_violations(stored, "id"))
        .groupBy("feed", "market_id")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .withColumn("passes", (col("null_day_rows") == 0) & (col("repeated_ids") == 0))
    )


def _count_violations(rows: DataFrame, key_col: str) -> DataFrame:
    return (
        rows.groupBy("feed", "market_id", key_col)
        .agg(
            F.sum("ids").alias("row_count"),
            F.sum("null_days").alias("null_day_rows"),
            when(F.count("*") > 1, F.max("ids")).otherwise(0).alias("repeated_ids"),
        )
        .drop(key_col)
    )


def _raise_on_violations(counts: DataFrame) -> None:
    violations = [
        f"{name}: {count}" for name, count in counts.first().asDict().items() if count
    ]
    if violations:
        raise ConstraintError(", ".join(violations))
