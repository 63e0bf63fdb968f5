"""Utilities for mitigating data skew caused by hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    when,
)

from gasday.functions.dates import time_bucket
from gasday.session import materialize

BROADCAST_ROWS = 1_000_000
HOT_KEY_THRESHOLD = 100_000
TIME_BUCKET_SIZE = timedelta(hours=1)


def choose_join_strategy(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> str:
    """Count a narrow join input and return its hint: broadcast if small, otherwise sort-merge."""
    return "broadcast" if df.count() <= max_rows else "merge"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow join input and apply a join hint based on its row count.

    Materializing also helps large inputs: Spark splits skewed join partitions only if both
    inputs come directly from a shuffle, which the result of an aggregation does not.
    """
    df = materialize(df)
    return df.hint(choose_join_strategy(df, max_rows))


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_rows: int = HOT_KEY_THRESHOLD,
    max_hot_keys: int = BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys, which fit in one task, and rows with hot keys.

    Regular keys can then use a cheap plan, and only hot keys incur the cost of skew handling. If
    there are too many hot keys to broadcast, all rows are treated as hot. Keys must not be null.
    """
    key_counts = df.groupBy(*keys).count()
    hot_keys = materialize(key_counts.filter(col("count") > hot_rows).select(*keys))
    hot_key_count = hot_keys.count()
    empty_df = df.filter(lit(False))
    if hot_key_count == 0:
        return df, empty_df
    if hot_key_count > max_hot_keys:
        return empty_df, df
    hot_keys = broadcast(hot_keys)
    return df.join(hot_keys, [*keys], "left_anti"), df.join(
        hot_keys, [*keys], "left_semi"
    )


def time_block(time_col: str) -> Column:
    """Bucket a timestamp by hour to split a key. The time range bounds the number of buckets."""
    return time_bucket(time_col, TIME_BUCKET_SIZE)


def with_previous_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add `previous`, the lag of the non-null column `value_col` per key, ordered by `time_col`.

    The lag is first computed within hourly buckets. Only each bucket's first and last rows then
    enter a window over the whole key, so no single task holds all of a key's rows.
    """
    bucket_window = Window.partitionBy(*keys, time_block(time_col)).orderBy(time_col)
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy(time_col)
    is_interior = (
        lag(time_col).over(bucket_window).isNotNull()
        & lead(time_col).over(bucket_window).isNotNull()
    )
    return (
        df.withColumns(
            {
                "previous": lag(value_col).over(bucket_window),
                "_inner_block": when(is_interior, time_block(time_col)),
            }
        )
        .withColumn(
            "previous", coalesce("previous", lag(value_col).over(boundary_window))
        )
        .drop("_inner_block")
    )


def compute_preceding_max(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Compute `earlier_max`, the maximum `value_col` before each distinct `time_col` per key.

    Each hourly bucket is scanned separately and combined with the maximum of earlier buckets.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_bucket_window = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(time_col)
        .rowsBetween(*preceding_frame)
    )
    max_by_time = materialize(
        df.groupBy(*keys, time_col).agg(
            F.max(value_col).alias(value_col), time_block(time_col).alias("block")
        )
    )
    preceding_bucket_max = (
        max_by_time.groupBy(*keys, "block")
        .agg(F.max(value_col).alias("carried"))
        .withColumn("carried", F.max("carried").over(cross_bucket_window))
    )
    preceding_max = greatest("carried", F.max(value_col).over(bucket_window))
    return max_by_time.join(preceding_bucket_max, [*keys, "block"]).select(
        *keys, time_col, preceding_max.alias("earlier_max")
    )
