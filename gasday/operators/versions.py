"""Deduplicate the row versions that reloads and refreshes create for each day.

Deduplication runs map-side before the shuffle, so each task emits one row per key regardless of
the number of reloads. The result has one row per market and day, so a market's series is bounded
by the number of days and is safe to use with window functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    isnull,
    row_number,
    struct,
    unix_micros,
    when,
)

from gasday.feeds import MART_MEASURES, MEASURES
from gasday.functions.dates import utc_date
from gasday.schemas import MARKET_DAY_KEYS

KeepStrategy = Literal["first", "last"]


@dataclass(frozen=True)
class DedupOrder:
    """Deduplication order that keeps the first or last row by the `version` timestamp.

    Ties are broken by the `ties` columns, ascending with nulls last. An entire row is always
    selected: its nulls are never filled from other rows.
    """

    version: str
    keep: KeepStrategy
    ties: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.keep not in ("first", "last"):
            raise ValueError(f"keep must be 'first' or 'last', not {self.keep!r}")

    def pick(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the top-ranked row for each key."""
        version_order = (
            asc(self.version) if self.keep == "first" else desc(self.version)
        )
        window = Window.partitionBy(*keys).orderBy(
            version_order, *map(asc_nulls_last, self.ties)
        )
        ranked_df = df.withColumn("_place", row_number().over(window))
        return ranked_df.filter(col("_place") == 1).drop("_place")

    def winner(self, among: Column | None = None) -> Column:
        """Return the aggregate form of `pick`: a struct of the version and tie-breaker columns."""
        sort_cols = [col(self.version)]
        if self.keep == "last":
            sort_cols.insert(0, (-unix_micros(self.version)).alias("_age"))
        for column in self.ties:
            sort_cols += [isnull(column).alias(f"_no_{column}"), col(column)]
        return F.min(
            struct(*sort_cols) if among is None else when(among, struct(*sort_cols))
        )


LATEST_VERSION_ORDER = DedupOrder("ts", "last", MART_MEASURES)


def truncate_gas_day(raw_df: DataFrame) -> DataFrame:
    """Truncate `gas_day` to its UTC date, keeping the original timestamp as `instant`."""
    return raw_df.withColumns(
        {"instant": col("gas_day"), "gas_day": utc_date("gas_day")}
    )


def restore_gas_day_timestamp(df: DataFrame) -> DataFrame:
    """Restore `gas_day` from `instant`, reversing `truncate_gas_day`."""
    return df.withColumn("gas_day", col("instant")).drop("instant")


def load_order(
    raw_df: DataFrame, keep: KeepStrategy = "first", *extra_tie_breakers: str
) -> DedupOrder:
    """Build the dedup order for `truncate_gas_day` output: load time, instant, then measures."""
    measures = [column for column in MEASURES if column in raw_df.columns]
    return DedupOrder("created_dt", keep, ("instant", *measures, *extra_tie_breakers))


def deduplicate_loads(raw_df: DataFrame, keep: KeepStrategy = "first") -> DataFrame:
    """Keep the first or last load per market and UTC date in one feed's raw table."""
    return load_order(raw_df, keep).pick(truncate_gas_day(raw_df), MARKET_DAY_KEYS)


def get_latest_daily_rows(mart: DataFrame) -> DataFrame:
    """Return the latest version of each market and day in the stored mart."""
    return LATEST_VERSION_ORDER.pick(mart, MARKET_DAY_KEYS)


def get_latest_daily_rows_with_counts(mart: DataFrame) -> DataFrame:
    """Like `get_latest_daily_rows`, but add the number of stored versions as `rows_merged`."""
    return (
        mart.groupBy(*MARKET_DAY_KEYS)
        .agg(
            LATEST_VERSION_ORDER.winner().alias("row"), count("*").alias("rows_merged")
        )
        .select(
            *MARKET_DAY_KEYS,
            *(f"row.{name}" for name in (*MART_MEASURES, "ts")),
            "rows_merged",
        )
    )
