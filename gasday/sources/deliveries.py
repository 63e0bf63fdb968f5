"""Deduplication of responses and files, which may be delivered more than once.

Duplicates share the same `received_at`. However late a duplicate arrives, its original is logged
in a load covering the same period, so all other loads can be pruned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    octet_length,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from gasday.sources.tables import AppendTable

# Load name prefix shared by all daily jobs.
DAILY_JOB_PREFIX = "runs-"
_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


@dataclass(frozen=True)
class Period:
    """The inclusive `received_at` range of a set of deliveries, in microseconds since the epoch.

    `days` holds the UTC epoch days that have deliveries, if known, so a single very late delivery
    adds only its own day to a scan rather than the whole range. `text_bytes` is the total payload
    size, if requested.
    """

    first: int
    last: int
    days: frozenset[int] | None = None
    text_bytes: int = 0

    @classmethod
    def of(cls, deliveries_df: DataFrame, payload_col: str | None = None) -> Period:
        """Compute the period of `deliveries_df` and the byte size of `payload_col` in one pass."""
        micros = unix_micros("received_at")
        day_start = (micros - pmod(micros, lit(_MICROS_PER_DAY))).alias("day")
        size = F.sum(octet_length(payload_col) if payload_col else lit(0)).alias("size")
        daily_stats = (
            deliveries_df.groupBy(day_start)
            .agg(F.min(micros), F.max(micros), size)
            .collect()
        )
        daily_bounds = [
            (start, first, last)
            for start, first, last, _ in daily_stats
            if start is not None
        ]
        day_starts, min_times, max_times = zip(*daily_bounds or [(0, 0, 0)])
        epoch_days = frozenset(start // _MICROS_PER_DAY for start in day_starts)
        return cls(
            min(min_times),
            max(max_times),
            epoch_days,
            sum(row["size"] or 0 for row in daily_stats),
        )

    @classmethod
    def of_load(cls, load: str) -> Period:
        first, last = load.split("_")[-2:]
        return cls(int(first), int(last))

    def name_load(self, prefix: str) -> str:
        """Build a load name from `prefix` and this period's bounds."""
        return f"{prefix}_{self.first}_{self.last}"

    def widened(self, margin: timedelta) -> Period:
        micros = margin // timedelta(microseconds=1)
        return Period(self.first - micros, self.last + micros)

    def overlaps(self, other: Period) -> bool:
        if self.last < other.first or other.last < self.first:
            return False
        other_days = range(
            other.first // _MICROS_PER_DAY, other.last // _MICROS_PER_DAY + 1
        )
        return self.days is None or any(day in other_days for day in self.days)


def has_period(load: str) -> bool:
    """Return whether a load name has the period suffix given to loads built from deliveries."""
    return re.search(r"_-?\d+_-?\d+$", load) is not None


def read_log_for_period(
    log: AppendTable, period: Period, without_load: str | None = None
) -> DataFrame:
    """Read the log entries received within `period`."""
    loads = [load for load in log.loads() if period.overlaps(Period.of_load(load))]
    first, last = (
        timestamp_micros(lit(bound)) for bound in (period.first, period.last)
    )
    log_df = log.read([load for load in loads if load != without_load])
    return log_df.filter(col("received_at").between(first, last))


def deduplicate_deliveries(
    deliveries_df: DataFrame, key: str, seen_df: DataFrame
) -> DataFrame:
    """Deduplicate deliveries by `key` and exclude those already in `seen_df`."""
    return deliveries_df.dropDuplicates([key]).join(
        seen_df.select(key), key, "left_anti"
    )


def exclude_unlogged_deliveries(
    df: DataFrame, key: str, table: AppendTable, log: AppendTable, period: Period
) -> DataFrame:
    """Exclude deliveries that an interrupted job appended to `table` but did not log."""
    unlogged_loads = filter(has_period, sorted(set(table.loads()) - set(log.loads())))
    if loads := [
        load for load in unlogged_loads if period.overlaps(Period.of_load(load))
    ]:
        return df.join(table.read(loads).select(key).distinct(), key, "left_anti")
    return df


def build_load_prefix(runs_df: DataFrame) -> str:
    """Build the name prefix shared by all loads for these runs."""
    count, digest = runs_df.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("run_id")))
    ).first()
    return f"{DAILY_JOB_PREFIX}{count}x{digest or 0}-"
