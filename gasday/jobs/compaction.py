"""Compaction of raw history, which consists mostly of duplicate rows from reloads."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, inline, struct

from gasday.feeds import Feed
from gasday.operators.versions import (
    DedupOrder,
    deduplicate_loads,
    restore_gas_day_timestamp,
)
from gasday.schemas import MARKET_DAY_KEYS, conform_to_schema
from gasday.session import run_concurrently
from gasday.sources.warehouse import Warehouse


def deduplicate_raw(raw: DataFrame, feed: Feed) -> DataFrame:
    """Keep the first and last loaded rows for each combination of market, timestamp and measures.

    Daily deduplication can only select those rows, so first-load and latest-load marts are unchanged.
    """
    first_and_last = raw.groupBy(*MARKET_DAY_KEYS, *feed.columns).agg(
        DedupOrder("created_dt", "first", ("id",)).winner().alias("first"),
        DedupOrder("created_dt", "last", ("id",)).winner().alias("last"),
    )
    retained = array(
        *(
            struct(f"{column}.id", f"{column}.created_dt")
            for column in ("first", "last")
        )
    )
    return first_and_last.select(
        *MARKET_DAY_KEYS, *feed.columns, inline(array_distinct(retained))
    )


def compact_history(history: Mapping[Feed, DataFrame], target: Warehouse) -> None:
    """Write compacted history to a new warehouse's raw tables, leaving the source unchanged."""
    if any(target.raw(feed).loads() for feed in history):
        raise FileExistsError(f"{target.root} already has raw history")

    def compact_feed(feed: Feed) -> None:
        deduplicated = deduplicate_raw(history[feed], feed)
        target.raw(feed).append(deduplicated.sortWithinPartitions("gas_day"))

    run_concurrently(target.spark, compact_feed, history)


def get_first_load_candidates(
    warehouse: Warehouse, feed: Feed, loads: Iterable[str], of_runs: bool = False
) -> DataFrame:
    """Return a small subset of raw rows that includes each day's first loaded row in `loads`.

    The earliest rows are stored in a table labeled with the loads it covers. New loads are unioned
    with it, and merged into it once at least two are pending. A refresh therefore reads about one
    row per day, regardless of how often that day was reloaded.
    """
    table = warehouse.first_loads(feed, of_runs)
    raw = warehouse.raw(feed)
    loads = set(loads)
    version = table.versions.current()
    merged_loads = set(json.loads(version.label or "[]"))
    if not merged_loads <= loads:
        # An earlier job is being rerun and must not treat its own rows as prior history.
        return conform_to_schema(raw.read(sorted(loads)), table.schema)
    pending_loads = sorted(loads - merged_loads)
    candidates = table.read(version).unionByName(
        conform_to_schema(raw.read(pending_loads), table.schema)
    )
    if len(pending_loads) < 2:
        return candidates
    table.replace(
        restore_gas_day_timestamp(deduplicate_loads(candidates)),
        label=json.dumps(sorted(loads)),
    )
    return table.read()
