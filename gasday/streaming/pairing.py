"""Streaming join of each run's price and volume responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gasday.feeds import PRICES, VOLUMES, Feed
from gasday.functions.dates import add_duration, time_bucket
from gasday.operators.skew import split_hot_keys
from gasday.schemas import RUN_KEYS, RUN_FEED_KEYS, Schema
from gasday.sources.deliveries import Period, read_log_for_period
from gasday.sources.tables import AppendTable
from gasday.sources.warehouse import Warehouse
from gasday.streaming.ledger import get_ledger_table, start_monitor

MAX_PAIRING_GAP = timedelta(minutes=30)
# Above this many responses per run and time bucket (a retry storm), the join key is salted to
# spread the pairs across tasks.
STORM_RESPONSES = 1_000
HOT_KEY_PARTITIONS = 64

_MONITOR = "feed_pairing"
_PAIRS_SCHEMA: Schema = {
    "run_id": "bigint",
    "market_id": "bigint",
    "price_response_id": "bigint",
    "volume_response_id": "bigint",
    "ready_at": "timestamp",
}


def feed_pairing(warehouse: Warehouse) -> DataFrame:
    """Return all matched pairs, plus the accepted responses that are still unmatched."""
    completed_loads = _get_pairs_table(warehouse).loads()
    pairs_df = _get_pairs_table(warehouse).read(completed_loads)
    paired_id = explode(array("price_response_id", "volume_response_id")).alias(
        "response_id"
    )
    unmatched_df = (
        get_ledger_table(warehouse, _MONITOR)
        .read(completed_loads)
        .filter("accepted")
        .join(pairs_df.select(paired_id).distinct(), "response_id", "left_anti")
        .select(
            *RUN_KEYS,
            _response_id_for_feed(PRICES).alias("price_response_id"),
            _response_id_for_feed(VOLUMES).alias("volume_response_id"),
        )
    )
    return pairs_df.unionByName(unmatched_df, allowMissingColumns=True)


def start_feed_pairing(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    reach: timedelta = MAX_PAIRING_GAP,
) -> StreamingQuery:
    """Pair each run's accepted price and volume responses received at most `reach` apart."""
    ledger = get_ledger_table(warehouse, _MONITOR)

    def pair_batch(batch_df: DataFrame, load: str) -> None:
        new_df = batch_df.filter("accepted")
        lookup_period = Period.of_load(load).widened(reach)
        existing_df = read_log_for_period(
            ledger, lookup_period, without_load=load
        ).filter("accepted")
        # Exclude new prices from the candidates so pairs within a batch are not matched twice.
        candidates_df = existing_df.unionByName(
            new_df.filter(col("feed") == VOLUMES.name)
        )
        _get_pairs_table(warehouse).append(
            _pair_responses(new_df, candidates_df, reach), load
        )

    return start_monitor(warehouse, _MONITOR, responses, pair_batch, every)


def _pair_responses(
    responses: DataFrame, candidates_df: DataFrame, reach: timedelta
) -> DataFrame:
    """Range join on the same and adjacent time buckets to avoid a cross join within each run."""
    bucket = time_bucket("received_at", reach)
    partner_ts = col("partner.received_at")
    other_feed = when(col("feed") == PRICES.name, VOLUMES.name).otherwise(PRICES.name)
    lookup_df = candidates_df.select(
        *RUN_KEYS,
        other_feed.alias("feed"),
        explode(sequence(bucket - 1, bucket + 1)).alias("slot"),
        struct("response_id", "received_at").alias("partner"),
    )
    in_range = col("received_at").between(
        add_duration(partner_ts, -reach), add_duration(partner_ts, reach)
    )
    join_keys = [*RUN_FEED_KEYS, "slot"]
    regular_df, skewed_df = split_hot_keys(
        responses.withColumn("slot", bucket), join_keys, STORM_RESPONSES
    )
    skewed_df = skewed_df.withColumn(
        "salt", pmod(F.hash("response_id"), lit(HOT_KEY_PARTITIONS))
    )
    salted_lookup_df = lookup_df.join(
        skewed_df.select(*join_keys, "salt").distinct(), join_keys
    )
    salted_pairs_df = skewed_df.join(salted_lookup_df, [*join_keys, "salt"])
    return (
        regular_df.join(lookup_df, join_keys)
        .unionByName(salted_pairs_df.drop("salt"))
        .filter(in_range)
        .select(
            *RUN_KEYS,
            coalesce(_response_id_for_feed(PRICES), "partner.response_id").alias(
                "price_response_id"
            ),
            coalesce(_response_id_for_feed(VOLUMES), "partner.response_id").alias(
                "volume_response_id"
            ),
            greatest("received_at", partner_ts).alias("ready_at"),
        )
    )


def _response_id_for_feed(feed: Feed) -> Column:
    return when(col("feed") == feed.name, col("response_id"))


def _get_pairs_table(warehouse: Warehouse) -> AppendTable:
    return AppendTable(warehouse.spark, warehouse.path("feed_pairs"), _PAIRS_SCHEMA)
