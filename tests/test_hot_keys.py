"""Force the skew-handling plans for hot keys on small data and check that results are unchanged."""

import random
import statistics

import pytest

from gasday.models.coupling import find_coupled_groups
from gasday.models.hub_index import hub_price_index
from gasday.operators.components import find_connected_components
from gasday.operators.medians import compute_exact_medians
from gasday.operators.skew import choose_join_strategy, split_hot_keys
from gasday.plans import audits, sql, streams
from gasday.quality import consistency
from gasday.quality.revisions import load_change_audit, price_revision_history
from gasday.sources.data_folder import (
    read_daily,
    read_history,
    read_markets,
    read_table,
)
from gasday.streaming import pairing
from tests.support import assert_same_rows, collect_records, run_sql, values


def assert_matches_sql(df, data_dir, query_name):
    assert_same_rows(
        collect_records(df), run_sql(data_dir, sql.load_statement(query_name))
    )


def test_splits_hot_keys_by_row_count_without_dropping_rows(spark):
    df = spark.createDataFrame([(key,) for key in "aaabbbc"], ["key"])

    def split_keys(**limits):
        return [
            "".join(values(split_df, "key"))
            for split_df in split_hot_keys(df, ["key"], **limits)
        ]

    assert split_keys(hot_rows=3) == ["aaabbbc", ""]
    assert split_keys(hot_rows=2) == ["c", "aaabbb"]
    assert split_keys(hot_rows=2, max_hot_keys=1) == ["", "aaabbbc"]


def test_chooses_broadcast_join_only_within_row_limit(spark):
    assert choose_join_strategy(spark.range(3), max_rows=3) == "broadcast"
    assert choose_join_strategy(spark.range(4), max_rows=3) == "merge"


@pytest.mark.parametrize("hot_rows", [0, 6])
def test_hot_days_partitioned_by_hour_match_sql(spark, awkward_dir, hot_rows):
    history_df = price_revision_history(
        read_table(spark, awkward_dir, "raw_prices"), hot_rows
    )
    assert_matches_sql(history_df, awkward_dir, "price_revision_history")
    audit_df = load_change_audit(read_history(spark, awkward_dir), hot_rows)
    assert_matches_sql(audit_df, awkward_dir, "load_change_audit")


def test_hub_exceeding_task_row_limit_matches_sql(spark, awkward_dir):
    daily_df = read_daily(spark, awkward_dir)
    markets_df = read_markets(spark, awkward_dir)
    index_df = hub_price_index(daily_df, markets_df, max_task_rows=300)
    assert_matches_sql(index_df, awkward_dir, "hub_price_index")


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_hubs_partitioned_into_blocks_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_df = read_daily(spark, data_dir)
    markets_df = read_markets(spark, data_dir)
    groups_df = find_coupled_groups(daily_df, markets_df, block_markets=2)
    assert_matches_sql(groups_df, data_dir, "coupled_market_groups")


def test_export_reconciliation_above_broadcast_threshold_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(consistency, "BROADCAST_ROWS", 0)
    result_df = audits.export_reconciliation(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, "export_reconciliation")


def test_retry_storm_pairing_across_tasks_matches_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(pairing, "STORM_RESPONSES", 0)
    result_df = streams.stream_feed_pairing(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, "stream_feed_pairing")


def test_finds_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(-300, 300), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, ["node", "lower"])
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node > min(chain)
    ]
    assert values(components_df, "node", "lower") == sorted(expected)


def test_medians_remain_exact_with_iterative_range_narrowing(spark):
    rng = random.Random(0)
    sizes = (1, 2, 3, 4, 999, 45_000)
    groups = [[rng.lognormvariate(0, 3) for _ in range(size)] for size in sizes]
    groups += [
        [1.0] * 3_000,
        [1.0, 9.0] * 2_000,
        [-1.0] * 2_000 + [0.5] + [9.0] * 2_000,
    ]
    groups += [[float(rng.randrange(7)) for _ in range(5_000)]]
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    medians_df = compute_exact_medians(
        spark.createDataFrame(rows, ["key", "value"]), ["key"], "value", 1
    )
    expected = [
        (key, statistics.median(group), len(group)) for key, group in enumerate(groups)
    ]
    assert values(medians_df, "key", "median", "count") == expected
