"""Tests for Spark physical plans, with automatic broadcast joins disabled to mimic large tables."""

import re
from datetime import date

import pytest

from gasday.operators.responses import extract_accepted_rows, parse_responses
from gasday.plans.catalog import discover_queries
from gasday.sources.data_folder import read_table

QUERIES = discover_queries()
EXPECTED_SHUFFLE_COUNTS = {
    "mart_latest_loads": 2,
    "mart_all_price_days": 2,
    "mart_refresh_diff": 3,
    "current_price_change": 2,
    "monthly_volume": 2,
    "daily_price_volume": 2,
    "daily_price_changes": 2,
    "rolling_price_volume": 2,
    "calendar_filled_series": 2,
    "price_spikes": 2,
    "price_volume_correlation": 2,
    "missing_volume_imputation": 2,
    "missing_day_gaps": 2,
    "ignored_corrections": 1,
    "price_revision_history": 1,
    "load_change_audit": 2,
    "monthly_volume_vintages": 2,
}


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_expected_shuffle_count_and_no_unscalable_operators(
    large, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](large, small_dir))
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_reloads_are_deduplicated_before_shuffle_and_id_column_is_pruned(
    large, small_dir, plan_of
):
    plan = plan_of(QUERIES["mart_latest_loads"](large, small_dir))
    assert len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)) == 2
    assert "id:string" not in plan


def test_bodies_are_parsed_once_and_validated_without_shuffle(
    large, small_dir, plan_of
):
    plan = plan_of(
        extract_accepted_rows(
            parse_responses(read_table(large, small_dir, "feed_responses"))
        )
    )
    assert plan.count("parseJson") == 1
    assert not re.search("Python|Exchange", plan)


def test_date_range_filters_are_pushed_down(large, small_dir, plan_of):
    pushdown_pattern = r"PushedFilters: \[[^]]*GreaterThanOrEqual\(gas_day"
    assert (
        len(
            re.findall(
                pushdown_pattern,
                plan_of(QUERIES["raw_range_extract"](large, small_dir)),
            )
        )
        == 2
    )
    series_df = QUERIES["daily_price_volume"](
        large, small_dir, first_day=date(2025, 1, 1)
    )
    assert re.search(pushdown_pattern, plan_of(series_df))
