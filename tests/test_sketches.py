"""Tests that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from gasday.plans import reporting, sql
from gasday.reports.sketches import find_reload_heavy_hitters
from tests.support import collect_records, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(estimates, exact_rows, *keys):
    exact_rows = {tuple(row[key] for key in keys): row for row in exact_rows}
    assert len(estimates) == len(exact_rows) > 0
    return [(row, exact_rows.pop(tuple(row[key] for key in keys))) for row in estimates]


def assert_is_quantile(estimate, sorted_values, quantile, rank_error):
    min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9)
    tolerance = rank_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_price_bands(spark, data_dir):
    exact_rows = run_sql(data_dir, sql.load_statement("yardsticks/approx_price_bands"))
    estimates = collect_records(reporting.approx_price_bands(spark, data_dir))
    for row, expected in pair_estimates_with_exact(
        estimates, exact_rows, "area", "month"
    ):
        assert row["price_count"] == len(expected["prices"])
        for percentile in (5, 50, 95):
            assert_is_quantile(
                row[f"p{percentile:02}"], expected["prices"], percentile / 100, 0.001
            )


def test_settling_time(spark, data_dir):
    exact_rows = run_sql(
        data_dir, sql.load_statement("yardsticks/approx_settling_time")
    )
    estimates = collect_records(reporting.approx_settling_time(spark, data_dir))
    for row, expected in pair_estimates_with_exact(
        estimates, exact_rows, "feed", "month"
    ):
        assert row["day_count"] == len(expected["hours"])
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}_hours"], expected["hours"], percentile / 100, 0.001
            )


def test_reload_ratio(spark, data_dir):
    exact_rows = run_sql(data_dir, sql.load_statement("yardsticks/approx_reload_ratio"))
    estimates = collect_records(reporting.approx_reload_ratio(spark, data_dir))
    for row, expected in pair_estimates_with_exact(
        estimates, exact_rows, "feed", "load_month"
    ):
        assert row["row_count"] == expected["total"]
        assert row["distinct_days"] == pytest.approx(expected["days"], rel=0.03, abs=1)
        assert row["rows_per_day"] == row["row_count"] / row["distinct_days"]


def test_reload_heavy_hitters(spark, data_dir):
    exact_rows = run_sql(
        data_dir, sql.load_statement("yardsticks/approx_heavy_reloaders")
    )
    estimates = collect_records(reporting.approx_heavy_reloaders(spark, data_dir))
    for row, expected in pair_estimates_with_exact(
        estimates, exact_rows, "feed", "load_month", "market_id"
    ):
        assert (row["month_rows"], row["estimated_rows"]) == (
            expected["total"],
            expected["own"],
        )


def test_reload_heavy_hitters_when_market_count_exceeds_sketch_capacity(spark):
    market_id_expr = "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS market_id"
    history_df = spark.range(300_000).selectExpr(
        "'prices' AS feed", "now() AS created_dt", market_id_expr
    )
    (row,) = collect_records(find_reload_heavy_hitters(history_df))
    assert row["market_id"] == -1 and row["estimated_rows"] == pytest.approx(
        6_000, abs=300
    )
