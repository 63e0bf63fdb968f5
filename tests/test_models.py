"""Tests that models beat baselines on held-out days, avoid leakage and detect injected patterns."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofmonth, lit, log, median, when

from gasday.feeds import DOLLAR, EURO, LIRA, VOLUME
from gasday.models.anomalies import score_days
from gasday.models.corrections import correction_risk
from gasday.models.kmeans import cluster
from gasday.models.prices import forecast_prices
from gasday.models.profiles import cluster_markets
from gasday.models.regimes import detect_price_regimes
from gasday.models.volumes import forecast_volumes, impute_volumes
from gasday.plans import modelling, sql
from gasday.sources.data_folder import read_daily, read_table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    after_load,
    mart_row,
    price_row,
    collect_records,
    run_sql,
    values,
)

CUTOFF_DATE = date(2025, 2, 1)
PREDICTIVE_MODELS = [
    "price_forecast",
    "volume_forecast",
    "missing_volume_imputation",
    "correction_risk",
]


def day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


def mean_absolute_log_error(df, prediction_col):
    return df.agg(avg(F.abs(log(col(prediction_col) / col("actual"))))).first()[0]


def assert_same_predictions(before_df, after_df, prediction_col):
    expected = collect_records(before_df.select("market_id", "gas_day", prediction_col))
    assert expected
    assert_same_rows(
        collect_records(after_df.select("market_id", "gas_day", prediction_col)),
        expected,
    )


@pytest.mark.parametrize("name", PREDICTIVE_MODELS)
def test_expected_rows_have_positive_finite_predictions(spark, awkward_dir, name):
    actual = collect_records(getattr(modelling, name)(spark, awkward_dir))
    assert actual and all(0 < row.popitem()[1] < math.inf for row in actual)
    assert_same_rows(
        actual, run_sql(awkward_dir, sql.load_statement(f"yardsticks/{name}"))
    )


def test_price_forecast_beats_last_price_baseline_without_lookahead(spark, sample_dir):
    daily_df = read_daily(spark, sample_dir)
    forecasts_df = forecast_prices(daily_df, CUTOFF_DATE)
    errors = [
        F.abs(col(name) / col("price") - 1) for name in ("forecast", "last_price")
    ]
    model_error, naive_error = forecasts_df.agg(*map(median, errors)).first()
    assert model_error < 0.95 * naive_error

    as_of_date = CUTOFF_DATE + timedelta(days=5)
    perturbed_price = col(LIRA) * when(col("gas_day") >= as_of_date, 1.1).otherwise(1)
    perturbed_df = forecast_prices(
        daily_df.withColumn(LIRA, perturbed_price), CUTOFF_DATE
    )
    as_of_filter = col("gas_day") <= as_of_date
    assert_same_predictions(
        forecasts_df.where(as_of_filter), perturbed_df.where(as_of_filter), "forecast"
    )


def test_price_forecast_falls_back_to_last_price_without_training_data(spark):
    daily_df = make_df(
        spark, "mart_rows", [mart_row("2025-02-01", 4), mart_row("2025-02-02", 5)]
    )
    assert values(forecast_prices(daily_df, CUTOFF_DATE), "forecast") == [
        pytest.approx(4)
    ]


def test_volume_forecast_beats_recent_mean_baseline_without_lookahead(
    spark, sample_dir
):
    daily_df = read_daily(spark, sample_dir)
    forecasts_df = forecast_volumes(daily_df, CUTOFF_DATE)
    assert mean_absolute_log_error(
        forecasts_df, "forecast"
    ) < 0.5 * mean_absolute_log_error(forecasts_df, "baseline")
    train_only_forecasts_df = forecast_volumes(
        daily_df.where(col("gas_day") < CUTOFF_DATE), CUTOFF_DATE
    )
    assert_same_predictions(forecasts_df, train_only_forecasts_df, "forecast")


def test_imputation_beats_mean_baseline_without_leaking_masked_volumes(
    spark, sample_dir
):
    daily_df = read_daily(spark, sample_dir)
    holdout_mask = dayofmonth("gas_day").isin(7, 17, 27)
    estimates_df = impute_volumes(daily_df, holdout_mask)
    assert mean_absolute_log_error(
        estimates_df, "estimate"
    ) < 0.5 * mean_absolute_log_error(estimates_df, "baseline")
    perturbed_df = daily_df.withColumn(
        VOLUME, col(VOLUME) * when(holdout_mask, 3.0).otherwise(1)
    )
    assert_same_predictions(
        estimates_df, impute_volumes(perturbed_df, holdout_mask), "estimate"
    )


def test_correction_risk_ranks_corrected_days_higher_without_lookahead(
    spark, sample_dir
):
    prices_df = read_table(spark, sample_dir, "raw_prices")
    cutoff = date(2025, 1, 15)
    risks_df = correction_risk(prices_df, cutoff)
    risks_pdf = pd.DataFrame(collect_records(risks_df))
    num_positives = risks_pdf["corrected"].sum()
    num_negatives = (~risks_pdf["corrected"]).sum()
    roc_auc = (
        risks_pdf["risk"].rank()[risks_pdf["corrected"]].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc > 0.65 and risks_pdf["risk"].between(0, 1).all()

    reloads_df = prices_df.withColumns(
        {"created_dt": lit(at("2030-01-01")), LIRA: -col(LIRA)}
    )
    scored_keys_df = risks_df.select("market_id", "gas_day")
    perturbed_df = correction_risk(prices_df.unionByName(reloads_df), cutoff).join(
        scored_keys_df, scored_keys_df.columns
    )
    assert_same_predictions(risks_df, perturbed_df, "risk")


def test_null_price_has_higher_correction_risk_without_training_data(spark):
    first_loads = [price_row("2025-02-02", None), price_row("2025-02-03", 5)]
    reloads = [price_row(row["gas_day"], 5, after_load(days=1)) for row in first_loads]
    risks_df = correction_risk(
        make_df(spark, "raw_prices", first_loads + reloads), CUTOFF_DATE
    )
    (_, unchanged_risk), (_, corrected_risk) = values(risks_df, "corrected", "risk")
    assert 0 < unchanged_risk < corrected_risk < 1


def test_market_clusters_match_brute_force_optimum(spark):
    rng = random.Random(3)
    weekday_volumes = np.array(
        [[rng.randint(1, 60) for _ in range(7)] for _ in range(8)]
    )
    # Four scaled weeks whose median equals the base week, plus a market with zero Sunday volume.
    rows = [
        mart_row(day(7 * week + weekday), 1, int(volumes[weekday]) * factor, market)
        for market, volumes in enumerate(weekday_volumes)
        for week, factor in enumerate([0.25, 0.5, 1.5, 100])
        for weekday in range(7)
    ] + [mart_row(day(offset), 1, int(offset % 7 < 6), 99) for offset in range(28)]
    clusters_df = cluster_markets(make_df(spark, "mart_rows", rows))
    clusters_pdf = pd.DataFrame(collect_records(clusters_df.sort("market_id")))
    profiles = weekday_volumes / weekday_volumes.sum(axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        same_cluster = np.equal.outer(labels, labels)
        return np.linalg.norm(
            profiles
            - same_cluster @ profiles / same_cluster.sum(axis=1, keepdims=True),
            axis=1,
        )

    assignments = ((0, *rest) for rest in itertools.product(range(4), repeat=7))
    min_inertia = min(
        (compute_centroid_distances(labels) ** 2).sum() for labels in assignments
    )
    assert set(clusters_pdf["cluster_no"]) == {0, 1, 2, 3}
    assert np.allclose(clusters_pdf["weekend_share"], profiles[:, 5:].sum(axis=1))
    assert np.allclose(
        clusters_pdf["distance"],
        compute_centroid_distances(clusters_pdf["cluster_no"].tolist()),
    )
    assert (clusters_pdf["distance"] ** 2).sum() == pytest.approx(min_inertia)


def test_market_clustering_is_scale_invariant(spark):
    rows = [
        mart_row(day(offset), 1, scale * (1 + slope * (offset % 7)), market)
        for market, (scale, slope) in enumerate(
            [(1, 0), (3, 0), (1, 1), (7, 1), (11, 1)]
        )
        for offset in range(21)
    ]
    assignments = values(
        cluster_markets(make_df(spark, "mart_rows", rows)), "market_id", "cluster_no"
    )
    assert [cluster_no for _, cluster_no in assignments] == [1, 1, 0, 0, 0]


def test_kmeans_finds_small_distant_cluster_in_large_dataset(spark):
    centres = [(0, 0)] * 1500 + [(10, 0)] * 1000 + [(0, 10)] * 500 + [(500, 500)] * 3
    points = np.random.default_rng(0).normal(centres).tolist()
    points_df = spark.createDataFrame([(point,) for point in points], ["point"])
    clusters_df = cluster(points_df, "point", dimensions=2, clusters=4)
    assert values(clusters_df.groupBy("cluster_no").count(), "count") == [
        3,
        500,
        1000,
        1500,
    ]


def test_kmeans_on_overlapping_clusters_is_near_optimal_or_warns_of_non_convergence(
    spark,
):
    points = np.random.default_rng(0).random((10_000, 2)).tolist()
    points_df = spark.createDataFrame([(point,) for point in points], ["point"])
    distances = np.array(
        values(cluster(points_df, "point", dimensions=2, clusters=4), "distance")
    )
    # The optimal clusters are the unit square's quadrants, with a mean squared distance of 1/24.
    assert (distances**2).mean() < 1.05 / 24
    with pytest.warns(RuntimeWarning, match="not settled after 2 passes"):
        cluster(points_df, "point", dimensions=2, clusters=4, max_passes=2)


def test_injected_anomalies_rank_first_and_hub_wide_moves_score_low(spark):
    rng, rows = random.Random(0), []
    # Day offset -> (column to scale in the first market, scale factor, expected main signal).
    anomalies = {
        20: (LIRA, 1.08, "lira_per_usd"),
        40: (VOLUME, 10, "volume"),
        60: (EURO, 1.1, "usd_per_eur"),
        70: (LIRA, 0, "price"),
    }
    for offset in range(90):
        hub_move = 0.08 if offset == 30 else rng.gauss(0, 0.01)
        for market in range(6):
            lira = 1000 * math.exp(hub_move + rng.gauss(0, 0.002))
            volume = (30 if offset % 7 > 4 else 100) * rng.uniform(0.95, 1.05)
            amounts = {LIRA: lira, EURO: lira / 40, DOLLAR: lira / 35, VOLUME: volume}
            if market == 0 and offset in anomalies:
                column, factor, _ = anomalies[offset]
                amounts[column] *= factor
            rounded = {column: round(amount, 4) for column, amount in amounts.items()}
            rows.append(mart_row(day(offset), None, market=market) | rounded)
    markets_df = make_df(
        spark, "markets", [{"market_id": market, "hub_id": 1} for market in range(5)]
    )
    scores_df = score_days(
        make_df(spark, "mart_rows", [*rows, mart_row(day(0), 1, market=9)]), markets_df
    )
    scores_pdf = pd.DataFrame(collect_records(scores_df))

    assert len(scores_pdf) == len(rows)
    top_ranked_pdf = scores_pdf[
        (scores_pdf["market_id"] == 0) & (scores_pdf["day_rank"] <= len(anomalies))
    ]
    assert dict(zip(top_ranked_pdf["gas_day"], top_ranked_pdf["main_signal"])) == {
        day(offset): signal for offset, (_, _, signal) in anomalies.items()
    }
    hub_move_scores = scores_pdf[scores_pdf["gas_day"] == day(30)].set_index(
        "market_id"
    )["score"]
    assert hub_move_scores[5] > 5 > hub_move_scores.drop(5).max()


def test_regimes_start_at_injected_change_points_and_ignore_outliers(spark):
    rng = random.Random(0)
    regime_params = [(100, 0.005)] * 60 + [(130, 0.005)] * 60 + [(130, 0.05)] * 60
    shifting_prices = [
        level * math.exp(rng.gauss(0, volatility))
        for level, volatility in regime_params
    ]
    stationary_prices = [100 * math.exp(rng.gauss(0, 0.01)) for _ in range(180)]
    stationary_prices[50], stationary_prices[90] = 1000, 0
    rows = [
        mart_row(day(offset), round(price, 4), market=market)
        for market, prices in enumerate(
            [shifting_prices, stationary_prices, [5] * 40, [5]]
        )
        for offset, price in enumerate(prices)
    ]
    regimes = collect_records(
        detect_price_regimes(make_df(spark, "mart_rows", rows)).sort(
            "market_id", "regime_no"
        )
    )

    assert [row["market_id"] for row in regimes] == [0, 0, 0, 1, 2, 3]
    assert [row["day_count"] for row in regimes[3:]] == [179, 40, 1]
    assert regimes[1]["start_day"] == day(60)
    assert regimes[1]["level_change_pct"] == pytest.approx(30, abs=1)
    assert (
        abs(regimes[2]["start_day"] - day(120)).days <= 3
        and regimes[2]["volatility_ratio"] > 5
    )


def test_regimes_cover_every_positive_price_and_scores_are_finite(spark, awkward_dir):
    regimes_df = modelling.price_regime_changes(spark, awkward_dir)
    positive_prices_df = read_daily(spark, awkward_dir).where(col(LIRA) > 0)
    assert sum(values(regimes_df, "day_count")) == positive_prices_df.count()
    scores = values(modelling.unusual_day_scores(spark, awkward_dir), "score")
    assert scores and all(map(math.isfinite, scores))
