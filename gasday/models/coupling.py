"""Find groups of markets within a hub whose price returns are correlated."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from gasday.feeds import LIRA
from gasday.functions.numbers import positive_or_null
from gasday.operators.components import find_connected_components
from gasday.operators.series import log_return
from gasday.operators.skew import broadcast_if_small
from gasday.session import materialize, register_module_by_value

register_module_by_value(__name__)

TILE_KEY = ["hub_id", "low_block", "high_block"]
# Variance below this fraction of the mean square is floating-point error on constant returns.
_VARIANCE_EPSILON = 1e-12


def find_coupled_groups(
    daily: DataFrame,
    markets: DataFrame,
    price_col: str = LIRA,
    min_correlation: float = 0.8,
    min_common_days: int = 20,
    block_markets: int = 500,
) -> DataFrame:
    """Return the link count and connected component of each market in `markets`.

    Two markets in a hub are linked if their daily log returns correlate on their common dates.
    Market pairs are never materialized as rows. Each hub is split into blocks of about
    `block_markets` markets. A task compares one pair of blocks (a tile) by matrix multiplication
    and returns one row per linked market, with its link count and local component. The local
    components are then merged across tasks.
    """
    tiles = _assign_tiles(
        _build_return_series(daily, markets, price_col, min_common_days), block_markets
    )
    tile_links = materialize(
        tiles.groupBy(*TILE_KEY).applyInPandas(
            lambda tile: _link_tile(tile, min_correlation, min_common_days),
            "market_id bigint, links bigint, root bigint",
        )
    )
    market_links = tile_links.groupBy("market_id").agg(
        F.sum("links").alias("links"), F.min("root").alias("node")
    )
    root_edges = (
        tile_links.join(market_links, "market_id")
        .where(F.col("root") != F.col("node"))
        .select(F.col("root").alias("node"), F.col("node").alias("lower"))
    )
    members = market_links.join(
        find_connected_components(root_edges), "node", "left"
    ).select("market_id", "links", coalesce("lower", "node").alias("group_id"))
    with_sizes = members.join(
        broadcast_if_small(members.groupBy("group_id").count()), "group_id"
    )
    return markets.join(with_sizes, "market_id", "left").select(
        "market_id",
        zeroifnull("links").alias("link_count"),
        coalesce("group_id", "market_id").alias("group_id"),
        coalesce("count", lit(1)).alias("group_size"),
    )


def _build_return_series(
    daily: DataFrame, markets: DataFrame, price_col: str, min_days: int
) -> DataFrame:
    """Collect `days` and `returns` for each market with a hub and at least `min_days` returns."""
    return (
        daily.withColumn("return", log_return(positive_or_null(price_col)))
        .where(isnotnull("return"))
        .groupBy("market_id")
        .agg(
            collect_list(struct(unix_date("gas_day").alias("day"), "return")).alias(
                "rows"
            )
        )
        .where(array_size("rows") >= min_days)
        .select(
            "market_id",
            F.col("rows.day").alias("days"),
            F.col("rows.return").alias("returns"),
        )
        .join(markets.select("market_id", "hub_id").dropna(), "market_id")
    )


def _assign_tiles(series: DataFrame, block_markets: int) -> DataFrame:
    """Hash each series into a block of its hub and replicate it to every tile with that block."""
    series = materialize(series)
    hubs = series.groupBy("hub_id").agg(
        ceil(count("*") / block_markets).alias("blocks")
    )
    return (
        series.join(broadcast_if_small(hubs), "hub_id")
        .withColumn("block", pmod(xxhash64("market_id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        # The join's partitioning would otherwise leave all of a hub's tiles in one task.
        .repartition(*TILE_KEY)
    )


def _link_tile(
    tile: pd.DataFrame, min_correlation: float, min_days: int
) -> pd.DataFrame:
    tile = tile.sort_values("market_id")
    unique_days, col_idx = np.unique(
        np.concatenate(tile["days"].tolist()), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(tile)), tile["days"].map(len))
    returns, mask = np.zeros((2, len(tile), len(unique_days)))
    returns[row_idx, col_idx], mask[row_idx, col_idx] = (
        np.concatenate(tile["returns"].tolist()),
        1,
    )

    low, high = (
        np.flatnonzero(tile["block"] == tile[col])
        for col in ("low_block", "high_block")
    )
    common_days, correlation = _correlate(
        returns[low], mask[low], returns[high], mask[high]
    )
    is_link = (common_days >= min_days) & (correlation >= min_correlation)
    left, right = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(low, high) else is_link
    )
    left, right = low[left], high[right]

    ids = tile["market_id"].to_numpy()
    link_counts = np.bincount(np.concatenate([left, right]), minlength=len(ids))
    roots = ids[_find_component_roots(len(ids), left, right)]
    return pd.DataFrame({"market_id": ids, "links": link_counts, "root": roots})[
        link_counts > 0
    ]


def _correlate(
    x: np.ndarray, mask_x: np.ndarray, y: np.ndarray, mask_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise common-day counts and Pearson correlations for the rows of `x` and `y`.

    The correlation is NaN if either row is constant. Missing days are zero-filled, so multiplying
    by the other side's mask sums over common days only.
    """
    n = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    squares_x = n * (x**2 @ mask_y.T)
    squares_y = n * (mask_x @ (y**2).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    has_variance = (scaled_var_x > _VARIANCE_EPSILON * squares_x) & (
        scaled_var_y > _VARIANCE_EPSILON * squares_y
    )
    denominator = np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, np.nan))
    return n, (n * (x @ y.T) - sum_x * sum_y) / denominator


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    labels = np.arange(num_nodes)
    while True:
        merged = labels.copy()
        endpoint_labels = (labels[left], labels[right])
        np.minimum.at(
            merged, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        merged = merged[merged]
        if np.array_equal(merged, labels):
            return labels
        labels = merged
