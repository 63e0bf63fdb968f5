"""Cluster markets by their weekly volume profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    get,
    sort_array,
    struct,
    weekday,
)

from gasday.feeds import VOLUME
from gasday.functions.basics import total
from gasday.functions.numbers import positive_or_null
from gasday.models.kmeans import cluster
from gasday.session import materialize

WEEKDAYS = range(7)


def compute_weekly_profiles(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute each market's median volume per weekday, Monday first, normalized to sum to 1.

    Markets with fewer than `min_days` positive volumes on any weekday are excluded. Shares are
    rounded so that markets differing only in scale get identical profiles.
    """
    medians = [get("medians", day)["median"] for day in WEEKDAYS]
    shares = [F.round(median / total(medians), 14) for median in medians]
    return (
        daily.filter(col(VOLUME) > 0)
        .select(
            "market_id",
            weekday("gas_day").alias("weekday"),
            positive_or_null(VOLUME).alias(VOLUME),
        )
        .repartition("market_id")
        .groupBy("market_id", "weekday")
        .agg(F.median(VOLUME).alias("median"), count("*").alias("days"))
        .filter(col("days") >= min_days)
        .groupBy("market_id")
        .agg(sort_array(collect_list(struct("weekday", "median"))).alias("medians"))
        .filter(array_size("medians") == len(WEEKDAYS))
        .select("market_id", array(*shares).alias("profile"))
    )


def cluster_markets(daily: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each profiled market's weekend share, cluster and distance to the cluster mean."""
    weekend_share = get("profile", 5) + get("profile", 6)
    return cluster(
        materialize(compute_weekly_profiles(daily)), "profile", len(WEEKDAYS), clusters
    ).select(
        "market_id", weekend_share.alias("weekend_share"), "cluster_no", "distance"
    )
