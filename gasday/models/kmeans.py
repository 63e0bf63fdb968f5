"""Multi-start k-means clustering.

A single initialization often converges to a poor local optimum, so many are run and the best is
kept. All starts share each pass over the data: a pass is one aggregation by start and cluster over
all points, and only the centroids are collected to the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    log,
    max_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from gasday.session import materialize, register_module_by_value

register_module_by_value(__name__)

NUM_STARTS = 40
MAX_PASSES = 100
# A start has converged when a pass reduces its sum of squares by less than this fraction.
TOLERANCE = 1e-3


def cluster(
    df: DataFrame,
    point_col: str,
    dimensions: int,
    clusters: int,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add `cluster_no` and the `distance` from the array in `point_col` to its cluster mean.

    No cluster is empty. With fewer distinct points than `clusters`, each forms its own cluster.
    Emits a `RuntimeWarning` if any start has not converged after `max_passes`.
    """
    points = materialize(df.groupBy(col(point_col).alias("point")).count())
    if not (clusters := min(clusters, points.count())):
        return df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    centroids = np.array(
        sorted(
            _run_lloyd(points, _init_centroids(points, clusters), max_passes).tolist()
        )
    )

    assigned_df = df.withColumn("cluster_no", _nearest_centroid(point_col, centroids))
    mean = array(*(avg(get(point_col, axis)) for axis in range(dimensions)))
    means = [
        vector
        for _, vector in sorted(assigned_df.groupBy("cluster_no").agg(mean).collect())
    ]
    sq_dist = get(
        _squared_distances(point_col, _array_literal(means)), col("cluster_no")
    )
    return assigned_df.withColumn("distance", sqrt(sq_dist))


def _array_literal(values: list) -> Column:
    """Build a nested array literal of doubles in one call instead of one per element."""

    def to_sql(value: list | float) -> str:
        if isinstance(value, list):
            return f"array({', '.join(map(to_sql, value))})"
        return f"{value!r}D"

    return expr(to_sql(values))


def _squared_distances(point_col: str, centroids: Column) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        diffs = zip_with(point_col, centroid, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(centroids, squared_distance_to)


def _nearest_centroid(point_col: str, centroids: np.ndarray) -> Column:
    sq_dists = _squared_distances(point_col, _array_literal(centroids.tolist()))
    return array_min(transform(sq_dists, lambda x, i: struct(x, i.alias("place"))))[
        "place"
    ]


def _init_centroids(points: DataFrame, clusters: int) -> np.ndarray:
    """Sample k-means++ centroids for all starts, weighted by squared distance to those chosen.

    Each draw selects the point with the highest ratio of weight to an exponential variate. The
    variate is derived from a hash, so sampling is deterministic.
    """
    uniform = (
        shiftrightunsigned(xxhash64("point", "start", "centres"), 12) + 0.5
    ) / 2**52
    centroids: list[list[list[float]]] = [[] for _ in range(NUM_STARTS)]
    for _ in range(clusters):
        starts = posexplode(
            _array_literal(centroids).cast("array<array<array<double>>>")
        )
        sq_dist = coalesce(
            array_min(_squared_distances("point", col("centres"))), lit(1.0)
        )
        sample = max_by("point", col("count") * sq_dist / -log(uniform))
        samples = (
            points.select("*", starts.alias("start", "centres"))
            .groupBy("start")
            .agg(sample)
        )
        for start, centroid in samples.collect():
            centroids[start].append(centroid)
    return np.array(centroids)


def _run_lloyd(points: DataFrame, seeds: np.ndarray, max_passes: int) -> np.ndarray:
    """Run Lloyd's algorithm from every start and return the lowest-cost centroids.

    A start stops early if its next update would leave a cluster empty.
    """
    fitted = seeds.copy()
    costs = np.full(len(seeds), np.inf)
    active = dict(enumerate(seeds))
    for _ in range(max_passes):
        for start, totals in _aggregate_clusters(points, active).items():
            centroids = active.pop(start)
            cost = totals[:, 1].sum()
            if totals[:, 0].all():
                if 0 < cost < (1 - TOLERANCE) * costs[start]:
                    active[start] = totals[:, 2:] / totals[:, :1]
                fitted[start], costs[start] = centroids, cost
        if not active:
            break
    else:
        message = (
            f"{len(active)} k-means starts had not settled after {max_passes} passes"
        )
        warnings.warn(message, RuntimeWarning, stacklevel=3)
    return fitted[costs.argmin()]


def _aggregate_clusters(
    points: DataFrame, starts: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return the size, sum of squared distances and coordinate sums per start and cluster."""
    clusters, dimensions = next(iter(starts.values())).shape
    sum_cols = ["size", "cost", *(f"axis_{axis}" for axis in range(dimensions))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(starts), clusters, len(sum_cols)))
        for batch in batches:
            coords = batch["point"].flatten().to_numpy().reshape(-1, dimensions)
            for acc, centroids in zip(totals, starts.values()):
                sq_dists = ((coords[:, None] - centroids) ** 2).sum(axis=2)
                weights = (
                    np.eye(clusters)[sq_dists.argmin(axis=1)].T
                    * batch["count"].to_numpy()
                )
                acc += weights @ np.column_stack(
                    [np.ones(len(coords)), sq_dists.min(axis=1), coords]
                )
        stats = totals.reshape(-1, len(sum_cols))
        yield pa.record_batch([np.arange(len(stats)), *stats.T], ["cell", *sum_cols])

    partial_sums = points.mapInArrow(
        aggregate_partition,
        ", ".join(["cell long", *(f"{s} double" for s in sum_cols)]),
    )
    stats = np.array(sorted(partial_sums.groupBy("cell").sum(*sum_cols).collect()))
    return dict(zip(starts, stats[:, 1:].reshape(len(starts), clusters, -1)))
