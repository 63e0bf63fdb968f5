"""Near-duplicate embedding detection by collision counting, based on Huang et al.'s query-aware LSH.

Unit vectors are projected onto many random directions. In each projection, a vector *collides*
with those in a window centred on it. Similar vectors collide in most projections and others in
few, so cosine similarity is computed only for pairs that reach a calibrated collision count.

To keep comparisons local to a Spark task, random hyperplanes partition each large group into
*cells* by the sign of the projection. A vector just above a hyperplane is also replicated to the
cell below it. A cell stays oversized if it holds many near-duplicates. Those within half the link
distance of its centroid form a dense *core*: they all link to each other, so they are counted
instead of compared. The rest are compared in *tiles* of bounded size. Tasks return link counts
and a spanning forest, never the full list of pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gasday.functions.basics import let
from gasday.llm.arrays import Batches, flatten_list_array
from gasday.llm.frames import StagingStore, work_tables
from gasday.operators.components import find_connected_components
from gasday.operators.skew import broadcast_if_small
from gasday.session import materialize

TILE_VECTORS = 1_000
MAX_SPLITS = 40
# Collision window half-width, in standard deviations of a threshold pair's projected difference.
WINDOW = 1.6
_GROUP_KEY = ["label", "dimensions"]
_CELL_KEY = [*_GROUP_KEY, "cell"]


@dataclass(frozen=True)
class Calibration:
    """LSH parameters that achieve the target recall for pairs at the similarity threshold.

    The false-negative budget is split evenly between collision counting and cell partitioning.
    """

    threshold: float
    recall: float
    lines: int
    seed: int

    @property
    def radius(self) -> float:
        """Euclidean distance at the threshold, also the projected difference's standard deviation."""
        return math.sqrt(2 - 2 * self.threshold)

    def least_collisions(self) -> int:
        """Return the highest collision cutoff that meets the target recall under a binomial model."""
        p_hit = 2 * NormalDist().cdf(WINDOW) - 1
        p_miss = 0.0
        for k in range(self.lines):
            p_miss += (
                math.comb(self.lines, k) * p_hit**k * (1 - p_hit) ** (self.lines - k)
            )
            if p_miss > (1 - self.recall) / 2:
                return k
        return self.lines

    def reach(self, num_splits: int) -> float:
        """Return the margin above a hyperplane within which vectors are replicated below it."""
        normal, z_score = NormalDist(), 0.0
        while True:
            tail_loss = normal.pdf(z_score) - z_score * normal.cdf(-z_score)
            if (
                num_splits * 2 * normal.pdf(0) * self.radius * tail_loss
                <= (1 - self.recall) / 2
            ):
                return z_score * self.radius
            z_score += 0.05

    def directions(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the random directions for collision counting and for partitioning, one per row."""
        matrix = np.random.default_rng(self.seed).normal(
            size=(self.lines + MAX_SPLITS, dimensions)
        )
        return matrix[: self.lines], matrix[self.lines :]


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    num_projections: int = 40,
    seed: int = 0,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return the near-duplicate link count and connected component of each `vec_id`.

    The input has columns `vec_id`, `embedding` and `label`. Vectors with the same label and
    dimension link if their double-precision cosine similarity is at least `threshold`. There are
    no false positives. A pair at the threshold is found with probability `recall`, closer pairs
    with higher probability, and exact duplicates always. The result has `n_links`, `component_id`
    (the smallest id in the component) and `kept` (true for the vector with that id).

    A vector has no links if its label is null, or if it is null, empty, zero or has a null or
    non-finite element. Valid rows are deduplicated by id, keeping the first by label and embedding.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < num_projections < 256):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and lines below 256"
        )
    calibration = Calibration(threshold, recall, num_projections, seed)
    input_df = embeddings.filter(isnotnull("vec_id")).select(
        col("vec_id").cast("long"), "label", "embedding"
    )
    with work_tables(embeddings.sparkSession) as store:
        valid_df = store(_get_valid_embeddings(input_df))
        distinct_df = store(
            valid_df.groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
            .withColumn("dimensions", size("embedding"))
        )
        cells = store(_assign_cells(distinct_df, calibration, tile_vectors))
        cores = store(_find_dense_cores(cells, calibration, tile_vectors, store))
        cells = cells.join(
            cores.select("node", col("lower").alias("core")), "node", "left"
        )
        edges = store(_link_tiles(_assign_tile_pairs(cells, tile_vectors), calibration))
        edges = edges.unionByName(cores)

        degrees = edges.groupBy("node").agg(F.sum("linked").alias("linked"))
        components = find_connected_components(
            edges.filter(col("node") != col("lower"))
        )
        nodes = store(
            distinct_df.join(degrees, "node", "left").join(components, "node", "left")
        )
        linked_df = valid_df.join(
            nodes.filter("copies > 1 OR linked > 0"), ["label", "embedding"]
        )
        n_links = coalesce("linked", lit(0)) + coalesce("copies", lit(1)) - 1
        component = coalesce("lower", "node", "vec_id")
        all_ids = input_df.select("vec_id").distinct().join(linked_df, "vec_id", "left")
        result = all_ids.select(
            "vec_id", n_links.alias("n_links"), component.alias("component_id")
        )
        return materialize(
            result.withColumn("kept", col("vec_id") == col("component_id"))
        )


def _get_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = df.filter(isnotnull("label") & is_finite & is_nonzero)
    deduped_df = valid_df.groupBy("vec_id").agg(
        F.min(struct("label", "embedding")).alias("first")
    )
    return deduped_df.select("vec_id", "first.*")


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = flatten_list_array(column)[0].astype(float).reshape(len(column), -1)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_cells(
    distinct_df: DataFrame, calibration: Calibration, tile_vectors: int
) -> DataFrame:
    """Assign each vector to its `home` cell and any replica cells. Cell ids have a bit per split."""

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            shapes = pa.table(batch).group_by(["dimensions", "cuts"]).aggregate([])
            for dimensions, num_splits in zip(*shapes.to_pydict().values()):
                subset = batch.filter(
                    (pc.field("dimensions") == dimensions)
                    & (pc.field("cuts") == num_splits)
                )
                hyperplanes = calibration.directions(dimensions)[1][:num_splits]
                projections = _to_unit_vectors(subset["embedding"]) @ hyperplanes.T
                in_margin = (projections >= 0) & (
                    projections <= calibration.reach(num_splits)
                )
                home_cells = (projections >= 0) @ (1 << np.arange(num_splits))
                rows = np.arange(subset.num_rows)
                cells = home_cells
                for split in range(num_splits):
                    needs_replica = in_margin[rows, split]
                    rows = np.concatenate([rows, rows[needs_replica]])
                    cells = np.concatenate([cells, cells[needs_replica] ^ (1 << split)])
                subset = subset.append_column("home", pa.array(home_cells))
                for offset in range(0, len(rows), subset.num_rows):
                    chunk = slice(offset, offset + subset.num_rows)
                    yield subset.take(rows[chunk]).append_column(
                        "cell", pa.array(cells[chunk])
                    )

    # Including replicas, each side of a split holds about 60% of the vectors.
    num_splits = ceil(log(col("count") / tile_vectors) / -math.log(0.6))
    num_splits = least(greatest(num_splits, lit(0)), lit(MAX_SPLITS)).alias("cuts")
    group_splits = (
        distinct_df.groupBy(*_GROUP_KEY).count().select(*_GROUP_KEY, num_splits)
    )
    joined_df = distinct_df.join(broadcast_if_small(group_splits), _GROUP_KEY)
    output_template = joined_df.selectExpr("*", "0L AS home", "0L AS cell")
    return joined_df.mapInArrow(assign_batches, output_template.schema).drop("cuts")


def _find_dense_cores(
    cells: DataFrame, calibration: Calibration, tile_vectors: int, store: StagingStore
) -> DataFrame:
    """Return each core `node`, its in-core link count (`linked`) and the core's smallest node id.

    A vector near the centroids of several oversized cells is assigned to the largest cell's core.
    """
    oversized = cells.groupBy(*_CELL_KEY).count().filter(col("count") > tile_vectors)
    members = cells.join(broadcast_if_small(oversized), _CELL_KEY)
    members = members.withColumn(
        "unit", _l2_normalize(col("embedding").cast("array<double>"))
    )
    by_dimension = members.select(*_CELL_KEY, posexplode("unit")).groupBy(
        *_CELL_KEY, "pos"
    )
    sums_by_cell = by_dimension.agg(F.sum("col").alias("total")).groupBy(*_CELL_KEY)
    centroid = _l2_normalize(sort_array(collect_list(struct("pos", "total")))["total"])
    distance = _l2_norm(zip_with("unit", "centre", lambda value, other: value - other))
    core_members = store(
        members.join(store(sums_by_cell.agg(centroid.alias("centre"))), _CELL_KEY)
        .filter(distance < calibration.radius / 2 - 1e-9)
        .groupBy(*_GROUP_KEY, "node", "copies")
        .agg(F.max(struct("count", "cell"))["cell"].alias("cell"))
    )
    cores = core_members.groupBy(*_CELL_KEY).agg(
        F.sum("copies").alias("size"), F.min("node").alias("lower")
    )
    joined_df = core_members.join(broadcast_if_small(cores), _CELL_KEY)
    return joined_df.select(
        "node", (col("size") - col("copies")).alias("linked"), "lower"
    )


def _l2_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def _l2_normalize(vector: Column) -> Column:
    return let(
        _l2_norm(vector), lambda norm: transform(vector, lambda x: try_divide(x, norm))
    )


def _assign_tile_pairs(cells: DataFrame, tile_vectors: int) -> DataFrame:
    """Replicate each vector once per tile it must be compared with. Small cells are a single tile.

    In an oversized cell, the largest core's tiles are numbered last and not paired with each other.
    """
    top_core = F.max(when(isnotnull("core"), struct("count", "core"))).alias("largest")
    by_cell = cells.groupBy(*_CELL_KEY, "core").count().groupBy(*_CELL_KEY)
    oversized = by_cell.agg(F.sum("count").alias("size"), top_core).filter(
        col("size") > tile_vectors
    )

    in_core = col("core") == col("largest.core")
    core_size = zeroifnull("largest.count")
    num_tiles = coalesce(ceil((col("size") - core_size) / tile_vectors), lit(1))
    num_core_tiles = ceil(core_size / tile_vectors)
    node_hash = xxhash64("node")
    tile = when(in_core, num_tiles + pmod(node_hash, num_core_tiles)).otherwise(
        pmod(node_hash, num_tiles)
    )
    fanout = when(in_core, num_tiles).otherwise(num_tiles + num_core_tiles)
    return (
        cells.join(broadcast_if_small(oversized), _CELL_KEY, "left")
        .withColumns(
            {"tile": tile, "other": when(fanout > 0, sequence(lit(0), fanout - 1))}
        )
        .withColumn("other", explode("other"))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .withColumn("core", coalesce("core", "node"))
        .drop("size", "largest", "other")
    )


def _link_tiles(tiled: DataFrame, calibration: Calibration) -> DataFrame:
    """For each tile pair, return each `node`'s link count (`linked`) and smallest reachable node."""

    def link_tile_pair(table: pa.Table) -> pa.Table:
        nodes, copies, home_cells, tiles, cores = (
            table[name].to_numpy()
            for name in ("node", "copies", "home", "tile", "core")
        )
        cell, low_tile, high_tile = (
            table[name][0].as_py() for name in ("cell", "low", "high")
        )
        unit_vectors = _to_unit_vectors(table["embedding"])
        query = np.flatnonzero(tiles == low_tile)
        other = np.flatnonzero(tiles == high_tile)

        projections = calibration.directions(unit_vectors.shape[1])[0] @ unit_vectors.T
        half_width = WINDOW * calibration.radius
        collisions = count_collisions(
            projections[:, query], projections[:, other], half_width
        )
        links = (collisions >= calibration.least_collisions()) & (
            cores[query, None] != cores[other]
        )
        # A pair can share several cells. Count it only in the one needing the least replication.
        links &= (home_cells[query, None] & home_cells[other]) == cell
        if low_tile == high_tile:
            links = np.triu(links, 1)
        candidates = links.any(axis=1), links.any(axis=0)
        query = query[candidates[0]]
        other = other[candidates[1]]
        links = links[np.ix_(*candidates)]
        links &= unit_vectors[query] @ unit_vectors[other].T >= calibration.threshold

        degrees = np.zeros(len(nodes), np.int64)
        degrees[query] += links @ copies[other]
        degrees[other] += copies[query] @ links
        roots = _find_component_roots(nodes, query, other, links)
        return pa.table({"node": nodes, "linked": degrees, "lower": roots}).filter(
            degrees > 0
        )

    by_tile_pair = tiled.groupBy(*_GROUP_KEY, "cell", "low", "high")
    return by_tile_pair.applyInArrow(
        link_tile_pair, "node long, linked long, lower long"
    )


def count_collisions(
    queries: np.ndarray, candidates: np.ndarray, half_width: float
) -> np.ndarray:
    """Count the projections in which each candidate lies within `half_width` of each query.

    Both arrays have one row per projection direction. Once a row is sorted, a window is a
    contiguous range of ranks.
    """
    counts = np.zeros((queries.shape[1], candidates.shape[1]), np.uint8)
    ranks = np.empty(candidates.shape[1], np.min_scalar_type(2 * candidates.shape[1]))
    for centres, values in zip(queries, candidates):
        order = np.argsort(values)
        ranks[order] = np.arange(len(values))
        start = np.searchsorted(values[order], centres - half_width).astype(ranks.dtype)
        stop = np.searchsorted(values[order], centres + half_width, "right").astype(
            ranks.dtype
        )
        # Unsigned subtraction wraps ranks before the window around to large values.
        counts += ranks - start[:, None] < (stop - start)[:, None]
    return counts


def _find_component_roots(
    nodes: np.ndarray, query: np.ndarray, other: np.ndarray, links: np.ndarray
) -> np.ndarray:
    """Return each node's smallest reachable node, given a `query`-by-`other` adjacency matrix."""
    order = np.argsort(nodes)
    labels = np.argsort(order).astype(np.int32)
    sentinel = len(nodes)
    while True:
        prev_labels = labels.copy()
        for dst, src, adjacency in ((query, other, links), (other, query, links.T)):
            neighbour_min = np.where(adjacency, labels[src], sentinel).min(
                axis=1, initial=sentinel
            )
            labels[dst] = np.minimum(labels[dst], neighbour_min)
        labels = labels[order[labels]]
        if (labels == prev_labels).all():
            return nodes[order[labels]]
