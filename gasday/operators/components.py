"""Join-based connected components, after Kiveris et al., "Connected Components in MapReduce"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from gasday.operators.skew import broadcast_if_small
from gasday.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with `lower` < `node`.

    The smallest node of each component has no output row. Each pass shortens all paths at once, so
    the number of passes is logarithmic in the path length. Adjacency lists are never collected.
    """
    edges = materialize(edges.select("node", "lower").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return each node that has smaller neighbours as `node_col`, and their minimum as `lowest`."""
    nodes = edges.groupBy(col("node").alias(node_col))
    return broadcast_if_small(nodes.agg(F.min("lower").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "lower"), "lower", "left")
    return joined.select("node", coalesce("lowest", "lower").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    return joined.select(node.alias("node"), col("lowest").alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("lower", "node")).alias("is_higher", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_higher").alias("leaf"), count("*").alias("edges")
    )
    return degrees.filter((col("leaf") == 1) & (col("edges") > 1)).isEmpty()
