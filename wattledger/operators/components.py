"""Connected components of nodes linked by a shared label.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of steps grows with the logarithm of a component's size
rather than with its diameter, and no step increases the edge count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from wattledger.session import materialize


def find_connected_components(
    memberships: DataFrame, node_col: str, label_cols: Sequence[str]
) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its component.

    ``memberships`` has one row per node and label. Each node is linked to the smallest node with
    the same label, which requires one edge per row rather than one per pair of nodes.
    """
    min_nodes = memberships.groupBy(*label_cols).agg(F.min(node_col).alias("low"))
    edges = _distinct_edges(
        memberships.join(min_nodes, list(label_cols)).select(
            col(node_col).alias("high"), "low"
        )
    )
    while not _has_converged(edges := materialize(edges)):
        edges = _small_star(_large_star(edges))
    return edges.select(col("high").alias(node_col), col("low").alias("root"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("high") != col("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = edges.join(min_neighbours, col("low") == col("node"), "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    endpoints = explode(array("high", "low")).alias("high")
    return _distinct_edges(
        edges.join(min_neighbours, "high").select(endpoints, col("least").alias("low"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.filter((col("leaf") == 1) & (col("edges") > 1)).isEmpty()
