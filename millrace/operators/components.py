"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
never increases the edge count, and it halves long paths instead of traversing them hop by hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.groups import with_group_aggregates
from millrace.plans.lineage import IterationCheckpointer


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest connected node.

    The smallest node of each component has no row of its own.
    """
    node_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    checkpointer = IterationCheckpointer(edges_df.sparkSession)
    oriented_df = checkpointer.advance(oriented_df.filter("high > low").distinct())
    while not _is_star_forest(oriented_df):
        oriented_df = checkpointer.advance(_small_star(_large_star(oriented_df)))
    return oriented_df.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df),
        ["node"],
        "neighbour",
        {"lowest": (F.min, "neighbour")},
    )
    larger_df = neighbours_df.filter("neighbour > node")
    return larger_df.selectExpr(
        "neighbour AS high", "least(node, lowest) AS low"
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_df = with_group_aggregates(
        edges_df, ["high"], "low", {"lowest": (F.min, "low")}
    )
    return smaller_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = by_node.agg(
        F.count("*").alias("degree"), F.expr("any(neighbour < node) AS points_down")
    )
    return degrees_df.filter("points_down AND degree > 1").isEmpty()
