"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join. The edge count never grows, and even a long chain converges
in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import salted_left_join
from tillhouse.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must have columns `high` and `low`, with `high > low`.
    """
    edges = scratch.stage(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(scratch.stage(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined_df = salted_left_join(edges, min_neighbours, "low", spread_by="high")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges.join(
        edges.groupBy("high").agg(F.min("low").alias("least")), "high"
    )
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").count() == 0
