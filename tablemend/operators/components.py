"""Connected components using alternating large-star and small-star iterations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The iteration count
grows with the logarithm of a component's size, not with its diameter. Each step is an aggregation
and a join, so a node's neighbours are never collected into an adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to.

    The root (smallest) node of each component is omitted from the result.
    """
    edges = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges = materialize(edges.where("high > low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges), {"low": "high"}, "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its smallest neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
