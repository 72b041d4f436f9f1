"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerfwise.llm.tables import join_summary, store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to an ``other`` node with its ``component``, the smallest reachable node.

    The number of iterations is logarithmic in path length. Adjacency lists are never collected: minima are computed
    with partial aggregation and joined back, and Spark splits the join partitions skewed by high-degree nodes.
    """
    canonical_edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = store(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))).distinct())
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_summary(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "nvl(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_summary(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS inner_node"))
        .filter("inner_node")
        .isEmpty()
    )
