"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.joins import salted_join
from tabwright.runtime.storage import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return `node, component` for each non-isolated node, using the minimum node id as the label.

    `raw_edges` has two long columns. Edge direction, duplicates, self-loops and rows containing a
    null are ignored. Edges are reconnected to smaller nodes until each component is a star graph.
    The edge count never grows, and convergence takes O(log^2 n) steps at worst for n nodes.
    """
    edges = _canonicalize_edges(raw_edges)
    step = _large_star
    while True:
        endpoints = edges.selectExpr("high AS node", "low", "0 AS above").union(
            edges.selectExpr("low", "NULL", "1")
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.least(F.min("low"), "node").alias("least"),
                F.count("low").alias("below"),
                F.sum("above").alias("above"),
            )
        )
        n_multi_parent, n_intermediate = nodes.selectExpr(
            "count_if(below > 1)", "count_if(below > 0 AND above > 0)"
        ).first()
        if not n_multi_parent and not n_intermediate:
            return nodes.select("node", F.col("least").alias("component"))
        # Alternate between small-star and large-star, skipping a step that would be a no-op.
        step = (
            _small_star
            if n_multi_parent and (step is _large_star or not n_intermediate)
            else _large_star
        )
        edges = step(edges, nodes)


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    oriented_edges = raw_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return materialize(oriented_edges.filter("high > low").distinct())


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    high_nodes = nodes.withColumnRenamed("node", "high")
    joined = salted_join(edges, high_nodes, ["high"], spread_by="low", weight="below")
    return _canonicalize_edges(joined.selectExpr("if(low = least, high, low)", "least"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    low_nodes = nodes.withColumnRenamed("node", "low")
    joined = salted_join(edges, low_nodes, ["low"], spread_by="high", weight="above")
    return _canonicalize_edges(joined.select("high", "least"))
