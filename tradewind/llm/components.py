"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.lineage import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, component), for columns (a, b).

    Every round hangs each node, and its larger neighbours, below the smallest
    node next to it, until all nodes hang directly below the smallest of their
    component. That takes a number of rounds in the order of the logarithm of
    the longest path. Nodes without an edge to another node don't appear.
    """
    edges = settled(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        parents = edges.groupBy("a").agg(F.count("*").alias("n"))
        # Done when no node has two parents and no parent hangs below another node.
        if parents.where("n > 1").isEmpty() and edges.select("b").distinct().join(parents, F.col("b") == F.col("a")).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        raised = _hang(both, F.col("b") > F.col("a")).distinct()
        edges = settled(_hang(raised, F.lit(True)).distinct())


def _hang(edges: DataFrame, which) -> DataFrame:
    """Edges from the neighbours ``b`` of each ``a``, and from ``a`` itself, to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.where(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.select("a", F.col("least").alias("b"))
    return moved.unionByName(own).where("a != b")
