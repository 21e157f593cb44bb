"""Connected components of graphs whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge table (a, b) can reach: node, component.

    Every round links all larger neighbours of a node to its smallest
    neighbour, then all its smaller ones; the graph shrinks to stars in about
    as many rounds as the logarithm of its longest path. Edges of a node with
    itself have no effect; nodes without other edges don't appear.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").selectExpr("other AS a", "least AS b").distinct().checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").selectExpr("b AS a", "least AS b")
        edges = smaller.union(least.toDF("a", "b")).distinct().checkpoint()
        # Nothing changes any more once the edges are stars around the smallest nodes.
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
        before = state
