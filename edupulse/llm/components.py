"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Each round points all neighbours of a node at the smallest of them, which roughly
    halves the distance to the root, and checkpoints the edges.  A node in no edge between
    two different nodes is absent.
    """
    edges = reliable_checkpoint(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        linked = both.join(smallest, "a").select(F.col("b").alias("node"), "root") \
            .union(smallest.select("a", "root"))
        shorter = reliable_checkpoint(
            linked.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
        # Done when every node has one root and no root has a root of its own.
        open_ends = shorter.groupBy("a").count().where("count > 1").select("a") \
            .union(shorter.select(F.col("b").alias("a")).join(shorter, "a", "left_semi"))
        edges = shorter
        if open_ends.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
