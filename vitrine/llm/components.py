"""Connected components of an edge list by alternating large-star and small-star steps.

Every step is a partially aggregated minimum per node and a join, so a node
with very many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(*pairs: tuple[str, str]) -> Column:
    """One edge (a, b) for each of the pairs of column names."""
    return F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(_pairs(("a", "b"), ("b", "a")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; every edge has a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").select(_pairs(("a", "m"), ("b", "m"))).where("a > b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node or a centre that is linked to none."""
    end = lambda node, down: F.struct(F.col(node).alias("node"), F.lit(down).alias("down"))
    ends = edges.select(F.inline(F.array(end("a", 1), end("b", 0))))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("links"), F.min("down").alias("leaf"))
    return nodes.where("links > 1 or (links = 1 and leaf = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named after its smallest node.

    Edges have no direction; repeated edges, loops and edges with a null end
    change nothing, and a node that has no other edge is not returned.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _all_stars(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
