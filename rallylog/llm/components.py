"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylog.llm.corpus import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to.

    Reads the columns ``a`` and ``b``; nodes are whole numbers, and only those with
    an edge to another node appear.  Edges are turned towards smaller neighbours
    until every component is a star around its smallest node, which takes a number
    of rounds that grows with the logarithm of the graph.  Each round is a join and
    an aggregate over all edges and is written, so none has to be repeated.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    state = _fingerprint(edges)
    while True:
        edges = written(_to_least_below(_to_least_around(edges)).distinct(), "edges")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_least_around(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour or itself."""
    around = edges.union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _to_least_below(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    below = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return below.union(least)
