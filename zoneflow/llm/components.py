"""Connected components of a graph whose edges are rows.

Every round replaces the neighbours of a node by links to the smallest of
them, first for the larger neighbours and then for the smaller ones, until
each component is a star around its smallest node.  Only minima are gathered
per node, so a node with very many neighbours is no hot spot, and each round
is checkpointed, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.session import stage


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node ``a`` to the smaller node ``b``."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.select("a", F.col("low").alias("b")).unionByName(moved).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For ``edges(a, b)`` of long ids: ``(node, component)``, the smallest id each node reaches.

    Only nodes that reach a smaller one get a row.  Edges with a NULL end and
    edges from a node to itself say nothing and are ignored; no edges, no rows.
    """
    edges = stage(edges.select("a", "b").where("a <> b"))
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stage(_link_smaller(_link_larger(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
