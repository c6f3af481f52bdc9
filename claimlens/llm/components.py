"""Connected components of a graph held in tables, by alternating star contractions.

Each step links every node to the smallest id it can see among its
neighbours, first its larger neighbours and then its smaller ones, until each
component is a star around its smallest id. The number of steps grows with
the logarithm of the longest path. Only sums and minima per node are
shuffled; neighbours are never gathered into lists, and every step starts
from files, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.store import saved


def _step(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges are pairs ``u > v``. Link nodes to the smallest neighbour of the node between them."""
    if larger:
        seen = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges
    least = saved(seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "component-minima")
    linked = seen.join(least, "u")
    if larger:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    moved = linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is either a centre or linked to one centre only."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up")).unionAll(edges.select("v", F.lit(0)))
    nodes = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return nodes.where("up > 0 and links > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``pairs`` (``a``, ``b``)."""
    edges = pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = saved(edges, "component-edges")
    while not _are_stars(edges):
        edges = saved(_step(saved(_step(edges, larger=True), "component-edges"), larger=False), "component-edges")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
