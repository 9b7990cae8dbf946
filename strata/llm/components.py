"""Connected components of large graphs by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import free_unused


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links neighbours of each node to the smallest node that it knows, itself included.

    edges: pairs a, b seen from a. Large-star moves the neighbours that are larger than the node;
    small-star is given edges to smaller neighbours only and moves these and the node. The smallest
    neighbour is found by aggregation, so a hub's edges are never gathered.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = edges.join(smallest, "a").select(F.col("b"), "m", "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one edge, to a node that has none: then all are linked to their smallest."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in")).where("out + in > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of `edges` (columns a, b).

    Needs a checkpoint folder. Each round's edges are written there, so a lost executor costs no
    more than the round at hand. Loops and repeated edges do no harm; a NULL end drops the edge.
    """
    known = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    while True:
        both = known.union(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).where("a <> b")
        known = _to_smallest(large, larger_only=False).where("a <> b").distinct().checkpoint()
        if _settled(known):
            return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(known.select(F.col("b"), F.col("b")).distinct())
        free_unused(edges.sparkSession)
