"""Connected components of an edge table, computed by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest among the node and its neighbours.

    `edges` has columns u, v. With `larger_only`, only neighbours above the node are moved.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = edges.join(smallest, "u")
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def _state(edges: DataFrame) -> Row:
    """Equal for equal sets of edges."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) for each node of `edges` (columns u, v): component is the smallest node reachable.

    Alternates two star contractions until nothing changes, which takes a number of rounds
    logarithmic in the longest path. The edge count never grows, a node with many neighbours
    is reduced by a partial minimum before the shuffle, and each round is checkpointed to
    the shared checkpoint folder. Edges with a null end and loops link nothing.
    """
    current = edges.select("u", "v").where("u != v")
    current = current.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = _state(current)
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both, larger_only=True)
        current = _to_smallest(larger, larger_only=False).checkpoint()
        state = _state(current)
        if state == before:
            break
        before = state
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
