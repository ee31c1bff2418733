"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the least neighbour of ``a``, stored so that Spark can split the join at a node of many edges."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); ``root`` is the least node of its component.

    Rounds hook the neighbours of each node to the least of them, first the larger and then the smaller ones, until
    every component is a star. The rounds grow with the logarithm of the longest path. Null nodes take no part; a
    node linked only to itself is a component of its own.
    """
    edges = edges.where("a is not null and b is not null")
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large)
        down = F.explode(F.array(F.struct(F.col("a").alias("x"), "least"), F.struct(F.col("b").alias("x"), "least")))
        small = small.select(down.alias("e")).select(F.col("e.x").alias("a"), F.col("e.least").alias("b"))
        edges = stored(small.where("a <> b").distinct())
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return stars.union(roots).union(loops).groupBy("node").agg(F.min("root").alias("root"))
