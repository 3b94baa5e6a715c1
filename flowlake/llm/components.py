"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm.frames import checkpointed


#: Edges that one task reads in a round; a small graph takes few tasks, however many partitions shuffles have.
EDGES_PER_TASK = 100_000


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` and ``m``, the smallest of ``u`` and all its neighbours in ``edges``."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(smallest, "u")


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge to another.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one it knows, then its smaller ones.  The number
    of rounds grows with the logarithm of the longest path, and each edge is
    one narrow row, so a node with very many edges stays cheap.
    """
    now = checkpointed(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                       .where("u != v").distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct())
        seen = mark
        now = now.coalesce(1 + mark[0] // EDGES_PER_TASK)
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        small = _with_smallest(large.distinct())
        now = checkpointed(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                           .union(small.select("u", "m")).where("u != v").distinct())
