"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``: any type with an
    order).  Edges from a node to itself count for nothing.

    Each round points all larger neighbours of a node at its smallest one, then does the same for the smaller ones;
    paths shrink to stars in a number of rounds that grows with the logarithm of their length.  Rounds are written,
    so a lost executor costs one round at most.
    """
    star = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        both = star.unionAll(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, "a").where("b != least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(low, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(low.select("a", F.col("least").alias("b"))).distinct())
        star = written(small, "components")
        # A round that leaves the edges as they were is the last.
        edge = F.xxhash64("a", "b")
        now = star.agg(F.count(F.lit(1)), F.sum(edge.cast("decimal(38,0)")), F.bit_xor(edge)).first()
        if now == before:
            break
        before = now
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
