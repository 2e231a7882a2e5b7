"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(id, component): every id with an edge and the smallest id it can reach.

    ``edges`` has the columns ``a`` and ``b``.  Each pass links the larger
    neighbours of every node, then the smaller ones, to its smallest neighbour,
    until only stars are left.  The number of passes follows the logarithm of
    the longest path, and a pass never makes more edges than it read.  Edges
    with a null end and loops are ignored.  Passes are written to the shared work folder.
    """
    now = materialize(
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and a != b").distinct(), "edges")
    before = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            return now.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
                now.select("lo", "lo")).distinct()
        before = found
        now = materialize(_small_stars(_large_stars(now)), "edges")


def _large_stars(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select("lo", "hi"))
    # Written first, so that their size is known: hubs' neighbours need not meet in one task to learn the least.
    least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
    return both.where("v > u").join(least, "u").select(
        F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), "m")
    return moved.union(least).select("hi", F.col("m").alias("lo")).distinct()
