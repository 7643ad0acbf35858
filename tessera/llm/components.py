"""Connected components of a graph of any size, by alternating large-star and
small-star: first every node points its larger neighbours to its least one,
then it points itself and its smaller neighbours there. The search ends when
every node points straight to the least one, which one aggregation tells. The
number of rounds grows with the logarithm of the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import hold


def _settled(edges: DataFrame) -> bool:
    """Whether each node is either pointed to or points to a single other one."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > least").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of
    the links ``a``, ``b``. Links with a null and from a node to itself are
    ignored; a node without other links has no row."""
    edges = hold(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = hold(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots).checkpoint()
