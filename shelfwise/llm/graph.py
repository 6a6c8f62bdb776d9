"""Connected components of pair tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored


def components(pairs: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``pairs`` (a long, b long).

    Returns node, component. Every round links each node's larger neighbours,
    then its smaller ones, to the smallest of them, until only stars remain: the
    rounds grow with the logarithm of a component's size. A node with very many
    neighbours is reduced by partial minima before any shuffle.
    """
    links = stored(_down(pairs), "links")
    while not _only_stars(links):
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = _down(both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("high").agg(F.min("low").alias("m"))
        smaller = larger.join(least, "high").select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("m").alias("b")), F.struct(F.col("high").alias("a"), F.col("m").alias("b")))).alias("p")).select("p.*")
        links = stored(_down(smaller), "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _down(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger id to the smaller one."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or is the smallest of its star."""
    ends = F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("down")), F.struct(F.col("low").alias("node"), F.lit(0).alias("down"))))
    nodes = links.select(ends.alias("e")).groupBy("e.node").agg(F.sum("e.down").alias("down"), F.min("e.down").alias("least"))
    return nodes.where("down > 1 OR (down = 1 AND least = 0)").isEmpty()
