"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns a and b of one orderable type, without nulls.
    Returns node and root for every node of a link between different nodes.

    Each round hangs the neighbours of every node under the smallest of them
    (larger neighbours first, then smaller ones), until nothing changes.  The
    number of links never grows, and rounds grow with the logarithm of the
    longest chain.  A node with very many links is aggregated partially.
    """
    forest = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Larger neighbours of a node go under its smallest neighbour.
        both = forest.union(forest.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = saved(large.distinct())
        # A node and its smaller neighbours go under the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(lowest, "a")
        forest = saved(hung.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                       .union(lowest.select("a", "low")).distinct())
        now = forest.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return forest.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        forest.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
