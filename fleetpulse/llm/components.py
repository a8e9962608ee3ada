"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of `links` (a, b: long): the smallest node reachable.

    Every node is tied to the smallest node known around it, first from its larger neighbours,
    then from its smaller ones, until nothing moves. The number of steps grows with the
    logarithm of the longest chain, and no step needs a node's neighbours in one place.
    """
    links = stored(_downward(links), "links")
    while True:
        # Larger neighbours of a node move to the smallest node around it.
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Smaller neighbours of a node move to the smallest of them, and so does the node.
        large = _downward(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = stored(_downward(small.union(lowest.select("a", F.col("low").alias("b")))), "links")
        if moved.count() == links.count() and moved.exceptAll(links).isEmpty():
            break
        links = moved
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node `a` to the smaller `b`; loops dropped."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
