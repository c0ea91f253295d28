"""Connected groups of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordfolio.llm.storage import saved


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's links with the smallest node among itself and its neighbours as `least`."""
    least = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    least = least.select("of", F.least("of", "least").alias("least"))
    return links.join(least, links["a"] == least["of"]).select("a", "b", "least")


def connected(links: DataFrame) -> DataFrame:
    """The group of every node that `links` (a, b) connect: node and root, the group's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it knows, until nothing moves. Links to oneself are
    ignored. The number of rounds grows with the logarithm of the graph's size.
    """
    links = saved(links.select("a", "b").filter("a <> b").distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _nearest(both).filter("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _nearest(down)
        hung = small.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(hung.union(small.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
