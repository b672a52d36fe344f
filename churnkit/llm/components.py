"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.storage import stored


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and itself.

    ``both_ways``: the neighbours greater than the node move; otherwise the
    smaller ones and the node itself do.  Neither step splits a component.
    """
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        near = near.union(links.select("b", "a"))
    least = near.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    moved = near.join(least, "node")
    if both_ways:
        out = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("other").alias("a"), F.col("m").alias("b")).union(least.select("node", "m"))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``, two long columns.

    The component is the smallest node that can be reached.  Each pass at least
    halves the longest path to it, in two joins without any per-node lists, so
    neither a hub with many links nor a long chain gathers in one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = mark
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "links")
