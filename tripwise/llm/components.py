"""Connected components of a link table, as joins that halve distances each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node is linked to, directly or through others.

    ``links`` has columns ``a`` and ``b``; returns ``node`` and ``component`` for every node
    that has a link. Each round connects the larger neighbours of a node, then the smaller
    ones, to its smallest neighbour, so that components turn into stars; the number of
    rounds grows with the logarithm of a component's width. A round keeps at most as many
    links as it got, and each is a checkpoint, so a lost executor costs one round at most.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = (small.select("a", F.col("low").alias("b"))
                 .union(small.where("b <> low").select("b", "low")).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
