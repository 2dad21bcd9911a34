"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of `links` (a, b: long) the smallest node that it can
    reach: node, root. Nodes of no link are absent; nulls and loops are ignored.

    Each step hangs every node's larger neighbours on its smallest one, then
    the node itself and its smaller neighbours on the smallest. Both keep the
    components whole and end, after a number of steps that grows with the
    logarithm of the size, in stars around the smallest nodes. The links after
    each step are checkpointed. Minima are taken before rows of a node meet, so
    a node with very many links is no bottleneck.
    """

    def spread(df: DataFrame) -> DataFrame:
        both = df.select("a", "b").union(df.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))

    def gather(df: DataFrame) -> DataFrame:
        least = df.groupBy("a").agg(F.min("b").alias("low"))
        moved = df.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.union(least).distinct()

    # Every link points from the larger node to the smaller one.
    now = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        mark = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
        now = gather(spread(now)).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
