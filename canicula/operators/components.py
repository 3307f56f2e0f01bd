"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``links`` (a, b) that is not the smallest
    of its group; a group is named by its smallest node.

    In turns, every node passes the smallest node it knows on to its larger and
    then to its smaller neighbours, until each points at its group's smallest.
    The number of turns grows with the logarithm of the longest chain, and
    each keeps at most as many links as the one before.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
        state = now
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        upward = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        pairs = F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = upward.join(lowest, "a").select(F.inline(pairs)).where("a <> b").distinct().checkpoint()
