"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicula.llm.storage import stored

LINKS_PER_TASK = 1_000_000


def joined_links(links: np.ndarray) -> np.ndarray:
    """Fewest links (rows of two nodes) that join the same nodes: each to the smallest it can reach."""
    nodes, places = np.unique(links, return_inverse=True)
    a, b = places.reshape(-1, 2).T
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        known = least.copy()
        for side in (a, b, least[a], least[b]):
            np.minimum.at(known, side, low)
        known = known[known]
        if (known == least).all():
            break
        least = known
    moved = np.flatnonzero(least != np.arange(len(nodes)))
    return np.stack([nodes[moved], nodes[least[moved]]], axis=1)


def _join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one for each node, to the smallest node it can reach through them."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = [n for n in above if above[n] != n]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([top(n) for n in nodes], pa.int64())], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); a component is
    named by its smallest node.

    Each task joins the links it has.  Where these need several tasks, two steps
    follow and all is repeated until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of the smallest node it knows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == state:
            break
        state, tasks = now, 1 + now[0] // LINKS_PER_TASK
        joined = edges.repartition(tasks).mapInArrow(_join_locally, "a long, b long")
        if tasks == 1:
            edges = stored(joined, "links")
            break
        joined = stored(joined, "links")
        both = joined.unionByName(joined.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
