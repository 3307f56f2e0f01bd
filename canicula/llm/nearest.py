"""Exact search for the vectors with the largest inner products.

Vectors are spread over shards, and each shard is held as a KD-tree: median
splits along the widest side, with a tight bounding box around every node.  A
box bounds the inner product a query can reach inside it, so nodes below the
query's current k-th score are passed over and the best leaves are read first.

A query is first searched in its own shard; the k-th score found there goes
with it to all other shards.  Queries stream past the trees in batches, so a
task holds one shard of vectors and one batch of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicula.llm.storage import stored
from canicula.sources.tables import read_table

NEIGHBOURS = 20
SCALE = 64
QUERY_EVERY = 20
SHARD_ROWS = 16_384
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score long"


class KdTree:
    """Balanced KD-tree over integer vectors (rows of ``vectors``)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.arange(len(ids))
        cuts, self.boxes = [0, len(ids)], []
        self._add_boxes(vectors, order, cuts)
        while vectors.shape[1] and max(np.diff(cuts)) > leaf_rows:
            split = [0]
            for start, stop in zip(cuts, cuts[1:]):
                rows = order[start:stop]
                side = int(np.argmax(np.ptp(vectors[rows], axis=0)))
                middle = len(rows) // 2
                order[start:stop] = rows[np.argpartition(vectors[rows, side], middle)]
                split += [start + middle, stop]
            cuts = split
            self._add_boxes(vectors, order, cuts)
        self.cuts, self.ids, self.vectors = cuts, ids[order], vectors[order]

    def _add_boxes(self, vectors: np.ndarray, order: np.ndarray, cuts: list[int]) -> None:
        nodes = [vectors[order[a:b]] for a, b in zip(cuts, cuts[1:])]
        self.boxes.append((np.array([n.min(axis=0) for n in nodes]), np.array([n.max(axis=0) for n in nodes])))

    def leaf_bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Largest inner product each query can reach in each leaf; leaves under
        a node that cannot reach the query's ``floor`` get minus infinity."""
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        bounds = np.full((len(queries), 1), np.inf)
        for low, high in self.boxes:
            if len(low) > bounds.shape[1]:
                bounds = np.repeat(bounds, 2, axis=1)
            own = above @ high.T + below @ low.T
            bounds = np.where((bounds >= floor[:, None]) & (own >= floor[:, None]), own, -np.inf)
        return bounds

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's ``k`` best vectors that reach its
        ``floor``, ties to the smaller id; free places score minus infinity."""
        last = np.iinfo(np.int64).max
        scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), last)
        floor = floor.copy()
        bounds = self.leaf_bounds(queries, floor)
        order = np.argsort(-bounds, axis=1, kind="stable")
        for turn in range(order.shape[1]):
            leaf = order[:, turn]
            bound = np.take_along_axis(bounds, leaf[:, None], axis=1)[:, 0]
            open_ = (bound >= floor) & (bound > -np.inf)
            if not open_.any():
                break
            for node in np.unique(leaf[open_]):
                rows = np.flatnonzero(open_ & (leaf == node))
                span = slice(self.cuts[node], self.cuts[node + 1])
                reached = (queries[rows] @ self.vectors[span].T).astype(float)
                reached[query_ids[rows][:, None] == self.ids[span][None, :]] = -np.inf
                better = reached.max(axis=1, initial=-np.inf) >= floor[rows]
                rows, reached = rows[better], reached[better]
                if not len(rows):
                    continue
                all_scores = np.hstack([scores[rows], reached])
                all_ids = np.hstack([ids[rows], np.broadcast_to(self.ids[span], reached.shape)])
                best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
                scores[rows], ids[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
                floor[rows] = np.maximum(floor[rows], scores[rows, -1])
        return scores, ids


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows.  Products of floats are exact while all
    sums stay below 2**53; larger components are kept as integers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    width = len(flat) // len(column)
    largest = int(np.abs(flat).max(initial=0))
    return flat.reshape(len(column), width).astype(float if largest ** 2 * max(width, 1) < 1 << 51 else object)


def _search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by shard, vectors before queries: build each shard's tree,
    then answer its queries batch by batch."""
    shard, ids, vectors, tree = None, [], [], None
    for batch in batches:
        shards, is_query = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(shards) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
        for start, stop in zip(np.append(0, edges), np.append(edges, len(shards))):
            part = batch.slice(start, stop - start)
            if shards[start] != shard:
                shard, ids, vectors, tree = shards[start], [], [], None
            if not is_query[start]:
                ids.append(part.column("vec_id").to_numpy())
                vectors.append(_matrix(part.column("vector")))
                continue
            if tree is None:
                if not ids:
                    continue
                tree = KdTree(np.concatenate(ids), np.concatenate(vectors))
            query_ids = part.column("vec_id").to_numpy()
            scores, found = tree.search(query_ids, _matrix(part.column("vector")), part.column("floor").to_numpy(), k)
            row, place = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[row]), pa.array(found[row, place]), pa.array(scores[row, place].astype(np.int64))],
                names=["query_id", "vec_id", "score"])


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query.

    Both tables hold ``vec_id`` and ``vector`` (array of long, no nulls); a
    query finds vectors of its own length under other ids.  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id.  Of queries
    that share an id, the one with the smallest vector counts.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-vectors.count() // shard_rows))
    first = F.size("vector").cast("long") * shards
    home = (first + F.pmod(F.xxhash64("vec_id"), F.lit(shards))).alias("shard")
    held = vectors.select(home, F.lit(False).alias("is_query"), "vec_id", "vector", F.lit(0.0).alias("floor"))

    def search(asked: DataFrame) -> DataFrame:
        rows = held.unionByName(asked.withColumn("is_query", F.lit(True)))
        return rows.repartition("shard").sortWithinPartitions("shard", "is_query") \
            .mapInArrow(lambda batches: _search_shards(batches, k), FOUND)

    near = stored(search(queries.select(home, "vec_id", "vector", F.lit(float("-inf")).alias("floor"))), "near")
    found = near
    if shards > 1:
        reached = near.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("score") == k, F.min("score").cast("double")).alias("reached"))
        others = queries.join(reached, "vec_id", "left").select(
            F.explode(F.array_remove(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: first + s), home)).alias("shard"),
            "vec_id", "vector", F.coalesce("reached", F.lit(float("-inf"))).alias("floor"))
        found = near.unionByName(search(others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Vectors with components floor(scale * x).  Those that are null or hold a
    null, NaN or infinite component are left out."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"))
    return largest_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
