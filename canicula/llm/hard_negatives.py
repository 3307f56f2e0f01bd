"""Mine hard negatives: rows of another label that score nearly as high with an
anchor as its own label's best rows do.

The search is exact.  Anchors are clustered by direction.  For each cluster,
the candidates are sorted once by an upper bound on their score with any of its
members: their length times the cosine of their angle to the cluster's centre,
less the cluster's own angle.  All members walk this shared list from the top,
and each stops when the bound says that nothing further down can enter its
results.

Candidates are dealt over shards and anchors over slices; a task holds one
slice of anchors and lets one shard of candidates stream past in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canicula.llm.storage import stored

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 10
LOW_PERCENT, HIGH_PERCENT = 30, 90   # range of a negative's score, of the positive's

SHARD_ROWS = 32_768      # candidates of a shard
SLICE_ROWS = 32_768      # anchors of a slice
BLOCK_ROWS = 32_768      # candidates sorted together
CLUSTER_ROWS = 256       # anchors of a cluster, on average
CHUNK_ROWS = 1_024       # anchors that walk a list side by side
FIRST_STEP, LAST_STEP = 256, 4_096
ROUNDING = 1e-6          # room for rounding in the bounds, per length

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def cluster_directions(vectors: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """k-means on directions: each vector's cluster, and the centres as unit vectors."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    count = max(1, len(vectors) // CLUSTER_ROWS)
    centres = unit[np.linspace(0, len(unit) - 1, count).astype(int)]
    for _ in range(rounds):
        member = np.argmax(unit @ centres.T, axis=1)
        order = np.argsort(member, kind="stable")
        present, heads = np.unique(member[order], return_index=True)
        sums = np.add.reduceat(unit[order], heads)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-30)
        member[order] = np.repeat(np.arange(len(present)), np.diff(np.append(heads, len(order))))
    return member, centres


def angles(vectors: np.ndarray, lengths: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-30), -1, 1))


class Chunk:
    """Anchors of one cluster with what they have found so far.

    An anchor asks one or more questions: the ``k`` best scores between
    ``least`` and ``most``.  ``floor`` is what a score must reach to enter.
    """

    def __init__(self, ids, labels, vectors, least, most, k):
        self.ids, self.labels, self.vectors, self.k = ids, labels, vectors, k
        self.least, self.most = least, most
        self.floor = np.where(least <= most, least, np.inf)
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.lists = np.zeros(0, np.int64)
        self.scores, self.found = np.zeros(0), np.zeros(0, np.int64)

    def add(self, lists: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Merge new scores and keep each question's best, ties to the smaller id."""
        lists, scores, found = (np.concatenate(p) for p in ((self.lists, lists), (self.scores, scores), (self.found, found)))
        order = np.lexsort((found, -scores, lists))
        lists = lists[order]
        place = np.arange(len(lists)) - np.searchsorted(lists, lists)
        kept = place < self.k
        self.lists, self.scores, self.found = lists[kept], scores[order][kept], found[order][kept]
        full = place[kept] == self.k - 1
        self.floor.reshape(-1)[self.lists[full]] = self.scores[full]

    def walk(self, bounds: np.ndarray, order: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool) -> None:
        """Walk candidates in ``order`` of falling ``bounds`` until no anchor can gain."""
        start, step = 0, FIRST_STEP
        while start < len(order):
            open_ = np.flatnonzero(self.lengths * bounds[start] >= self.floor.min(axis=1))
            if not len(open_):
                return
            part = order[start:start + step]
            scores = self.vectors[open_] @ vectors[part].T
            fits = (self.labels[open_][:, None] == labels[part]) == same
            fits &= (scores >= self.floor[open_].min(axis=1)[:, None]) & (scores <= self.most[open_].max(axis=1)[:, None])
            fits &= self.ids[open_][:, None] != ids[part]
            row, column = np.nonzero(fits)
            reached, anchor, found = scores[row, column], open_[row], ids[part][column]
            new = [(anchor[e] * self.floor.shape[1] + q, reached[e], found[e]) for q in range(self.floor.shape[1])
                   for e in [np.flatnonzero((reached >= self.floor[anchor, q]) & (reached <= self.most[anchor, q]))]]
            if any(len(n[0]) for n in new):
                self.add(*(np.concatenate(p) for p in zip(*new)))
            start, step = start + step, min(2 * step, LAST_STEP)


class AnchorSlice:
    """Clustered anchors that candidates stream past."""

    def __init__(self, batch: pa.Table, k: int, same: bool):
        asked = batch.column("asked").combine_chunks()
        counts = np.diff(asked.offsets.to_numpy())
        cell = np.arange(counts.max(initial=1)) < counts[:, None]
        fields = {name: np.full(cell.shape, fill) for name, fill in (("id", 0), ("score", 0), ("least", np.inf), ("most", -np.inf))}
        for name, values in fields.items():
            values[cell] = asked.flatten().field(name).to_numpy(zero_copy_only=False)
        self.positives, self.same = (fields["id"], fields["score"]), same
        ids, labels, vectors = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector").combine_chunks())
        member, self.centres = cluster_directions(vectors)
        order = np.argsort(member, kind="stable")
        self.clusters = []
        for c, rows in enumerate(np.split(order, np.flatnonzero(np.diff(member[order])) + 1)):
            width = angles(vectors[rows], np.linalg.norm(vectors[rows], axis=1), self.centres[c]).max()
            parts = [rows[i:i + CHUNK_ROWS] for i in range(0, len(rows), CHUNK_ROWS)]
            self.clusters.append((self.centres[c], width, [
                (p, Chunk(ids[p], labels[p], vectors[p], fields["least"][p], fields["most"][p], k)) for p in parts]))

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        for centre, width, chunks in self.clusters:
            bounds = lengths * (np.cos(np.maximum(angles(vectors, lengths, centre) - width, 0)) + ROUNDING)
            order = np.argsort(-bounds, kind="stable")
            for _, chunk in chunks:
                chunk.walk(bounds[order], order, ids, labels, vectors, self.same)

    def results(self) -> Iterator[pa.RecordBatch]:
        for _, _, chunks in self.clusters:
            for rows, chunk in chunks:
                anchor, question = np.divmod(chunk.lists, chunk.floor.shape[1])
                at = (rows[anchor], question)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v.astype(np.int64)) for v in (chunk.ids[anchor], self.positives[0][at], self.positives[1][at], chunk.found, chunk.scores)],
                    names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles: scores are exact below 2**53."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _mine(batches: Iterator[pa.RecordBatch], k: int, same: bool) -> Iterator[pa.RecordBatch]:
    """Rows sorted by cell, anchors first, then candidates by id."""
    cell, anchors, waiting, asking, last = None, None, [], [], None

    def pass_by() -> None:
        nonlocal waiting, anchors, asking
        if asking:
            anchors, asking = AnchorSlice(pa.Table.from_batches(asking), k, same), []
        if waiting and anchors:
            block = pa.Table.from_batches(waiting)
            anchors.meet(block.column("vec_id").to_numpy(), block.column("label").to_numpy(), matrix(block.column("vector").combine_chunks()))
        waiting = []

    for batch in batches:
        cells, candidates, ids = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("cell", "candidate", "vec_id"))
        edges = np.flatnonzero((np.diff(cells) != 0) | (np.diff(candidates.astype(np.int8)) != 0)) + 1
        for start, stop in zip(np.append(0, edges), np.append(edges, len(cells))):
            if cells[start] != cell:
                pass_by()
                if anchors:
                    yield from anchors.results()
                cell, anchors, last = cells[start], None, None
            part = batch.slice(start, stop - start)
            if not candidates[start]:
                asking.append(part)
                continue
            repeated = ids[start:stop] == np.append(ids[start] - 1 if last is None else last, ids[start:stop - 1])
            last = ids[stop - 1]
            waiting.append(part.filter(pa.array(~repeated)))
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                pass_by()
    pass_by()
    if anchors:
        yield from anchors.results()


def _best(vectors: DataFrame, anchors: DataFrame, k: int, same: bool, shards: int, slices: int) -> DataFrame:
    """The ``k`` best rows for each question of ``anchors`` (vec_id, label, vector, asked), with their ``rank``."""
    cells = F.size("vector").cast("long") * (shards * slices)
    shard, part = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(slices))
    held = vectors.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda s: cells + s * shards + shard)).alias("cell"),
                          F.lit(True).alias("candidate"), "vec_id", "label", "vector", F.lit(None).cast(anchors.schema["asked"].dataType).alias("asked"))
    asking = anchors.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: cells + part * shards + s)).alias("cell"),
                            F.lit(False).alias("candidate"), "vec_id", "label", "vector", "asked")
    found = held.unionByName(asking).repartition("cell").sortWithinPartitions("cell", "candidate", "vec_id", "label", "vector") \
        .mapInArrow(lambda batches: _mine(batches, k, same), FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _question(positive, score, least, most):
    return F.struct(positive.cast("long").alias("id"), score.cast("long").alias("score"),
                    least.cast("double").alias("least"), most.cast("double").alias("most"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels whose score lies between
    ``low_percent`` and ``high_percent`` of the positive's.

    Both tables hold ``vec_id``, ``label`` and ``vector`` (array of long), no
    nulls.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; ties go to the smaller id.

    Rows that share an id count once, as the one with the smallest label and
    vector.  An anchor meets vectors of its own length only, and never itself.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    own = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")
    slices = max(1, -(-own.count() // SLICE_ROWS))
    anything = _question(F.lit(0), F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))
    best = _best(vectors, own.withColumn("asked", F.array(anything)), positives, True, shards, slices)
    score = F.col("score")
    wanted = _question(F.col("vec_id"), score, F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100))
    asked = stored(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(wanted)).alias("asked")), "positives")
    return _best(vectors, own.join(asked, "vec_id"), negatives, False, shards, slices).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def labelled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Vectors with components floor(scale * x) and their label.  Rows without id,
    label or vector, or with a null, NaN or infinite component, are left out."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of an embeddings table."""
    vectors = labelled_vectors(embeddings)
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % ANCHOR_EVERY == 0))
