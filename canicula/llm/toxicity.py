"""Score whole texts for toxicity with a linear classifier over character n-grams.

A text's features are the four- and five-character sequences it holds, hashed
to ``BUCKETS`` places and counted once however often they stand there.  Each
feature is scaled by its naive Bayes log-count ratio: how much likelier it is
in toxic than in other labelled texts.  Sequences that are about as common in
both get no weight, so a long text gathers no noise from its length.  A
logistic regression over the scaled features gives the score.

The classifier is fitted on ``SAMPLE_ROWS`` labelled texts at most (all, if
there are fewer), chosen by a hash of their id; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.llm.storage import stored
from canicula.llm.words import utf8_groups
from canicula.sources.tables import read_table

WIDTHS = (4, 5)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
SAMPLE_ROWS = 40_000
HELD_OUT_FOLDS = 5
SMOOTHING = 1.0       # pseudo-counts of a feature, shared out like the classes
CERTAINTY = 4.0       # standard errors a log-count ratio must lie away from 0
LEAST_RATIO = 1.0     # and its least size: e times likelier on one side
STEPS = 300
PENALTY = 1e-3

_FOLD = np.arange(1 << 16, dtype=np.uint32)
for _c in range(1 << 16):
    _small = chr(_c).lower()
    if len(_small) == 1:
        _FOLD[_c] = ord(_small)
_FOLD[[9, 10, 11, 12, 13]] = 32


class Classifier(NamedTuple):
    """A weight for each bucket, 0 for those without one, and the base score."""

    weights: np.ndarray
    bias: float


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of UTF-8 texts, and where each text starts among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return np.where(points < len(_FOLD), _FOLD[points & 0xFFFF], points), begins[offsets]


def features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` buckets (a mask) that each text holds, as pairs of text and bucket, each once."""
    points, starts = characters(data, offsets)
    rolling, found = np.zeros(len(points), np.uint32), []
    for width in range(1, WIDTHS[-1] + 1):
        count = len(points) - width + 1
        if count <= 0:
            break
        rolling = rolling[:count] * np.uint32(0x01000193) + points[width - 1:]
        if width not in WIDTHS:
            continue
        mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * width)
        buckets = mixed >> np.uint32(32 - BUCKET_BITS)
        at = np.flatnonzero(wanted[buckets])
        text = np.searchsorted(starts, at, side="right") - 1
        inside = at + width <= starts[text + 1]
        # A group holds 4,096 texts at most, so a pair fits 32 bits.
        found.append(text[inside].astype(np.uint32) << np.uint32(BUCKET_BITS) | buckets[at[inside]])
    pairs = np.sort(np.concatenate([*found, np.zeros(0, np.uint32)]))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]].astype(np.int64)
    return pairs >> BUCKET_BITS, pairs & (BUCKETS - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each bucket."""
    every, counts = np.ones(BUCKETS, dtype=bool), np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for first, data, offsets in utf8_groups(batch.column("text")):
            text, bucket = features(data, offsets, every)
            for label in (0, 1):
                counts[label] += np.bincount(bucket[toxic[first + text] == label], minlength=BUCKETS)
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[1][held]), pa.array(counts[0][held])], names=["bucket", "toxic", "other"])


def log_count_ratios(sample: DataFrame) -> DataFrame:
    """``bucket, ratio`` of the features that clearly lean to one side.

    The pseudo-counts follow the sizes of the classes, so a feature seen in
    few texts has a ratio near 0, not one that leans to the smaller class.
    """
    sizes = sample.groupBy().agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
    toxic, other = sizes.t or 0, (sizes.n or 0) - (sizes.t or 0)
    share = toxic / max(sizes.n, 1)
    counts = sample.select("toxic", "text").mapInArrow(_count, "bucket long, toxic long, other long") \
        .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    in_toxic, in_other = F.col("toxic") + SMOOTHING * share, F.col("other") + SMOOTHING * (1 - share)
    ratio = F.log(in_toxic / max(toxic, 1)) - F.log(in_other / max(other, 1))
    error = F.sqrt(1 / (in_toxic + share) + 1 / (in_other + 1 - share))
    return counts.select("bucket", ratio.alias("ratio"), error.alias("error")) \
        .where(F.abs("ratio") >= F.greatest(F.lit(LEAST_RATIO), CERTAINTY * F.col("error"))).select("bucket", "ratio")


def fit_weights(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features (``values`` at ``rows`` and ``columns``), by Adagrad on all rows."""
    weights, squares = np.zeros(width + 1), np.full(width + 1, 1e-6)
    for _ in range(STEPS):
        raw = np.bincount(rows, values * weights[columns], minlength=len(toxic)) + weights[-1]
        wrong = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - toxic) / len(toxic)
        slope = np.append(np.bincount(columns, values * wrong[rows], minlength=width) + PENALTY * weights[:-1], wrong.sum())
        squares += slope * slope
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights[:-1], float(weights[-1])


def train_classifier(labelled: DataFrame) -> Classifier:
    """Fit on ``text`` and ``toxic`` (0 or 1); rows without a label are left out.

    A null text counts as an empty one.  Without labelled rows, or with one
    label only, every text gets the same score.
    """
    sample = stored(labelled.where(F.col("toxic").isin(0, 1)).select(F.col("toxic").cast("long").alias("toxic"), "text"), "labelled")
    ratios = log_count_ratios(sample).orderBy("bucket").toPandas()
    weights, place = np.zeros(BUCKETS), np.full(BUCKETS, -1)
    wanted = place >= 0
    if len(ratios):
        place[ratios["bucket"]] = np.arange(len(ratios))
        wanted = place >= 0

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_groups(batch.column("text")):
                text, bucket = features(data, offsets, wanted)
                cuts = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, len(offsets) - 1),
                                                  pa.ListArray.from_arrays(pa.array(cuts), pa.array(bucket.astype(np.int32)))], names=["toxic", "buckets"])

    rows = sample.mapInArrow(held, "toxic long, buckets array<int>").orderBy("toxic", "buckets").toArrow()
    if not len(rows):
        return Classifier(weights, 0.0)
    lists = rows.column("buckets").combine_chunks()
    columns = place[lists.flatten().to_numpy()]
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    ratio = ratios["ratio"].to_numpy()
    fitted, bias = fit_weights(owner, columns, ratio[columns], rows.column("toxic").to_numpy(), len(ratio))
    weights[ratios["bucket"]] = fitted * ratio
    return Classifier(weights, bias)


def score_texts(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every row's whole text.

    A null or empty text gets the score that the share of toxic texts alone
    suggests.  Rows without an id, or with a shared one, are scored one by one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        wanted = weights != 0
        for batch in batches:
            raw = np.full(len(batch), bias)
            for first, data, offsets in utf8_groups(batch.column("text")):
                text, bucket = features(data, offsets, wanted)
                raw[first:first + len(offsets) - 1] += np.bincount(text, weights[bucket], minlength=len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(raw, -50, 50))))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def held_out() -> Column:
    """Documents whose labels are never learned from: one in ``HELD_OUT_FOLDS`` by a
    checksum of the id, and those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(True))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts with their label, of about ``rows`` documents outside the held-out ones.

    An id labelled twice counts as toxic if any of its labels says so.  The
    sampled labels go to all tasks, so no text moves; ``rows`` bounds them.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    classifier = train_classifier(labelled_sample(documents, read_table(spark, data_dir, "labels")))
    return score_texts(documents, classifier).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
