"""Tell the language of texts with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over windows of fixed length; each
filter's largest response in a window feeds a softmax over the languages.  A
document's prediction is the mean over all its windows, weighted by their length.

The network sees text alone.  It is trained in numpy on a bounded sample of
labelled documents, ``SAMPLE_PER_LANGUAGE`` for each language at most on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.llm.words import utf8_groups
from canicula.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_CHARS = 400
HELD_OUT_FOLDS = 5
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EPOCHS = 8
BATCH = 64
LEARNING_RATE = 0.02
MIN_SCORE = 0.3
GROUP_BYTES = 1 << 17

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows of ``WINDOW`` bytes, padded with zeros.

    Returns the windows, with room for the widest filter at their ends, each
    window's text and its number of bytes.  An empty text has one empty window.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // WINDOW))
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    reach = WINDOW + WIDTHS[-1] - 1
    at = start[:, None] + np.arange(reach)
    inside = at < sizes[owner][:, None]
    padded = np.append(_FOLD[data], np.uint8(0))
    out = padded[np.where(inside, at + offsets[owner][:, None], len(data))]
    return out, owner, np.minimum(sizes[owner] - start, WINDOW)


class ByteNetwork:
    """Weights of the network: for every filter width and offset a table from byte to filters."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        for table in self.tables:
            table[:, 0] = 0
        self.weights = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        grown = np.exp(logits - logits.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)

    def train(self, texts: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Adagrad steps on shuffled batches; half of the windows are cut short
        at random, so that short texts are learned too."""
        random = np.random.default_rng(seed)
        values = [*self.tables, self.weights, self.bias]
        squares = [np.full_like(v, 1e-3) for v in values]
        share = np.bincount(labels, minlength=len(self.languages))
        balance = (len(labels) / np.maximum(share, 1) / max(1, (share > 0).sum()))[labels]
        for _ in range(EPOCHS):
            order = random.permutation(len(texts))
            for first in range(0, len(order), BATCH):
                rows = order[first:first + BATCH]
                seen = texts[rows].copy()
                cut = np.where(random.random(len(rows)) < 0.5, random.integers(4, WINDOW, len(rows)), seen.shape[1])
                seen[np.arange(seen.shape[1]) >= cut[:, None]] = 0
                peaks, places = [], []
                for w, table in zip(WIDTHS, self.tables):
                    reply = sum(table[k][seen[:, k:k + WINDOW]] for k in range(w))
                    places.append(reply.argmax(axis=1))
                    peaks.append(np.take_along_axis(reply, places[-1][:, None], 1)[:, 0])
                features = np.maximum(np.hstack(peaks), 0)
                wrong = self._softmax(features @ self.weights + self.bias)
                wrong[np.arange(len(rows)), labels[rows]] -= 1
                wrong *= (balance[rows] / len(rows))[:, None]
                back = (wrong @ self.weights.T) * (features > 0)
                steps = []
                for n, (w, table) in enumerate(zip(WIDTHS, self.tables)):
                    step, own = np.zeros_like(table), back[:, n * FILTERS:(n + 1) * FILTERS]
                    for k in range(w):
                        letter = seen[np.arange(len(rows))[:, None], places[n] + k]
                        np.add.at(step[k], (letter, np.arange(FILTERS)[None, :]), own)
                    step[:, 0] = 0
                    steps.append(step)
                for value, square, step in zip(values, squares, [*steps, features.T @ wrong, wrong.sum(axis=0)]):
                    square += step * step
                    value -= LEARNING_RATE * step / np.sqrt(square)

    def pair_tables(self) -> dict:
        """The filters as tables over pairs of bytes, which halves the look-ups."""
        (a2, b2), (a3, b3, c3), (a4, b4, c4, d4) = self.tables
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(-1, FILTERS)
        return {"languages": self.languages, "weights": self.weights, "bias": self.bias, "two": pair(a2, b2),
                "three": pair(a3, b3), "third": c3, "four": pair(a4, b4), "last": pair(c4, d4)}


def window_probabilities(net: dict, seen: np.ndarray) -> np.ndarray:
    """Probability of each language for each window."""
    pairs = seen[:, :-1].astype(np.int32) * 256 + seen[:, 1:]
    two = net["two"].take(pairs[:, :WINDOW], axis=0).max(axis=1)
    three = net["three"].take(pairs[:, :WINDOW], axis=0)
    three += net["third"].take(seen[:, 2:2 + WINDOW], axis=0)
    four = net["four"].take(pairs[:, :WINDOW], axis=0)
    four += net["last"].take(pairs[:, 2:2 + WINDOW], axis=0)
    features = np.maximum(np.hstack([two, three.max(axis=1), four.max(axis=1)]), 0)
    return ByteNetwork._softmax(features @ net["weights"] + net["bias"])


def told_languages(texts: pa.Array, net: dict) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text, as its number, and its probability."""
    best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
    for _, data, offsets in utf8_groups(texts, GROUP_BYTES):
        seen, owner, sizes = windows(data, offsets)
        weight = np.maximum(sizes, 1)[:, None]
        chances = np.concatenate([window_probabilities(net, seen[i:i + 512]) for i in range(0, len(seen), 512)]) * weight
        heads = np.searchsorted(owner, np.arange(len(offsets) - 1))
        mean = np.add.reduceat(chances, heads) / np.add.reduceat(weight, heads)
        best.append(mean.argmax(axis=1))
        score.append(mean.max(axis=1))
    return np.concatenate(best), np.minimum(np.concatenate(score), 1.0).astype(float)


def _predict(batches: Iterator[pa.RecordBatch], net: dict) -> Iterator[pa.RecordBatch]:
    names = np.array(net["languages"], dtype=object)
    for batch in batches:
        best, score = told_languages(batch.column("text"), net)
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], pa.array(names[best], pa.string()), pa.array(score)],
                                         names=[*kept, "lang_pred", "score"])


def train_network(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on a sample of ``labelled`` (doc_id, text, lang); None without usable rows.

    Each language gives about ``per_language`` documents, chosen by a hash of
    their id, and each of these a stretch of ``SAMPLE_CHARS`` characters.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    counts = sorted((r.lang, r["count"]) for r in usable.groupBy("lang").count().collect())
    if not counts:
        return None
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(v) for lang, n in counts for v in (lang, min(1.0, per_language / n))])
    start = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1).cast("int")
    rows = usable.where(luck < share[F.col("lang")]).select("doc_id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id or 0, r.text))
    texts = [r.text.encode() for r in rows]
    seen, owner, sizes = windows(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    languages = [lang for lang, _ in counts]
    labels = np.array([languages.index(r.lang) for r in rows], dtype=np.int64)[owner]
    network = ByteNetwork(languages)
    network.train(seen[sizes > 0], labels[sizes > 0])
    return network


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Language and score (0 to 1) of every whole text: ``doc_id, lang_pred, score``.

    A text that is null or has no letters is ``und`` with score 0, and so is every text without a network.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", has_letters(F.col("text")).alias("letters"), "text")
    if network is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = documents.sparkSession.sparkContext.broadcast(network.pair_tables())
    found = rows.mapInArrow(lambda batches: _predict(batches, net.value), f"doc_id {kind}, letters boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def held_out() -> Column:
    """Documents that take no part in training: one in ``HELD_OUT_FOLDS``, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    network = train_network(documents.where(~held_out()))
    return predict_languages(documents, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def recognised_documents(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language can be told: texts with letters that score ``min_score`` or more.

    Each row is judged by its own text, so ids may be null or shared; rows
    without an id take no part in training.  Without any labelled text, none can be told.
    """
    network = train_network(documents.where(~held_out()))
    if network is None:
        return documents.where(F.lit(False))
    net = documents.sparkSession.sparkContext.broadcast(network.pair_tables())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(told_languages(texts, net.value)[1])

    return documents.where(has_letters(F.col("text"))).where(score("text") >= min_score)
