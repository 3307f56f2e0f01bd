"""Find benchmark items that leaked into training documents.

The items form a BM25 inverted index.  Every document is cut into overlapping
passages, twice as long as the longest item, and each passage is a query that
retrieves all items above a score, not only the best few.  An item counts as
leaked if its question and its answer both reappear in the passage.

Weights are scaled so that an item scores 1 against its own text.  Word
frequencies and lengths come from the whole benchmark, so scores don't depend on
how its items are dealt into indexes.

An item of fewer than five different words is common speech: it counts as leaked
only where it is the whole text of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.llm.storage import stored
from canicula.llm.words import find_words, utf8_groups, window_hashes
from canicula.sources.tables import read_table

MIN_SCORE = 0.6
MIN_QUESTION_OVERLAP = 0.5
MIN_ANSWER_OVERLAP = 0.5
COMMON_MASS = 0.2
SHINGLE = 5
BLOCK_POSTINGS = 64
INDEX_ITEMS = 20_000
K1, B = 1.2, 0.75
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"

# ASCII letters and digits and all bytes of longer characters stay, the rest separates words.
_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words and where each starts, in bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = find_words(_FOLD[data], np.array([0, len(data)]))
    return found.hashes, found.starts


class Frequencies(NamedTuple):
    """What the weights of words depend on, over all items of a benchmark."""

    items: int
    mean_words: float
    most_words: int
    terms: np.ndarray  # sorted
    holders: np.ndarray  # items that hold each term


def count_words(benchmark: DataFrame) -> Frequencies:
    """Frequencies over all items (``text`` in lower case); the driver holds one number for each different word."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_words(text)[0] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([len(h) for h in hashes], pa.int64()),
                pa.array([np.unique(h).view(np.int64) for h in hashes], pa.list_(pa.int64()))], names=["words", "terms"])

    counted = stored(benchmark.select("text").mapInArrow(words, "words long, terms array<long>"), "item-words")
    items, mean, most = counted.agg(F.count("words"), F.avg("words"), F.max("words")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("term").alias("holders")).toArrow()
    terms = held.column("term").to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return Frequencies(items, mean or 0.0, most or 0, terms[order], held.column("holders").to_numpy()[order])


class ItemIndex:
    """Inverted index of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], known: Frequencies):
        self.ids = np.array([i for i, _ in items], dtype=np.int64)
        self.words, answers = [], []
        for _, text in items:
            text = text.lower()
            hashes, starts = _words(text)
            self.words.append(hashes)
            last = max((text.rstrip(".!? \n").rfind(c) for c in ".!?\n"), default=-1)
            answers.append(int((starts > len(text[:last + 1].encode())).sum()) if last >= 0 else 0)
        sizes = np.array([len(w) for w in self.words])
        #: Words of each item that count as its answer: its last sentence, five words at least.
        self.answer_words = [min(n, max(a, SHINGLE)) for n, a in zip(sizes, answers)]
        self.common_speech = [len(np.unique(w)) < SHINGLE for w in self.words]
        self.passage_step = max(known.most_words, SHINGLE)

        owner = np.repeat(np.arange(len(items)), sizes)
        terms, term = np.unique(np.concatenate([*self.words, np.zeros(0, np.uint64)]), return_inverse=True)
        pairs, tf = np.unique(np.stack([term, owner]), axis=1, return_counts=True)
        term, item = pairs
        df = known.holders[np.searchsorted(known.terms, terms)]
        idf = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * sizes[item] / max(known.mean_words, 1))
        weight = idf[term] * tf * (K1 + 1) / (tf + norm)
        weight /= np.bincount(item, weight, minlength=len(items))[item]
        self.terms, self.items, self.weights = terms, item, weight
        self.first = np.searchsorted(term, np.arange(len(terms) + 1))
        self._pick_rare(term)

    @classmethod
    def restored(cls, arrays: dict) -> ItemIndex:
        """An index from the attributes of another, as sent to the executors."""
        index = cls.__new__(cls)
        vars(index).update(arrays)
        return index

    def _pick_rare(self, term: np.ndarray) -> None:
        """Leave out each item's lightest terms up to ``COMMON_MASS`` of its
        score: a passage that reaches the score must hold enough of the others."""
        order = np.lexsort((self.weights, self.items))
        item, weight = self.items[order], self.weights[order]
        before = np.cumsum(weight)
        heads = np.searchsorted(item, np.arange(len(self.ids)))
        mass = before - np.append(0, before)[heads][item]
        rare = np.zeros(len(order), dtype=bool)
        rare[order] = mass > COMMON_MASS
        self.left_out = np.bincount(self.items[~rare], self.weights[~rare], minlength=len(self.ids))
        self.rare_items, self.rare_weights = self.items[rare], self.weights[rare]
        self.rare_terms, counts = np.unique(term[rare], return_counts=True)
        self.rare_first = np.append(0, np.cumsum(counts))
        self.rare_hashes = self.terms[self.rare_terms]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.rare_hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def promising(self, hashes: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Passages whose rare terms leave room for a score of ``MIN_SCORE``.

        ``passage`` has the number of the later of the two passages that each
        word belongs to; the other is the one before.
        """
        at = np.flatnonzero(self.maybe[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        place = np.searchsorted(self.rare_hashes, hashes[at])
        known = place < len(self.rare_hashes)
        at, place = at[known], place[known]
        same = self.rare_hashes[place] == hashes[at]
        at, place = at[same], place[same]
        if not len(at):
            return at
        # Each term counts once in a passage.
        once = np.unique(np.append(passage[at], passage[at] - 1) * len(self.rare_hashes) + np.tile(place, 2))
        passage, place = np.divmod(once, len(self.rare_hashes))
        counts = np.diff(self.rare_first)[place]
        posting = np.arange(counts.sum()) + np.repeat(self.rare_first[place] - np.cumsum(counts) + counts, counts)
        keys, owner = np.unique(np.repeat(passage, counts) * len(self.ids) + self.rare_items[posting], return_inverse=True)
        score = np.bincount(owner, self.rare_weights[posting])
        reach = score + self.left_out[keys % len(self.ids)] >= MIN_SCORE - 1e-9
        return np.unique(keys[reach] // len(self.ids))

    def search(self, hashes: np.ndarray, threshold: float = MIN_SCORE) -> list[tuple[int, float]]:
        """All items scoring at least ``threshold`` against a passage's words.

        Block-max WAND: the lists' cursors move in item order; an item is scored
        only if the maxima of the lists that may hold it, and then those of
        their current blocks, reach the threshold.
        """
        hashes = np.unique(hashes)
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        lists = []
        for t in place[self.terms[place] == hashes]:
            items, weights = self.items[self.first[t]:self.first[t + 1]], self.weights[self.first[t]:self.first[t + 1]]
            cuts = np.arange(0, len(items), BLOCK_POSTINGS)
            lasts = items[np.minimum(cuts + BLOCK_POSTINGS, len(items)) - 1]
            peaks = np.maximum.reduceat(weights, cuts)
            lists.append([int(items[0]), 0, items.tolist(), weights.tolist(), lasts.tolist(), peaks.tolist(), float(peaks.max())])
        found, end = [], len(self.ids)

        def seek(cursor: list, item: int) -> None:
            at, items = cursor[1], cursor[2]
            at += int(np.searchsorted(items[at:], item)) if len(items) - at > 32 else sum(x < item for x in items[at:])
            cursor[1], cursor[0] = at, items[at] if at < len(items) else end

        while True:
            lists = sorted((c for c in lists if c[0] < end), key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for k, cursor in enumerate(lists):
                bound += cursor[6]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                return found
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            bound, jump = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else end
            for cursor in lists[:pivot + 1]:
                block = cursor[1] // BLOCK_POSTINGS
                while block < len(cursor[4]) and cursor[4][block] < item:
                    block += 1
                if block < len(cursor[4]):
                    bound += cursor[5][block]
                    jump = min(jump, cursor[4][block] + 1)
            if bound < threshold:
                for cursor in lists[:pivot + 1]:
                    seek(cursor, max(jump, item + 1))
                continue
            score = 0.0
            for cursor in lists[:pivot + 1]:
                seek(cursor, item)
                if cursor[0] == item:
                    score += cursor[3][cursor[1]]
                    seek(cursor, item + 1)
            if score >= threshold:
                found.append((item, score))

    def overlaps(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Share of the question's and of the answer's shingles that the passage holds."""
        words, answer = self.words[item], self.answer_words[item]
        width = min(SHINGLE, len(words))
        there = np.isin(window_hashes(words, width), window_hashes(passage, width))
        tail = answer - width + 1
        return float(there[:-tail].mean() if len(there) > tail else there.mean()), float(there[-tail:].mean())


def leaks_in(index: ItemIndex, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float, float, int]]:
    """For each row and item found in it: score, both overlaps and first word of the best passage."""
    step, best = index.passage_step, {}
    for row, data, offsets in utf8_groups(texts):
        words = find_words(_FOLD[data], offsets)
        sizes = np.diff(words.first)
        passages = sizes // step + 2
        base = np.cumsum(passages) - passages + 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.arange(len(words.hashes)) - words.first[owner]
        for p in index.promising(words.hashes, base[owner] + inside // step):
            d = int(np.searchsorted(base - 1, p, side="right")) - 1
            start = max(0, int(p - base[d]) * step)
            stop = int(p - base[d] + 2) * step
            whole = words.hashes[words.first[d]:words.first[d + 1]]
            text = whole[start:stop]
            for item, score in index.search(text):
                if index.common_speech[item] and not np.array_equal(whole, index.words[item]):
                    continue
                question, answer = index.overlaps(item, text)
                key = (row + d, item)
                if question >= MIN_QUESTION_OVERLAP and answer >= MIN_ANSWER_OVERLAP and score > best.get(key, (0,))[0]:
                    best[key] = (score, question, answer, start)
    return best


def _leaks(index: ItemIndex, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
        ("question_overlap", pa.float64()), ("answer_overlap", pa.float64()), ("first_word", pa.int64())])
    for batch in batches:
        best = leaks_in(index, batch.column("text"))
        if best:
            rows = [k[0] for k in best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(rows)), pa.array(index.ids[[k[1] for k in best]]),
                 *[pa.array([v[c] for v in best.values()], t) for c, t in enumerate(schema.types[2:])]], schema=schema)


def item_indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark in blocks of ``INDEX_ITEMS``, each as one small index sent to
    the executors.  Items without words are skipped."""
    items = benchmark.select("item_id", "text").where(F.col("text").rlike("[\\p{L}\\p{N}]"))
    known = count_words(items.select(F.lower("text").alias("text")))
    rows = ((r.item_id, r.text) for r in items.toLocalIterator())
    while block := list(islice(rows, INDEX_ITEMS)):
        yield benchmark.sparkSession.sparkContext.broadcast(vars(ItemIndex(block, known)))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: one row for each document and item,
    with the score, both overlaps and where the best passage starts.

    All documents are searched once for each block of items.  A null or empty
    text holds none.
    """
    texts = documents.select("doc_id", F.lower("text").alias("text"))
    found = documents.sparkSession.createDataFrame([], FOUND)
    for arrays in item_indexes(benchmark):
        found = found.unionByName(texts.mapInArrow(
            lambda batches, arrays=arrays: _leaks(ItemIndex.restored(arrays.value), batches), FOUND))
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    Each row is judged by its own text, so ids may be null or shared.
    """
    def holds_none(arrays: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            kept = np.ones(len(texts), dtype=bool)
            kept[[row for row, _ in leaks_in(ItemIndex.restored(arrays.value), texts)]] = False
            return pa.array(kept)

        return clean(F.lower("text"))

    for arrays in item_indexes(benchmark):
        documents = documents.where(holds_none(arrays))
    return documents
