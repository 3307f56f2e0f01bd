"""Find secrets in texts and tell them from harmless look-alikes.

Any long run of letters and digits that holds a digit, or capitals alone, is a
candidate, and so is every value that follows a word such as "password" and an
equals sign or colon, whatever its length and characters.  A random forest trained on labelled findings then judges it by its
length, its characters and the transitions between them, how much of it consists
of dictionary words, whether it is part of a path, and the words around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicula.llm.words import utf8_groups, word_bounds

MIN_LENGTH = 16
NEAR_CHARS = 48
MIN_SCORE = 0.5
MOST_LABELLED = 20_000
TREES = 40
DEPTH = 8
FOUND = "doc_id long, start long, length long, score double, is_secret boolean"

SECRET_WORDS = {"access", "api", "apikey", "auth", "bearer", "credential", "key", "passwd", "password", "private", "pwd", "secret", "token"}
HARMLESS_WORDS = {"build", "checksum", "commit", "digest", "etag", "hash", "id", "md5", "revision", "sha", "sha1", "sha256", "uuid", "version"}

_NAMES = tuple(w.encode() for w in sorted(SECRET_WORDS))
# A value in quotes, which may hold spaces, or else all up to the next space.
_VALUE = re.compile(rb"""[=:>]*\s*(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|(\S+))""")

# Characters of a run stay; anything else ends one.
_RUN = np.full(256, 32, dtype=np.uint8)
for _c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-":
    _RUN[_c] = _c
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_LOWER = np.isin(np.arange(256), np.arange(97, 123))


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3


class Judge:
    """Features of candidates, and a random forest over them."""

    def __init__(self, labelled: list[tuple[str, str, str, bool]], trees: int = TREES, depth: int = DEPTH, seed: int = 5):
        """``labelled`` has text before, candidate, text after, and whether it is a secret."""
        near = Counter(w for before, _, after, _ in labelled for w in re.findall(r"[a-z]{4,}", f"{before} {after}".lower()))
        self.words = frozenset(near)
        pairs = Counter(p for w, n in near.items() for p in zip(f" {w}", f"{w} ") for _ in range(min(n, 5)))
        total = max(1, sum(pairs.values()))
        self.transitions = {a + b: log2(n / total) for (a, b), n in pairs.items()}
        self.unknown = log2(0.5 / total)
        self.trees: list[list[tuple]] = []
        if not labelled:
            return
        x = np.array([self.features(b, c, a) for b, c, a, _ in labelled])
        y = np.array([bool(s) for *_, s in labelled], dtype=float)
        random = np.random.default_rng(seed)
        for _ in range(trees):
            rows, nodes = random.integers(0, len(y), len(y)), []
            self._grow(x[rows], y[rows], depth, random, nodes)
            self.trees.append(nodes)

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int, random: np.random.Generator, nodes: list[tuple]) -> int:
        """Add the node for these rows and what is below it; split where the Gini impurity falls most."""
        here, best = len(nodes), (y.mean() * (1 - y.mean()) - 1e-9, -1, 0.0)
        nodes.append((-1, float(y.mean()), 0, 0))
        if depth and 0 < y.mean() < 1:
            for f in random.choice(x.shape[1], max(1, round(x.shape[1] ** 0.5)), replace=False):
                for cut in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 15))):
                    left = x[:, f] <= cut
                    share = left.mean()
                    if 0 < share < 1:
                        a, b = y[left].mean(), y[~left].mean()
                        best = min(best, (share * a * (1 - a) + (1 - share) * b * (1 - b), int(f), float(cut)))
            if best[1] >= 0:
                left = x[:, best[1]] <= best[2]
                below = self._grow(x[left], y[left], depth - 1, random, nodes), self._grow(x[~left], y[~left], depth - 1, random, nodes)
                nodes[here] = (best[1], best[2], *below)
        return here

    def covered(self, text: str) -> float:
        """Share of the characters that lie in dictionary words, longest first from the left."""
        text, at, inside = text.lower(), 0, 0
        while at < len(text):
            size = next((n for n in range(min(16, len(text) - at), 3, -1) if text[at:at + n] in self.words), 0)
            inside += size
            at += size or 1
        return inside / len(text)

    def features(self, before: str, candidate: str, after: str) -> list[float]:
        size, kinds = len(candidate), [_kind(c) for c in candidate]
        counts = Counter(candidate)
        low = f" {candidate.lower()} "
        near = re.findall(r"[a-z0-9]+", before.lower())[-3:]
        return [
            size, *(kinds.count(k) / size for k in range(4)), sum(c in "0123456789abcdef" for c in candidate) / size,
            -sum(n / size * log2(n / size) for n in counts.values()), sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            sum(self.transitions.get(low[k:k + 2], self.unknown) for k in range(size + 1)) / (size + 1), self.covered(candidate),
            candidate.count("/") + before[-1:].count("/") + after[:1].count("/"), before[-1:] in ("=", '"', "'", ":"),
            any(w in SECRET_WORDS for w in near), any(w in HARMLESS_WORDS for w in near)]

    def score(self, before: str, candidate: str, after: str) -> float:
        """Share of the trees' votes for a secret; 0 without training."""
        values, votes = self.features(before, candidate, after), 0.0
        for nodes in self.trees:
            feature, cut, left, right = nodes[0]
            while feature >= 0:
                feature, cut, left, right = nodes[left if values[feature] <= cut else right]
            votes += cut
        return votes / max(1, len(self.trees))


def _named_values(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte bounds of the values that follow a secret word and ``=`` or ``:``."""
    raw, signs = data.tobytes(), np.flatnonzero((data == ord("=")) | (data == ord(":")))
    for sign, d in zip(signs.tolist(), (np.searchsorted(offsets, signs, side="right") - 1).tolist()):
        name = raw[max(int(offsets[d]), sign - NEAR_CHARS):sign].rstrip(b" \t\"'`\\])")
        if name.lower().endswith(_NAMES) and (value := _VALUE.match(raw, sign + 1, int(offsets[d + 1]))):
            start, end = value.span(value.lastindex)
            if value.lastindex == 4:
                end = start + len(value[4].rstrip(b",;"))
            if end > start:
                yield start, end


def _scan(batches: Iterator[pa.RecordBatch], judge: Judge) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in FOUND.split(", ")]
    for batch in batches:
        ids, rows = batch.column("doc_id").to_pylist(), []
        for row, data, offsets in utf8_groups(batch.column("text")):
            starts, ends, _ = word_bounds(_RUN[data], offsets)
            long = np.flatnonzero(ends - starts >= MIN_LENGTH)
            digits, lower = (np.append(0, np.cumsum(table[data])) for table in (_DIGIT, _LOWER))
            a, b = starts[long], ends[long]
            runs = long[(digits[b] > digits[a]) | (lower[b] == lower[a])]
            for a, b in sorted({*zip(starts[runs].tolist(), ends[runs].tolist()), *_named_values(data, offsets)}):
                d = int(np.searchsorted(offsets, a, side="right")) - 1
                top, end = int(offsets[d]), int(offsets[d + 1])
                text = lambda i, j: data[i:j].tobytes().decode(errors="ignore")
                score = judge.score(text(max(top, a - NEAR_CHARS), a), text(a, b), text(b, min(end, b + NEAR_CHARS)))
                rows.append((ids[row + d], len(text(top, a)), len(text(a, b)), score, score >= MIN_SCORE))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def train_judge(findings: DataFrame, most: int = MOST_LABELLED) -> Judge:
    """Train on labelled findings: ``before, candidate, after`` and ``is_secret``.

    At most ``most`` findings are used, chosen by a hash of the candidate.  Rows
    without candidate or label are left out; null surroundings count as empty.
    """
    rows = findings.where("candidate <> '' and is_secret is not null").select(
        F.coalesce("before", F.lit("")).alias("before"), "candidate", F.coalesce("after", F.lit("")).alias("after"), "is_secret") \
        .orderBy(F.xxhash64("candidate"), "before", "after", "is_secret").limit(most).collect()
    return Judge([tuple(r) for r in rows])


def find_secrets(documents: DataFrame, judge: Judge) -> DataFrame:
    """Every candidate in every whole text, with its place in characters, its
    score and whether it counts as a secret; the candidate itself is not repeated.

    A value and a long run inside it are candidates of their own.  A null or
    empty text has none.
    """
    learned = documents.sparkSession.sparkContext.broadcast(vars(judge))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Judge.__new__(Judge)
        vars(known).update(learned.value)
        return _scan(batches, known)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FOUND)
