"""Words, word hashes and shingles of whole texts, computed on Arrow buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Everything works on UTF-8 bytes in groups
of whole documents, so memory depends on the longest document, not on the
number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 19
GROUP_ROWS = 4096

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(20240229))
_LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[_WHITE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    """Words of one group of documents: byte bounds, 64-bit hashes, and for
    each document the index of its first word (one more entry at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into groups of whole documents.

    Yields the group's first row, its bytes and the documents' byte offsets.
    A null text counts as an empty one.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + group_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + GROUP_ROWS, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        factors = np.full(max(length, 1024), _STEP, dtype=np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
    return _powers


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte bounds of all words, and for each document the index of its first word."""
    inside = ~_WHITE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    tails = offsets[1:][offsets[1:] > 0] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Bounds and hashes of all words; ``lower`` treats A-Z as a-z."""
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), first)
    body = data[starts[0]:]
    at = starts - starts[0]
    gaps = np.diff(np.append(at, len(body)))
    place = np.arange(len(body)) - np.repeat(at, gaps)
    letters = _LETTER[_LOWER[body] if lower else body]
    letters *= _power_table(int(gaps.max()))[place]
    return Words(starts, ends, mix(np.add.reduceat(letters, at)), first)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` values from each position on; positions with too
    few values after them are left out.  Document bounds are the caller's."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total += hashes[k:k + count]
        total *= _STEP
    return mix(total)


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a window of ``width`` words of one document
    starts, and the documents' index for each."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    documents = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[documents] + first[documents], documents


def shingle_sets(words: Words, width: int = 5, bits: int = 52) -> tuple[np.ndarray, np.ndarray]:
    """Each document's set of ``width``-word shingles as sorted distinct
    hashes of ``bits`` bits.

    A document with fewer words has its whole sequence as one shingle; one
    without words has none.  Returns all values, and for each document the
    index of its first (one more entry at the end).
    """
    documents = len(words.first) - 1
    at, owner = window_starts(words.first, width)
    values = window_hashes(words.hashes, width)[at] if len(at) else np.zeros(0, np.uint64)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            there = sizes[short] > k
            whole[there] = (whole[there] + words.hashes[words.first[short[there]] + k]) * _STEP
        whole = mix(whole + sizes[short].astype(np.uint64))
        values, owner = np.concatenate([values, whole]), np.concatenate([owner, short])
    shift = np.uint64(bits)
    keyed = np.sort((owner.astype(np.uint64) << shift) | (values >> np.uint64(64 - bits)))
    if len(keyed):
        keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
    first = np.searchsorted(keyed, np.arange(documents, dtype=np.uint64) << shift)
    return keyed & np.uint64((1 << bits) - 1), np.append(first, len(keyed))
