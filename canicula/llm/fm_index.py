"""Compressed full-text index over sequences of word codes.

The index keeps the Burrows-Wheeler transform of all segments in a wavelet
matrix: one bit vector for each bit of a symbol, with counts every 64 bits.
Searching goes backward, word by word, for many patterns at a time.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    size = len(text)
    bits = np.uint64(max(1, int(size).bit_length()))
    place = np.arange(size, dtype=np.uint64)
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.uint64), 1
    while True:
        after = np.zeros(size, np.uint64)
        after[:size - width] = rank[width:] + np.uint64(1)
        if 3 * int(bits) <= 64:
            keys = np.sort((rank << (bits + bits)) | (after << bits) | place)
            order, keys = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), keys >> bits
        else:
            keys = (rank << bits) | after
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
        new = np.append(np.uint64(0), np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64))
        rank[order] = new
        width *= 2
        if width >= size or int(new[-1]) == size - 1:
            return order


class FmIndex:
    """Index of segments (codes one after another, with each one's length).

    Each segment has a weight, the number of places where it stands; the weight
    of a pattern is the number of places where it starts, counted in that way.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, weights: np.ndarray):
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        letters, symbols = np.unique(codes, return_inverse=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        self.text = np.zeros(len(codes) + len(sizes), np.int64)  # 0 ends each segment
        self.text[np.arange(len(codes)) + owner] = symbols + 1
        order = suffix_order(self.text)
        self.places = np.append(0, np.cumsum(np.repeat(weights, sizes + 1)[order]))
        counts = np.bincount(self.text, minlength=len(letters) + 1)
        row = self.text[order - 1]
        self.levels = []
        for bit in reversed(range(len(letters).bit_length())):
            ones = (row >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))[:-1]
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        # Where a symbol's run starts after the last level, against where its suffixes start.
        symbol = np.arange(len(letters) + 1)
        self.shift = np.cumsum(counts) - counts - self._down(symbol, np.zeros(len(symbol), np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions through the levels of the wavelet matrix."""
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def repeated_lengths(self, ends: np.ndarray, most: np.ndarray, weight: int = 2) -> np.ndarray:
        """For each end position in the text, how many words up to it also stand
        elsewhere: the longest stretch of weight ``weight`` or more, ``most`` words at most."""
        length = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(most > 0)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), len(self.text))
        while len(active):
            symbol = self.text[ends[active] - 1 - length[active]]
            both = self._down(np.tile(symbol, 2), np.concatenate([low, high])) + np.tile(self.shift[symbol], 2)
            low, high = both[:len(active)], both[len(active):]
            found = self.places[high] - self.places[low] >= weight
            length[active[found]] += 1
            going = found & (length[active] < most[active])
            active, low, high = active[going], low[going], high[going]
        return length

    def repeated_windows(self, width: int) -> np.ndarray:
        """For each segment, a bit for each window of ``width`` words (64 at most)
        that also starts elsewhere."""
        sizes = np.diff(np.append(self.starts, len(self.text))) - 1
        windows = sizes - width + 1
        bits = np.zeros(len(sizes), np.uint64)
        lane, at, whole = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), np.ones(len(sizes), dtype=bool)
        while len(lane):
            # Try all that is left of a segment at once, then single windows.
            span = np.where(whole, sizes[lane] - at, width)
            length = self.repeated_lengths(self.starts[lane] + at + span, span)
            full = length == span
            count = np.where(full, np.where(whole, windows[lane] - at, 1), 0).astype(np.uint64)
            ones = np.where(count >= 64, ~np.uint64(0), (np.uint64(1) << (count & np.uint64(63))) - np.uint64(1))
            bits[lane] |= ones << at.astype(np.uint64)
            # A window that fails holds a stretch found nowhere else, and so do all windows up to that stretch's first word.
            step = np.where(full, count.astype(np.int64), np.where(whole, 0, width - length))
            at, whole = at + step, ~whole & ~full
            going = at < windows[lane]
            lane, at, whole = lane[going], at[going], whole[going]
        return bits
