"""Pseudorandom permutations of 0 .. size-1 that need no table.

A Feistel network permutes the smallest power of four that covers ``size``;
a value that lands outside is put through again until it falls inside
(cycle walking).  Any position can be mapped, or mapped back, on its own.
"""

from __future__ import annotations

import numpy as np

from canicula.llm.words import mix

ROUNDS = 4


def _walk(values: np.ndarray, size: int, key: int, rounds: range) -> np.ndarray:
    if size <= 1:
        return np.zeros(len(values), np.int64)
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % (1 << 63)))

    def once(v: np.ndarray) -> np.ndarray:
        left, right = v >> half, v & mask
        if rounds.step > 0:
            for r in rounds:
                left, right = right, left ^ (mix(right ^ keys[r]) & mask)
        else:
            for r in rounds:
                left, right = right ^ (mix(left ^ keys[r]) & mask), left
        return (left << half) | right

    out = once(np.asarray(values).astype(np.uint64))
    while (outside := out >= np.uint64(size)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where the permutation with this key sends each value (0 .. size-1)."""
    return _walk(values, size, key, range(ROUNDS))


def unpermute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """The values that ``permute`` sends to these."""
    return _walk(values, size, key, range(ROUNDS - 1, -1, -1))


def permute_each(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``permute`` with a size and key for each value; rows that share both are mapped together."""
    out = np.zeros(len(values), np.int64)
    pairs, owner = np.unique(np.stack([sizes, keys]), axis=1, return_inverse=True)
    owner = owner.ravel()
    for k in range(pairs.shape[1]):
        rows = owner == k
        out[rows] = permute(values[rows], int(pairs[0, k]), int(pairs[1, k]))
    return out
