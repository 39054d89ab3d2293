"""Pseudo-random permutations of 0 to n - 1 that need no table and no sorting."""

from __future__ import annotations

import numpy as np

_ROUNDS = 6


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every bit of the input changes about half of the output's."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(places: np.ndarray, size: int, *key: int) -> np.ndarray:
    """Where a keyed permutation of ``size`` places puts each of ``places``.

    A Feistel network permutes the next even power of two; a result outside the
    range is sent through again until it falls inside (cycle-walking), so the
    range itself is permuted. The same key and size give the same permutation on
    every machine.
    """
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    seeds = np.random.SeedSequence([k % (1 << 64) for k in key]).generate_state(_ROUNDS, np.uint64)
    out = np.asarray(places).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & low
        for seed in seeds:
            left, right = right, left ^ (_mixed(right + seed) & low)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)
