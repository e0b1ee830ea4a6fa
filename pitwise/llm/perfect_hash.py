"""A minimal perfect hash for distinct 128-bit keys, built and read with NumPy.

Keys are thrown into a bit array a little larger than their number; those that
land alone keep their place and the others go on to a next, smaller array. The
number of set bits before a key's bit is its slot, so n keys fill slots 0 to n-1.
"""

from __future__ import annotations

import numpy as np

from pitwise.llm.word_arrays import mixed

SPARE = 1.5


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
    return (mixed(keys[:, 0] + salt) ^ mixed(keys[:, 1] - salt)) % np.uint64(size)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sizes, bits)`` for an ``(n, 2)`` array of distinct unsigned 64-bit pairs."""
    sizes, levels = [], []
    while len(keys):
        sizes.append(max(8, int(len(keys) * SPARE)))
        at = _places(keys, len(sizes), sizes[-1])
        alone = np.bincount(at.astype(np.int64), minlength=sizes[-1]) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
        if len(sizes) > 200:
            raise ValueError("keys repeat")
    return np.array(sizes, np.int64), np.packbits(np.concatenate(levels)) if levels else np.zeros(0, np.uint8)


def slots(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that was not built in gets any slot, or -1."""
    bits = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
    before = np.cumsum(bits) - bits
    out, open_keys, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes, 1):
        at = _places(keys[open_keys], level, int(size)).astype(np.int64) + start
        hit = bits[at]
        out[open_keys[hit]] = before[at[hit]]
        open_keys, start = open_keys[~hit], start + int(size)
    return out
