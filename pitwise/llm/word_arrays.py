"""Word and shingle hashes of whole Arrow text columns, computed in NumPy.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
The bytes of many texts are hashed at once: a polynomial hash is a difference of
running sums, so no Python code runs per word. Memory is about 40 bytes for each
byte of the longest piece, which is half a megabyte or one single longer word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the ``n + 1`` offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end just after white space."""
    at, n = 0, len(data)
    while at < n:
        end, step = min(at + PIECE_BYTES, n), PIECE_BYTES
        while end < n:
            spaces = np.flatnonzero(SPACE[data[end - step : end]])
            if len(spaces):
                end = end - step + int(spaces[-1]) + 1
                break
            step = min(PIECE_BYTES, n - end)
            end += step
        yield at, end
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and the ``n + 1`` word offsets of the texts."""
    hashes, begins = [], []
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    for lo, hi in _pieces(data):
        part = data[lo:hi]
        word = ~SPACE[part]
        begin, end = word.copy(), word.copy()
        begin[1:] &= ~word[:-1] | first[lo + 1 : hi]
        end[:-1] &= ~word[1:] | first[lo + 1 : hi]
        begin, end = np.flatnonzero(begin), np.flatnonzero(end)
        power, inverse = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * power[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[end + 1] - sums[begin]) * inverse[begin]))
        begins.append(begin + lo)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words of each text, and their ``n + 1`` offsets.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    full = np.maximum(counts - size + 1, 0)
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        total[: len(words) - k] += words[k:] * factor
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:  # at most size - 1 words each
        own = words[offsets[i] : offsets[i + 1]]
        total[offsets[i]] = np.bitwise_xor.reduce(mixed(own + np.arange(1, len(own) + 1, dtype=np.uint64)))
    made = np.where(counts > 0, np.maximum(full, 1), 0)
    ends = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], made)
    return mixed(total[at]), ends


def small_batches(batches: Iterator[pa.RecordBatch], text: int, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that column ``text`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        offsets = text_bytes(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
