"""Encoding whole texts through a cache of their pieces.

No token of a byte-level BPE spans the place where white space begins, nor the
one where a letter is followed by an ASCII digit or mark. Texts are cut at such
places; each distinct piece is encoded once and looked up afterwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np

#: All characters with the Unicode property White_Space, as ranges.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PIECE = re.compile(
    rf"[{WHITE_SPACE}]*+[{_LATIN}]++(?=[{WHITE_SPACE}!-@\[-`{{-~]|\Z)|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
)


_SPACE_AFTER_SPACE = re.compile(f"[{WHITE_SPACE}] ")


class _Cache(dict):
    """Makes what it lacks; keeps the last ``most`` entries and those used since, but no very long keys."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class CachedEncoder:
    """Encodes texts by ``encode``, a function from a piece to its ids.

    Most texts can be cut at single spaces, which is the cheapest cut; what stands
    between two spaces is looked up first, its pieces only if that is new.
    """

    def __init__(self, encode: Callable[[str], list[int]], most: int = 250_000):
        self._encode = lambda piece: array("I", encode(piece)).tobytes()
        self._pieces = _Cache(self._encode, most // 8)
        self._after_space = _Cache(self._new_part, most)

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))

    def _new_part(self, part: str) -> bytes:
        if part.isalpha():
            return self._encode(" " + part)
        first, *rest = _PIECE.findall(" " + part)
        word = first[1:]
        begin = self._after_space[word] if word.isalpha() else self._pieces[first]
        return begin + b"".join(map(self._pieces.__getitem__, rest))

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; a null text has none."""
        if not text or _SPACE_AFTER_SPACE.search(text):
            return np.frombuffer(self._whole(text or ""), np.uint32)
        first, *rest = text.split(" ")
        return np.frombuffer(self._whole(first) + b"".join(map(self._after_space.__getitem__, rest)), np.uint32)
