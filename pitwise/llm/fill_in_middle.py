"""Fill-in-the-middle texts: a document cut in three, with its middle moved to the end.

Cuts fall between words or between characters. Texts stay UTF-8 bytes throughout. An
index lists only the characters of more than one byte, with the bytes they take
beyond one; a binary search in it turns a count of characters into a byte position
and back, and between two of its entries both advance alike. Text in ASCII has an
empty index.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm import word_arrays as W
from pitwise.llm.worker_memory import let_go


class MultibyteIndex:
    """Converts positions between bytes and code points of UTF-8 data."""

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte_at]
        self.extra = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.char_at = self.byte_at - self.extra[:-1]

    def chars(self, byte: np.ndarray) -> np.ndarray:
        """Code points before each byte position, which must not lie inside a character."""
        return byte - self.extra[np.searchsorted(self.byte_at, byte)]

    def bytes(self, char: np.ndarray) -> np.ndarray:
        """Bytes before each code point."""
        return char + self.extra[np.searchsorted(self.char_at, char)]


def word_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the words of many texts end, and the ``n + 1`` offsets of the texts among them.

    White space belongs to the word after it; at the end of a text it is a word of its own.
    """
    blank = W.SPACE[data]
    end = np.zeros(len(data) + 1, bool)
    end[1:-1] = ~blank[:-1] & blank[1:]
    end[offsets] = True
    end[0] = False
    ends = np.flatnonzero(end)
    return ends, np.searchsorted(ends, offsets, "right")


@dataclass(frozen=True)
class Layout:
    """How texts are marked and how often: ``rate`` per cent are cut, ``suffix_first`` per cent of those begin with the suffix."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rate: int = 50
    suffix_first: int = 80
    seed: int = 42


def fill_in_middle(
    docs: DataFrame, layout: Layout = Layout(), unit: str = "word", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row of ``docs``.

    ``n`` counts the text's units, words or (``unit="char"``) code points, and the two
    cuts fall after 0 to ``n`` of them. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``, the text itself. Empty texts and
    those that hold a mark stay plain, so that ``restored`` is exact. Lengths are in
    code points and null for plain texts. All draws follow from the seed and the id
    alone: equal ids get equal draws, and a null id counts as an empty one. A null
    text is empty. Other columns are not read; an empty table gives an empty result.
    """
    if unit not in ("word", "char"):
        raise ValueError(f"unknown unit {unit!r}; expected word or char")
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"))
    prefix, suffix, middle = (mark.encode() for mark in (layout.prefix, layout.suffix, layout.middle))
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def draws(name: str) -> tuple[int, ...]:
        digest = hashlib.sha256(f"{layout.seed}:{name}".encode()).digest()
        return tuple(int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in W.small_batches(batches, 0):
            data, offsets = W.text_bytes(batch.column(0))
            index, start = MultibyteIndex(data), offsets[:-1]
            drawn = np.array([draws(name) for name in batch.column(2).to_pylist()], np.int64)
            if unit == "word":
                ends, first = word_ends(data, offsets)
                n = np.diff(first)
                ends = np.concatenate(([0], ends))  # entry k is the end of the k-th word, so entry first[i] is the start of text i
                place = lambda units: np.where(units > 0, ends[first[:-1] + units], start)
            else:
                first = index.chars(offsets)
                n = np.diff(first)
                place = lambda units: index.bytes(first[:-1] + units)
            cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
            low, high = place(cuts[:, 0]), place(cuts[:, 1])
            before, between = index.chars(low) - index.chars(start), index.chars(high) - index.chars(low)
            whole, forms, output = memoryview(np.ascontiguousarray(data)), [], []
            for i, (a, b, c, d) in enumerate(zip(start, low, high, offsets[1:])):
                text = bytes(whole[a:d])
                if not text or drawn[i, 2] % 100 >= layout.rate or prefix in text or suffix in text or middle in text:
                    forms.append("plain")
                    output.append(text)
                elif drawn[i, 3] % 100 < layout.suffix_first:
                    forms.append("spm")
                    output.append(b"".join((suffix, whole[c:d], prefix, whole[a:b], middle, whole[b:c])))
                else:
                    forms.append("psm")
                    output.append(b"".join((prefix, whole[a:b], suffix, whole[c:d], middle, whole[b:c])))
            plain = np.array([form == "plain" for form in forms], bool)
            lengths = [pa.array(x, pa.int64(), mask=plain) for x in (before, between)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(n, pa.int64()), pa.array(forms), *lengths, pa.array(output, pa.string())], names)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that ``fill_in_middle`` was given."""
    marks = "|".join(re.escape(mark) for mark in (layout.prefix, layout.suffix, layout.middle))
    part = F.split(output, marks, -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
