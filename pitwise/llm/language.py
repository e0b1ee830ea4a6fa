"""Language of each part of a text, for texts in one language or several.

Words are runs of letters. The script of a word narrows its languages to those that
are written in it. Among them, a word scores the log-likelihood of its letters, each
seen with its two neighbours; hashed tables hold these for each language. A Viterbi
pass then labels all words of a text at once, where each change of language costs a
penalty, so a foreign name changes nothing and a foreign paragraph does.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.llm import word_arrays as W
from pitwise.llm.worker_memory import let_go

#: First and last code point of the blocks of each script. Other letters are of script 0.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F), (0xA8E0, 0xA8FF)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xA960, 0xA97F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Mongolian": [(0x1800, 0x18AF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x2E80, 0x2FDF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SLOTS = 1 << 16
#: A language is written in a script if at least this share of its letters is.
SCRIPT_SHARE = 0.01
#: Documents of each language that a model learns from, about.
TRAINING_DOCUMENTS = 20_000
#: Score of a word in a language that is not written in its script.
_EXCLUDED = np.float32(-1e4)


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: kind (1 letter, 2 mark on a letter, 0 other), lower case and script number."""
    kind = np.zeros(0x110000, np.uint8)
    lower, script = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, np.uint8)
    for code in [*range(0x41, 0xD800), *range(0xF900, 0x1F000), *range(0x20000, 0x323B0)]:
        c = chr(code)
        kind[code] = {"L": 1, "M": 2}.get(unicodedata.category(c)[0], 0)
        if len(c.lower()) == 1:
            lower[code] = ord(c.lower())
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = number
    return kind, lower, script


@dataclass
class Words:
    """The words of many texts: text number, place and length in characters, script; a slot for each letter and their first places."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    slots: np.ndarray
    first: np.ndarray


def letter_words(texts: list[str]) -> Words:
    """Cut texts into runs of letters; ``start`` counts characters from the beginning of the text."""
    kinds, lowers, scripts = character_tables()
    codes = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    kind = kinds[codes]
    inside = kind > 0
    begin, end = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    at = np.flatnonzero(inside)
    folded = np.where(inside, lowers[codes], 0).astype(np.uint64)
    context = (folded[at - 1] << np.uint64(42)) | (folded[at] << np.uint64(21)) | folded[at + 1]
    places = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))) + 1
    text = np.searchsorted(places, begin, "right") - 1
    slots = (W.mixed(context) % np.uint64(SLOTS)).astype(np.uint16)
    return Words(text, begin - places[text], end - begin, scripts[codes[begin]], slots, np.searchsorted(at, begin))


def best_labels(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each row of ``scores`` on the best path through each text.

    A path gains the scores of its labels and loses ``penalty`` for each change. All
    texts advance together, one row at a time. Texts in which no other label gains
    half a penalty over the best single one, whatever the stretch, keep that one.
    """
    n, lengths = len(scores), np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    totals = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=float)))
    single = (totals[offsets[1:]] - totals[offsets[:-1]]).argmax(axis=1)
    labels = single[text]
    mixed = np.zeros(len(lengths), bool)
    for other in range(scores.shape[1]):
        gain = np.cumsum(scores[:, other].astype(float) - scores[np.arange(n), labels])
        # The lowest sum so far within the text: sums of later texts are moved below all earlier ones.
        shift = text * (gain.max(initial=0) - gain.min(initial=0) + 1)
        before = np.concatenate(([0.0], gain[:-1])) - shift
        mixed[text[gain - shift - np.minimum.accumulate(before) > penalty / 2]] = True

    order = np.flatnonzero(mixed)
    order = order[np.argsort(-lengths[order], kind="stable")]
    start, length = offsets[order], lengths[order]
    active = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), "right")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    came, changed = np.zeros(n, np.int16), np.zeros(scores.shape, bool)
    for t, m in enumerate(active):
        v, at = value[:m], start[:m] + t
        came[at] = v.argmax(axis=1)
        v -= v.max(axis=1, keepdims=True)
        if t:
            changed[at] = v < -penalty
            np.maximum(v, -penalty, out=v)
        v += scores[at]
    state = value.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = start[:m] + t
        labels[at] = state[:m]
        state[:m] = np.where(changed[at, state[:m]], came[at], state[:m])
    return labels


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, log-likelihoods of the slots and whether a language is written in a script."""

    languages: tuple[str, ...]
    table: np.ndarray
    written: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.empty((len(words.start), len(self.languages)), np.float32)
        for k, row in enumerate(self.table):
            scores[:, k] = np.add.reduceat(row[words.slots], words.first) if len(words.first) else 0
        scores -= scores.max(axis=1, initial=-np.inf, keepdims=True)
        known = self.written.any(axis=0)[words.script]
        scores[~self.written[:, words.script].T & known[:, None]] = _EXCLUDED
        return scores


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from whole texts whose language is known.

    Of a language with more than ``most`` documents, that many, give or take, are
    chosen by a hash of their id. Rows with a null language teach nothing. Without
    any labelled letter the model knows no language.
    """
    counts = {r[0]: r[1] for r in docs.where(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((0, SLOTS), np.float32), np.zeros((0, len(SCRIPTS) + 1), bool))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, most / counts[lang]))])
    unit = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    number = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col(lang_col)) - 1
    rows = docs.where(F.col(lang_col).isNotNull() & (unit < share[F.col(lang_col)])).select(F.col(text_col).alias("text"), number.cast("int").alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        total = np.zeros((len(languages), SLOTS + len(SCRIPTS) + 1), np.int64)
        for batch in W.small_batches(batches, 0, 1 << 20):
            words, lang = letter_words([t or "" for t in batch.column(0).to_pylist()]), batch.column(1).to_numpy()
            letters = np.diff(np.append(words.first, len(words.slots)))
            for k in np.unique(lang):
                own = lang[words.text] == k
                total[k, :SLOTS] += np.bincount(words.slots[np.repeat(own, letters)], minlength=SLOTS)
                total[k, SLOTS:] += np.bincount(words.script[own], letters[own], len(SCRIPTS) + 1).astype(np.int64)
        k, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(k, pa.int32()), pa.array(slot, pa.int32()), pa.array(total[k, slot])], ["lang", "slot", "n"])

    found = rows.mapInArrow(count, "lang int, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((len(languages), SLOTS + len(SCRIPTS) + 1))
    total[found["lang"].to_numpy(), found["slot"].to_numpy()] = found["n"].to_numpy()
    grams, scripts = total[:, :SLOTS] + 0.1, total[:, SLOTS:]
    table = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, table, scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 20.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang, score, spans`` for each row of ``docs``.

    ``spans`` lists ``(start, length, lang)``, in characters, of stretches in one
    language, from its first word to its last. ``lang`` is the language of most
    letters and ``score`` their share; ties go to the language first in order. A text
    that is null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language. Other columns are not read, repeated rows stay, and an
    empty table gives an empty result.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    names = pa.array([*model.languages, "und"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        size = max(len(model.languages), 1)
        for batch in W.small_batches(batches, 0, 1 << 20):
            n = batch.num_rows
            words = letter_words([t or "" for t in batch.column(0).to_pylist()])
            offsets = np.searchsorted(words.text, np.arange(n + 1))
            label = best_labels(model.word_scores(words), offsets, penalty) if model.languages else np.zeros(0, np.int64)
            if not model.languages:
                offsets, words = np.zeros(n + 1, np.int64), letter_words([])
            letters = np.bincount(words.text * size + label, words.length, n * size).reshape(n, size)
            total = letters.sum(axis=1)
            first = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
            last = np.append(first[1:], len(label))[: len(first)] - 1
            ends = np.searchsorted(first, offsets).astype(np.int32)
            parts = [pa.array(words.start[first]), pa.array(words.start[last] + words.length[last] - words.start[first]), names.take(pa.array(label[first]))]
            spans = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(parts, ["start", "length", "lang"]))
            lang = names.take(pa.array(np.where(total > 0, letters.argmax(axis=1), len(names) - 1)))
            score = pa.array(letters.max(axis=1) / np.maximum(total, 1))
            yield pa.RecordBatch.from_arrays([batch.column(1), lang, score, spans], ["doc_id", "lang", "score", "spans"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, lang string, score double, spans array<struct<start:long,length:long,lang:string>>")
