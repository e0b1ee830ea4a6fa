"""Document quality: an additive model over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm import word_arrays as W
from pitwise.llm.additive_model import AdditiveModel, fit
from pitwise.llm.storage import row_address, saved, with_files, without_rows
from pitwise.llm.worker_memory import let_go

FEATURES = (
    "log words", "letters a word", "capital share", "digit share", "mark share", "exclamation share", "other-byte share",
    "stops a word", "line breaks a word", "distinct word share", "repeated neighbour share", "one-mark word share",
)
#: Most labels, and most different labelled documents, that a model is fitted on.
TRAINING_ROWS = 40_000

_ORD = np.arange(256)
_CLASSES = {
    "upper": (_ORD >= 65) & (_ORD <= 90),
    "lower": (_ORD >= 97) & (_ORD <= 122),
    "digit": (_ORD >= 48) & (_ORD <= 57),
    "mark": np.isin(_ORD, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "exclamation": _ORD == 33,
    "other": _ORD >= 128,
    "stop": np.isin(_ORD, list(b".?!")),
    "break": _ORD == 10,
}


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a text without words has zeros."""
    data, offsets = W.text_bytes(column)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets]).astype(float)

    n = {name: count(table[data]) for name, table in _CLASSES.items()}
    words, ends = W.word_hashes(data, offsets)
    text, total = np.repeat(np.arange(len(offsets) - 1), np.diff(ends)), np.diff(ends).astype(float)
    distinct = np.unique((text.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    blank = W.SPACE[data]
    alone = ~blank & np.concatenate(([True], blank[:-1]))[: len(data)] & np.concatenate((blank[1:], [True]))[: len(data)]
    alone &= ~(_CLASSES["upper"] | _CLASSES["lower"] | _CLASSES["digit"] | _CLASSES["other"])[data]
    per_text = lambda flags: np.bincount(text[flags], minlength=len(total)).astype(float)
    letters = n["upper"] + n["lower"]
    per_word, size = np.maximum(total, 1), np.maximum(count(~blank), 1)
    return np.stack([
        np.log1p(total), size / per_word * (total > 0), n["upper"] / np.maximum(letters, 1), n["digit"] / size, n["mark"] / size,
        n["exclamation"] / size, n["other"] / size, n["stop"] / per_word, n["break"] / per_word,
        np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=len(total)) / per_word,
        per_text(again) / per_word, count(alone) / per_word,
    ], axis=1)


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """True for one in ``parts`` ids, by their checksum, and for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(True))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn the label of documents that are not ``held_out``.

    If more than ``most`` are labelled, those with the smallest hash of their id
    are used. Rows without a label or id are not; a repeated id counts each time.
    Rows alike in id, label and statistics are collected as one with their number,
    and the bound holds for the rows collected as well.
    """
    usable = labels.where(F.col(label_col).isNotNull() & ~held_out(F.col(id_col)))
    chosen = usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(most)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches, 0):
            x = pa.FixedSizeListArray.from_arrays(pa.array(text_statistics(batch.column(0)).ravel()), len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), x.cast(pa.list_(pa.float64()))], ["id", "y", "x"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id")).join(F.broadcast(chosen), "id").select("text", "id", "y")
    id_type = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInArrow(measure, f"id {id_type}, y double, x array<double>").groupBy("id", "y", "x").agg(F.count("*").alias("times"))
    measured = saved(measured, "measured")
    if measured.count() > most:
        measured = measured.orderBy(F.xxhash64("id"), "id", "y", "x").limit(most)
    found = measured.orderBy("id", "y", "x").toArrow()
    x = np.array(found["x"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit(x, found["y"].to_numpy(), found["times"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[Column], text_col: str = "text") -> DataFrame:
    """``score`` of every text, from 0 to 1, after the columns ``keep``; a null text is empty."""
    rows = docs.select(F.col(text_col).alias("text"), F.struct(*keep).alias("own"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in W.small_batches(batches, 0, 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(model.score(text_statistics(batch.column(0))))], ["own", "score"])

    return rows.mapInArrow(run, f"own {rows.schema['own'].dataType.simpleString()}, score double").select("own.*", "score")


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that score below ``threshold``, all columns unchanged."""
    docs = with_files(docs)
    model = fit_quality(docs, labels, id_col, text_col)
    scored = score_quality(docs, model, [row_address(docs).alias("address")], text_col)
    return without_rows(docs, saved(scored.where(F.col("score") < threshold).select("address.*"), "rejected"))
