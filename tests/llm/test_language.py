"""Language labels: the best path against all paths, made-up mixed texts and held-out documents."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwise.llm import quality
from pitwise.llm.language import best_labels, fit_languages, label_languages, letter_words

SCHEMA = "doc_id long, text string, lang string, score string, spans string"


def test_best_labels_beat_all_other_paths():
    rng = np.random.default_rng(8)
    lengths = [0, 1, 7, 0, 6, 7, 3, 0]
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    for spread in (0.5, 2, 6):
        scores = rng.normal(0, spread, (offsets[-1], 3)).astype(np.float32)
        found = best_labels(scores, offsets, 2.0)
        worth = lambda own, path: own[np.arange(len(path)), list(path)].sum() - 2.0 * np.count_nonzero(np.diff(path))
        for a, b in zip(offsets[:-1], offsets[1:]):
            best = max(worth(scores[a:b], p) for p in itertools.product(range(3), repeat=b - a)) if b > a else 0
            assert worth(scores[a:b], found[a:b]) == pytest.approx(best, abs=1e-4)


def test_words_are_runs_of_letters():
    words = letter_words(["", "Ab1é-x", "中文 кот"])
    assert (words.text.tolist(), words.start.tolist(), words.length.tolist()) == ([1, 1, 1, 2, 2], [0, 3, 5, 0, 3], [2, 1, 1, 2, 3])
    assert len(set(words.script.tolist())) == 3
    same = letter_words(["ab", "x AB"])
    assert same.slots[:2].tolist() == same.slots[3:].tolist()


@pytest.fixture(scope="module")
def model(spark):
    """Learned from a few made-up sentences."""
    taught = {
        "en": "the cat sat on the mat and then the dog went with the other cats through that house",
        "de": "der hund und die katze sind nicht in dem haus, sondern auf der wiese zwischen den buschen",
        "ru": "кошка сидит на окне, а собака бежит по улице",
    }
    rows = [(i, text, lang, "", "") for i, (lang, text) in enumerate(taught.items())]
    return fit_languages(spark.createDataFrame([*rows, (9, "the the the", None, "", ""), (10, None, "en", "", "")], SCHEMA))


def test_spans_of_a_mixed_text(spark, model):
    parts = ["The dogs and the cats went through the house with that other dog.", "Кошка и собака.", "Der hund ist nicht in dem haus und die katze auch nicht."]
    odd = [None, "", "12 -- 34!", "the cat", "中文 中文", "the cat " * 150_000]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate([" ".join(parts), *odd, "the cat"])]
    found = {r.doc_id: r for r in label_languages(spark.createDataFrame([*rows, (None, "кошка", "", "", "")], SCHEMA), model).collect()}
    text = rows[0][1]
    assert [(text[s.start : s.start + s.length], s.lang) for s in found[0].spans] == [(p[:-1], lang) for p, lang in zip(parts, ("en", "ru", "de"))]
    assert found[0].lang == "en" and 0.3 < found[0].score < 0.6
    assert all((found[i].lang, found[i].score, found[i].spans) == ("und", 0, []) for i in (1, 2, 3))
    assert found[4].lang == found[6].lang == found[7].lang == "en" and found[6].spans[0].length == 8 * 150_000 - 1
    assert found[5].lang in model.languages and found[None].lang == "ru"


def test_nothing_to_learn_or_to_label(spark, model):
    none = spark.createDataFrame([], SCHEMA)
    assert label_languages(none, model).count() == 0
    texts = spark.createDataFrame([(1, "some text", None, "", "")], SCHEMA)
    assert [(r.lang, r.score, r.spans) for r in label_languages(texts, fit_languages(texts)).collect()] == [("und", 0, [])]


def test_held_out_documents(spark, sf01):
    docs, held_out = spark.read.parquet(f"{sf01}/documents.parquet"), quality.held_out(F.col("doc_id"))
    found = label_languages(docs, fit_languages(docs.where(~held_out))).select("doc_id", F.col("lang").alias("found"))
    right = docs.where(held_out).join(found, "doc_id").agg(F.avg((F.col("found") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
