"""Fill-in-the-middle texts against plain Python string code, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwise.llm.fill_in_middle import Layout, MultibyteIndex, fill_in_middle, restored

UNITS = {"word": re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"), "char": re.compile(r"(?s).")}


def made_up_texts() -> list[tuple]:
    rng = random.Random(9)
    rows = [(i, "".join(rng.choice("ab é中😀 \n\t <P") for _ in range(rng.randrange(60)))) for i in range(400)]
    odd = [None, "", " ", "\n\n", "word", "<P>", "a <M> b", "　 x", "\x00 <", "<", "é" * 300_000 + " z", "ab " * 200_000]
    rows += [(i, text) for text in odd for i in range(1000, 1006)]
    return rows + [(None, "no id at all"), (-5, "less than none"), (7, "twice"), (7, "twice")]


def expected(doc_id, text: str | None, unit: str) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = UNITS[unit].findall(text)
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or h3 % 100 >= 50 or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "char"])
def test_texts_are_cut_as_by_hand_and_restored(spark, unit):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, form string, name string")
    found = fill_in_middle(docs, unit=unit).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: tuple((x is None, x or 0) if isinstance(x, int | None) else x for x in r)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted((expected(i, t, unit) for i, t in rows), key=key)
    assert sorted(r.back for r in found) == sorted(t or "" for _, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_marks_and_shares_are_parameters(spark):
    docs = spark.createDataFrame([(i, f"one two. three {i}") for i in range(50)], "doc_id long, text string")
    layout = Layout("(.", "[s]", "|m|", rate=100, suffix_first=0)
    found = fill_in_middle(docs, layout).withColumn("back", restored(F.col("output"), F.col("form"), layout)).collect()
    assert {r.form for r in found} == {"psm"}
    assert sorted(r.back for r in found) == sorted(r.text for r in docs.collect())


def test_an_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_converts_both_ways():
    text = "aé中😀z" * 3 + "plain"
    data = np.frombuffer(text.encode(), np.uint8)
    index = MultibyteIndex(data)
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in chars])
    assert index.bytes(chars).tolist() == places.tolist()
    assert index.chars(places).tolist() == chars.tolist()
    assert len(MultibyteIndex(data[-5:]).byte_at) == 0
