"""Ranked search against a plain loop over all pairs, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitwise.llm import lexical_search
from pitwise.llm.lexical_search import SumGraph, top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, n int, score string", "item_id string, text string, rank int"


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def by_hand(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if t in c
            )
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return out


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_a_loop_over_all_pairs(spark, monkeypatch, small):
    """Ties, repeated rows and odd texts; with small limits, many graphs, blocks and readings."""
    if small:
        for name, value in (("GRAPH_QUERIES", 3), ("VOCABULARY_TERMS", 60), ("BLOCK_SUMS", 40)):
            monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(4)
    words = ["the", "OF", "été", "中文", "a1", "x_y", "<b>"] + [f"w{i}" for i in range(60)]
    pick = lambda n: rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(words, [40, 30, 20, 10, 9, 8, 7] + [1] * 60, k=n))
    docs = [(i, pick(rng.randrange(1, 40))) for i in range(250)]
    docs += [(300 + i, docs[i % 3][1]) for i in range(40)] + [docs[0], docs[0]]
    docs += [(None, "the w1 w2"), (998, None), (997, ""), (996, "--- ..."), (995, "w5 " * 100_000), (-4, "w5")]
    items = {f"i{n}": pick(rng.randrange(1, 15)) for n in range(20)} | {"none": None, "empty": "", "marks": "?!", "unknown": "nowhere", None: "w5 the"}
    found = top_documents(
        spark.createDataFrame([(*d, 1, "clash") for d in docs], DOCS), spark.createDataFrame([(*i, 2) for i in items.items()], ITEMS), 7
    ).collect()
    key = lambda r: (r[0] or "", r[1])
    assert sorted(map(tuple, found), key=key) == sorted(by_hand(docs, items, 7), key=key)


def test_items_with_one_id_are_one_item(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "one"), (5, "two one"), (6, "three")], "item_id long, text string")
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in top_documents(docs, items).collect()) == [(5, 1, 1), (5, 2, 2), (6, 1, 3)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert top_documents(docs.limit(0), items).count() == 0
    assert top_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_are_whole_and_made_once():
    """Made-up queries with many common terms: fewer additions than term by term, and the same sums."""
    rng = np.random.default_rng(3)
    chance = 1 / np.arange(1, 81) ** 0.7
    queries = [np.flatnonzero(rng.random(80) < chance) for _ in range(60)]
    queries = [q if len(q) else np.array([5]) for q in queries]
    graph = SumGraph.of(queries, 90)
    values = rng.integers(0, 1 << 40, (90, 4))
    term, doc = np.nonzero(values)
    assert np.array_equal(graph.sums(term, doc, values[term, doc], 4), [values[q].sum(axis=0) for q in queries])
    assert sum(len(children) for children, _ in graph.steps) < 0.85 * sum(map(len, queries))
