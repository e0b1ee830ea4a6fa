"""Exact and near deduplication against brute force on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwise.llm import near_dedup
from pitwise.llm import word_arrays as W
from pitwise.llm.components import connected_components
from pitwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from pitwise.llm.near_dedup import drop_near_duplicates, near_duplicates, slot_weights

SCHEMA = "doc_id long, text string, file string, keep_id string"


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Random words; copies, copies with one changed word, and odd rows. Two columns clash with names used inside."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows, n = [], 0
    for group in range(25):
        base = [rng.choice(words) for _ in range(120)]
        for copy in range(rng.randint(1, 5)):
            own = list(base)
            if copy:
                own[rng.randrange(120)] = "changed"
            rows.append((n, " ".join(own), "f", "k"))
            n += 1
    odd = [(900, None), (901, ""), (902, " \n"), (None, "lonely words"), (903, "Short Text"), (904, "short text"), (904, "short text")]
    odd += [(905, "x" * 700_000), (906, "İ ß \x00 end"), (None, None)]
    return rows + [(i, t, None, None) for i, t in odd]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("digest_bytes", [0, 1, 32])
def test_exact_groups_do_not_depend_on_the_digest(spark, digest_bytes):
    """With short digests nearly all texts collide and the comparison of whole texts decides."""
    rows = made_up_texts()
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault(lower_ascii(text), []).append(i)
    expected = []
    for ids in groups.values():
        expected += [(i, max((x for x in ids if x is not None), default=None), len(ids)) for i in ids]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA), digest_bytes=digest_bytes).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in found) == len(groups)


def test_exact_drop_keeps_columns_and_one_row_of_each(spark):
    docs = spark.createDataFrame(made_up_texts(), SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [lower_ascii(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({lower_ascii(r.text) for r in docs.collect()})


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == 0
    assert near_duplicates(none).count() == 0
    assert drop_near_duplicates(none).count() == 0


def test_near_classes_equal_brute_force(spark):
    rows = made_up_texts()

    def shingles(text):
        words = W.SPACE  # the same white space as the library
        parts = [p.decode() for p in bytes(32 if words[b] else b for b in lower_ascii(text).encode()).split(b" ") if p]
        return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))}

    sets = [shingles(t) for _, t, *_ in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    classes: dict[int, list] = {}
    for r, (i, *_) in zip(root, rows):
        classes.setdefault(r, []).append(i)
    found: dict = {}
    for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.class_id, []).append(r.doc_id)
    order = lambda groups: sorted(sorted((-1 if i is None else i) for i in g) for g in groups)
    assert order(found.values()) == order(classes.values())


def test_copies_that_resemble_only_their_original_form_one_class(spark):
    """Made-up texts: 300 copies are close to one original, and less close to each other than the threshold."""
    rng = random.Random(3)
    original = [f"w{rng.randrange(5000)}" for _ in range(500)]
    rows = [(1000, " ".join(original))]
    for n in range(300):
        own = list(original)
        for at in rng.sample(range(5, 495), 2):
            own[at] = f"edit{n}at{at}"
        rows.append((n, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}
    assert [r.doc_id for r in found if r.kept] == [0]


def test_weights_do_not_depend_on_the_number_of_copies(spark):
    """Made-up texts: sixty copies of one of them weigh as much as one."""
    texts = [" ".join(f"w{n}x{k}" for k in range(50)) for n in range(6)]
    weights = lambda rows: slot_weights(spark.createDataFrame([(t,) for t in rows], "text string"), "text")
    assert np.array_equal(weights(texts + texts[:1] * 59), weights(texts))


@pytest.mark.parametrize("part", [7, 1024])
def test_no_similar_pair_of_a_bucket_is_ruled_out(spark, monkeypatch, part):
    """Made-up sets in two buckets: edited copies of one set, of all sizes, some near the threshold."""
    monkeypatch.setattr(near_dedup, "PART_MEMBERS", part)
    rng, weights = np.random.default_rng(6), np.random.default_rng(7).uniform(0.5, 6, near_dedup.SLOTS).astype(np.float32)
    base, texts = rng.integers(0, 1 << 32, 200, np.uint32), []
    for n in range(160):
        kept = base[rng.random(200) > rng.choice([0, 0.02, 0.05, 0.1, 0.15])]
        texts.append(np.sort(np.concatenate((kept, kept[:2], rng.integers(0, 1 << 32, rng.integers(0, 40), np.uint32)))))
    name = lambda n: bytes([1, n])
    total = lambda t: float(weights[t % near_dedup.SLOTS].sum(dtype=float))
    table = spark.createDataFrame([(name(n), t.tobytes(), total(t)) for n, t in enumerate(texts)], "content binary, shingles binary, weight double")
    placed = spark.createDataFrame([(n % 2, name(n), 0, name(n % 50)) for n in range(160)], "bucket long, content binary, crowd long, root binary")
    found = near_dedup._pairs_between_classes(placed, near_dedup._reaches(placed, table, weights, 0.8), 0.8).collect()
    found = {(r.a[1], r.b[1]) for r in found}
    may_meet = [(a, b) for a in range(160) for b in range(a + 2, 160, 2) if a % 50 != b % 50]
    similar = {(a, b) for a, b in may_meet if near_dedup.weighted_jaccard(texts[a], texts[b], weights) >= 0.8}
    assert len(similar) > 300 and similar <= found <= set(may_meet)
    assert len(found) < 0.5 * len(may_meet)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    links = spark.createDataFrame([*chain, *star, (200, 200), (None, 3), (5, 4)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200}
    assert connected_components(links.where(F.lit(False))).count() == 0


def test_word_hashes_do_not_depend_on_neighbours():
    texts = ["one two", None, "", "two\tONE", "x" * (W.PIECE_BYTES + 5) + " one"]
    words, ends = W.word_hashes(*W.text_bytes(pa.array(texts)))
    assert np.diff(ends).tolist() == [2, 0, 0, 2, 2]
    assert words[0] == words[3] == words[5] and words[1] == words[2] and words[0] != words[1]
