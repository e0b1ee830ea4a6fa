"""Encoding, id shards and token totals against the tokenizers' own libraries."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from pitwise.llm import bpe, id_shards, perfect_hash, token_rollup
from pitwise.llm.storage import scratch_path

#: Made-up texts: words, runs of white space, control characters, marks, rare letters.
SIGNS = list(" \n\t\r\x1c\x85\xa0'stdrevml.,!?09AZaz") + ["é", "ß", "中", "١", "²", "\u3000", "\u0558", "\ua7ce", "<|endoftext|>", "<unk>", " the", "don't"]


def odd_texts(n: int = 300) -> list[str | None]:
    rng = random.Random(3)
    return [None, "", " ", "a" * 5000, *("".join(rng.choice(SIGNS) for _ in range(rng.randint(1, 60))) for _ in range(n))]


def multilingual_ranks() -> dict[bytes, int]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def test_bpe_equals_the_rank_files_own_library_and_round_trips(spark):
    ranks, texts = multilingual_ranks(), odd_texts()
    tokenizer = bpe.ByteBpe.from_vocabulary(ranks)
    theirs = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "own long, text string")
    for row in bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect():
        text = texts[row.own] or ""
        assert row.ids == theirs.encode_ordinary(text), repr(text)
        assert bytes(row.decoded).decode() == text


def test_id_shards_give_back_every_document(spark):
    """Ids repeat and are null; a key that is not stored is not found."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text_of_tokenizer = file.read()
    tokenizer = Tokenizer.from_str(text_of_tokenizer)
    tokenizer.encode_special_tokens = True
    rows = [(None if i % 50 == 0 else i // 3, t) for i, t in enumerate(odd_texts(150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    store = id_shards.write_ids(docs, text_of_tokenizer, scratch_path(spark, "shards"), end_id=2)
    found = store.read(store.locate(store.keys(spark)), id_shards.crc32, "crc long").collect()
    expected = []
    for key, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((-1 if key is None else key, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted((-1 if r.key is None else r.key, r.length, r.crc) for r in found) == sorted(expected)
    in_order = sorted(found, key=lambda r: r.start)
    assert [r.start for r in in_order] == np.cumsum([0, *(r.length for r in in_order[:-1])]).tolist()
    keys = [-1 if r.key is None else r.key for r in in_order]
    assert keys == sorted(keys)
    assert store.locate(spark.createDataFrame([(10**9, 0)], "key long, copy long")).count() == 0


def test_perfect_hash_fills_all_slots():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    sizes, bits = perfect_hash.build(keys)
    assert sorted(perfect_hash.slots(keys, sizes, bits)) == list(range(5000))
    assert len(perfect_hash.build(keys[:0])[0]) == 0


def test_totals_follow_changes_and_repeated_commits(spark):
    schema = "source string, lang string, tokenizer string, tokens long"
    counts = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, "en", "v1", 1), ("b", None, "v1", None)], schema)
    totals = token_rollup.TokenRollup(scratch_path(spark, "totals"))
    totals.commit("first", token_rollup.inserted(counts))
    seven, eight = counts.where("tokens = 7"), counts.where("tokens = 7").selectExpr("source", "lang", "'v2' tokenizer", "tokens + 1 tokens")
    for _ in range(2):
        totals.commit("second", token_rollup.revised(seven, eight).unionByName(token_rollup.deleted(counts.where("tokens = 1"))))
    assert {tuple(r) for r in totals.totals(spark).collect()} == {("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 8), ("b", None, "v1", 1, 0)}


def test_a_repeated_batch_replaces_its_earlier_attempts(spark):
    """Made-up counts; the last attempt holds nothing, and odd groups stay apart."""
    counts = spark.createDataFrame([(1, "a", None, "v", 5), (2, None, "en", "v", None), (3, "a", None, "v", 7)], "doc_id long, source string, lang string, tokenizer string, tokens long")
    rollup = token_rollup.TokenRollup(scratch_path(spark, "totals"))
    found = lambda: sorted((r.source or "", r.lang or "", r.documents, r.tokens) for r in rollup.totals(spark).collect())
    rollup.commit("one", token_rollup.inserted(counts))
    assert found() == [("", "en", 1, 0), ("a", "", 2, 12)]
    rollup.commit("one", token_rollup.inserted(counts.where("doc_id = 1")))
    rollup.commit("two", token_rollup.inserted(counts.where("doc_id = 2")))
    assert found() == [("", "en", 1, 0), ("a", "", 1, 5)]
    rollup.commit("one", token_rollup.inserted(counts.limit(0)))
    assert found() == [("", "en", 1, 0)]
