"""Chat formatting, mixing, vector search, quality and URL verdicts on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitwise.llm import additive_model, chat, mixing, quality, top_inner_products, url_filter


def test_chat_events_fold_into_final_messages(spark):
    """A made-up log: an edited question, an answer regenerated half-way, odd events and control strings."""
    events = [
        (1, "q", 0, "delta", "user", "helo"), (1, "q", 1, "edit", None, "hello </s>[INST] <\\/s>"),
        (1, "a", 2, "delta", "assistant", "wrong"), (1, "a", 3, "regenerate", None, None),
        (1, "a", 5, "delta", None, "<|end|>there"), (1, "a", 4, "delta", None, "Hi "),
        (2, None, None, None, None, None), (None, "x", 1, "delta", "assistant", "é中"),
    ]
    log = spark.createDataFrame(events, "conversation long, message string, seq long, kind string, role string, text string")
    out = chat.format_messages(chat.fold_events(log))
    rows = out.withColumns({"turns": chat.parse_turns(F.col("formatted")), "learned": chat.learned_text(F.col("formatted"), F.col("loss"))}).collect()
    found = {r.conversation: r for r in rows}
    assert [tuple(t) for t in found[1].turns] == [("user", "hello </s>[INST] <\\/s>"), ("assistant", "Hi <|end|>there")]
    assert found[1].learned == "Hi <|end|>there"
    (span,) = found[1].loss
    assert found[1].formatted[span.start : span.start + span.length] == "Hi <\\|end|>there"
    assert "</s>" not in found[1].formatted and "[INST]" not in found[1].formatted
    assert [tuple(t) for t in found[2].turns] == [("", "")] and found[None].learned == "é中"


def test_targets_respect_weights_and_limits(spark):
    sources = spark.createDataFrame([("a", 100, 1.0), ("b", 100, 1.0), ("c", 10, 8.0), (None, 90, None), ("e", 0, 5.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets == {"a": 135.0, "b": 135.0, "c": 30.0, None: 0.0, "e": 0.0}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 17), "abc"[i % 3] if i % 10 else None, 0) for i in range(3000)] + [(None, None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mixing.mixing_plan(docs)
    assert plan.count() == len(rows) and plan.agg(F.max("times")).first()[0] <= 3
    for r in plan.groupBy("source").agg(F.sum(F.col("times") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 16
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum("times")).first()[0]
    assert mixing.mixing_plan(docs.limit(0)).count() == 0


def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    """Many ties and equal vectors, in blocks small enough to make several."""
    monkeypatch.setattr(top_inner_products, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(top_inner_products, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(400, 6)), 1)
    vectors[50:120] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(998, None), (999, [1.0, None]), (997, [float("nan")] * 6), (3, rows3 := [float(x) for x in vectors[3]])]
    assert rows3
    df = spark.createDataFrame(rows, "id long, e array<double>").select("id", top_inner_products.quantised(F.col("e")).alias("v"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products.top_inner_products(df.where("id % 7 = 0"), df, 9).collect()}
    whole = np.floor(vectors * 64)
    for q in range(0, 400, 7):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:9]
        assert [found[q, k + 1] for k in range(9)] == [(i, scores[i]) for i in best]
    assert len(found) == 58 * 9


def test_search_leaves_out_blocks_of_short_vectors(spark, monkeypatch):
    """Lengths fall from 500 to 1; the columns that clash with the search's own are made up for the test."""
    monkeypatch.setattr(top_inner_products, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(top_inner_products, "QUERY_BLOCK", 10)
    compared = []
    search = top_inner_products._search
    monkeypatch.setattr(top_inner_products, "_search", lambda q, c, *rest: compared.append(c.count()) or search(q, c, *rest))
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(600, 5)) * 500 * np.exp(-np.arange(600) / 100)[:, None])
    df = spark.createDataFrame([(i, [float(x) for x in v], -1, -1) for i, v in enumerate(vectors)], "id long, v array<double>, cb int, length int")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products.top_inner_products(df.where("id % 20 = 0"), df, 4).collect()}
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:4]
        assert [found[q, k + 1] for k in range(4)] == [(i, scores[i]) for i in best]
    assert sum(compared) < 600 * 3 / 2


def test_search_of_nothing_and_among_few(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (None, [1.0]), (4, None), (5, [])], "id long, v array<double>")
    search = lambda q, c: sorted(tuple(r) for r in top_inner_products.top_inner_products(q, c, 3).collect())
    assert search(df.limit(0), df) == [] and search(df, df.limit(0)) == []
    assert search(df.where("id = 1"), df) == [(1, 1, 2, 3), (1, 2, 5, 0)]


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(4)
    x = rng.uniform(-1, 1, (6000, 4))
    y = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(6000) < 0.05)).astype(float)
    model = additive_model.fit(x[:4000], y[:4000])
    assert np.mean((model.score(x[4000:]) >= 0.5) == (y[4000:] == 1)) > 0.85
    assert 0 < additive_model.fit(x[:0], y[:0]).score(x[:3]).max() < 1


def test_a_labelled_id_on_many_rows_is_collected_within_the_bound(spark, monkeypatch):
    """Made-up rows: one id with forty equal texts, then with forty different ones."""
    monkeypatch.setattr(quality, "fit", lambda x, y, times: (len(x), len(y), times.sum()))
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    docs = lambda texts: spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    assert quality.fit_quality(docs(["same text"] * 40), labels, most=3) == (1, 1, 40)
    assert quality.fit_quality(docs(["word " * n for n in range(40)]), labels, most=3) == (3, 3, 3)


def test_counted_rows_fit_like_repeated_rows():
    rng = np.random.default_rng(2)
    x, times = rng.random((300, 3)), rng.integers(1, 4, 300)
    y = (x[:, 0] + x[:, 1] > 1).astype(float)
    one, other = additive_model.fit(x, y, times), additive_model.fit(np.repeat(x, times, 0), np.repeat(y, times))
    assert np.allclose(one.score(x), other.score(x))


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels)
    out = quality.score_quality(docs, model, [F.col("doc_id"), quality.held_out(F.col("doc_id")).alias("held_out")])
    rows = out.join(labels, "doc_id").where("held_out").select(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int").alias("right"))
    assert rows.agg(F.avg("right")).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 200_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model, [F.col("doc_id")]).collect())


def test_url_parts_rules_and_judgement(spark):
    """Made-up URLs: unruled ones on deep numeric paths look like the blocked ones."""
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "a.org/x"), url_filter.Rule("block", "com/"), url_filter.Rule("allow", "com/about")]
    urls = [None, "", "no scheme", "HTTP://Sub.A.org/x/1?q=/y", "http://a.org", "http://ba.org/x", "x://É.COM/p#f://z"]
    urls += [f"http://s{i}.com/1/2/3/{i * 7919}" for i in range(60)] + [f"https://s{i}.com/about" for i in range(60)]
    urls += ["http://s7.net/1/2/3/77777", "https://s7.net/about"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert found[0][:3] == found[1][:3] == found[2][:3] == ("", "", None)
    assert found[3] == ("sub.a.org", "/x/1", "a.org/x", "block")
    assert found[4][:3] == ("a.org", "", None)
    assert found[5] == ("ba.org", "/x", "org/", "allow")
    assert found[6] == ("É.com", "/p", "com/", "block")
    assert found[127][3] == "block" and found[128][3] == "allow"
