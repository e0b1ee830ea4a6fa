"""Every corpus job on tables without rows, and on odd rows with columns whose names clash with its own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitwise.llm import jobs

JOBS = [
    jobs.mixed_documents, jobs.nearest_vectors, jobs.document_quality, jobs.page_verdicts, jobs.near_duplicate_classes, jobs.exact_duplicate_groups,
    jobs.encoded_documents, jobs.id_shard_contents, jobs.cut_documents, jobs.document_languages, jobs.ranked_documents,
]

#: Names that the operators give to columns of their own.
CLASHING = ["id", "v", "key", "n", "size", "score", "ids", "address", "file", "row", "kept", "class_id", "rank", "words", "length", "output", "host", "path", "hash", "term", "held_out", "predicted"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Made-up tables with nulls, empty and repeated texts and one very long text: ``plain``, ``clashing`` and ``empty``."""
    rng = random.Random(4)
    words = ["river", "stone", "casa", "verde", "und", "nicht", "the", "of", "maison", "bleue", "42", "é", "中文", "\t"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [None, "", " \n", text(60_000), *[text(rng.randint(1, 80)) for _ in range(40)]]
    texts += texts[:12]
    documents = [(i, t, [None, "en", "es"][i % 3], [None, "a", "b", "c"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    urls = [None, "", "no address", "http://example.org/es/1?a=b", "https://a.com/fr/x", "http://b.com/de/y#z", "http://c.net/" + "d/" * 3000]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 2, 0) for i in range(0, 50, 2)], "doc_id long, quality int, toxic int"),
        "pages": ([(i, u, None) for i, u in enumerate(urls * 3)], "page_id long, url string, html string"),
        "benchmark": ([(1, "river stone casa"), (2, None), (3, ""), (4, "river river 中文")], "item_id long, text string"),
        "embeddings": ([(i, [float(i % 7), -1.5, i / 9] if i % 11 else None, 0) for i in range(60)], "vec_id long, embedding array<float>, label int"),
    }
    root = tmp_path_factory.mktemp("odd-tables")
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema).coalesce(1)
        df.write.parquet(f"{root}/plain/{name}.parquet")
        df.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
        df.withColumns({c: F.lit("x") for c in CLASHING}).write.parquet(f"{root}/clashing/{name}.parquet")
    return {kind: f"{root}/{kind}" for kind in ("plain", "clashing", "empty")}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_rows_and_clashing_columns(spark, folders, job):
    rows = lambda kind: sorted(repr(r) for r in job(spark, folders[kind]).collect())
    plain = rows("plain")
    assert plain and rows("clashing") == plain


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tables_without_rows(spark, folders, job):
    assert job(spark, folders["empty"]).collect() == []
