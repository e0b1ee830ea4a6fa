"""The corpus operators applied to a folder of tables, each ``{name}.parquet``."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.llm import (
    bpe,
    exact_dedup,
    fill_in_middle,
    id_shards,
    language,
    lexical_search,
    mixing,
    near_dedup,
    quality,
    top_inner_products,
    url_filter,
)
from pitwise.llm.storage import scratch_path


_sent_to: set[str] = set()


def send_library(spark: SparkSession) -> None:
    """Send this library to the executors of the session's application, once; they need not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        package = Path(__file__).resolve().parents[1]
        archive = os.path.join(tempfile.mkdtemp(prefix="pitwise-"), package.name)
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        _sent_to.add(context.applicationId)


#: Most bytes in a batch that Spark passes to Python. A task holds a batch several times: as rows, as Arrow and in Python.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, in a session whose executors can run the operators.

    Sets the session's BATCH_SETTING, since Spark's own 64 MB a batch would fill small executors with long texts.
    """
    send_library(spark)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def multilingual_bpe(tokenizer_dir: str | None = None) -> bpe.ByteBpe:
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir), "rb") as lines:
        return bpe.ByteBpe.from_lines(lines)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    plan = mixing.mixing_plan(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every ``query_step``-th vector with all others."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), top_inner_products.quantised(F.col("embedding")).alias("v"))
    return top_inner_products.top_inner_products(vectors.where(F.col("id") % query_step == 0), vectors, k)


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model, [F.col("doc_id"), quality.held_out(F.col("doc_id")).alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


URL_RULES = [
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page: by URL_RULES, else by a model trained on the pages they cover."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document and whether it stays."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "class_id", "kept")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document and which of them stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents")).drop("address")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    tokenizer = multilingual_bpe(tokenizer_dir)
    tokens = bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return bpe.decode(tokens, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def id_shard_contents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as id shards, then look each one up and check its ids."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    store = id_shards.write_ids(table(spark, data_dir, "documents"), tokenizer, scratch_path(spark, "id-shards"), end_id)
    found = store.read(store.locate(store.keys(spark)), id_shards.crc32, "ids_crc32 long")
    return found.select(F.col("key").alias("doc_id"), "start", F.col("length").alias("n_tokens"), "ids_crc32")


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of it and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from documents that are not held out."""
    docs, held_out = table(spark, data_dir, "documents"), quality.held_out(F.col("doc_id"))
    labelled = language.label_languages(docs, language.fit_languages(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", F.size("spans").alias("n_spans"))


def ranked_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that rank highest for each benchmark item, to find leaked passages."""
    return lexical_search.top_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k)
