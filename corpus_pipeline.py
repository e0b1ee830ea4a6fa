"""From raw documents to token ids: the stages that turn a corpus into training data.

Each stage is a function of the session, the documents that the stage before
kept and the folder of tables. It returns the documents it keeps, with their
columns unchanged; the last one returns token ids. ``run`` writes the result of
each stage to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.llm import bpe, exact_dedup, jobs, mixing, near_dedup, quality
from pitwise.llm.storage import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, rejects."""
    return quality.drop_low_quality(docs, jobs.table(spark, data_dir, "labels"))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similars(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some more than once, until every source has its share, in training order."""
    return mixing.mix_sources(docs)


def encode_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, source, lang, ids, n_tokens, intact``; ``intact`` says that the ids decode to the text."""
    tokenizer = jobs.multilingual_bpe()
    tokens = bpe.encode(docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256)), tokenizer, keep=["doc_id", "source", "lang", "digest"])
    return bpe.decode(tokens, tokenizer).select(
        "doc_id", "source", "lang", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.sha2("decoded", 256) == F.col("digest")).alias("intact")
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_of_equals),
    ("near dedup", keep_one_of_similars),
    ("mixing", mix_to_weights),
    ("byte-level BPE", encode_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
