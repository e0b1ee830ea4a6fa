"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a change is a sum
too: an inserted document adds its count, a deleted one takes it away and a
revised one does both. Each batch of changes is reduced to one row for each group
and added as one file, which appears whole or not at all. Of a batch that was
committed several times, such as after a failure, only the last attempt counts, and
until that is complete the one before it does.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwise.llm import word_arrays as W
from pitwise.llm.bpe import ByteBpe

GROUP = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer: ByteBpe, version: str, text_col: str = "text") -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of every row; a null text has no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in W.small_batches(batches, 0):
            tokens = pa.array([len(encoder.ids(text)) for text in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], tokens], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col(text_col).alias("text"), "doc_id", "source", "lang")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"doc_id {id_type}, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(1).cast("long").alias("documents"), F.col("tokens").cast("long").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).cast("long").alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """The change from the old counts of some documents to their new ones."""
    return deleted(before).unionByName(inserted(after))


@dataclass(frozen=True)
class TokenRollup:
    """Totals in the folder ``path``, which all executors share."""

    path: str

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of changes, or replace it if its name was committed before."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch):
            raise ValueError(f"not a batch name: {batch!r}")
        sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        # A row that adds nothing lets an empty batch replace an earlier attempt, too.
        nothing = changes.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in GROUP], F.lit(0).alias("documents"), F.lit(0).alias("tokens"))
        named = sums.unionByName(nothing).withColumns({"batch": F.lit(batch), "attempt": F.lit(time.time_ns())})
        named.repartition(1).write.mode("append").parquet(self.path)

    def totals(self, spark: SparkSession) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all batches.

        A null source or language is a group of its own; a null count adds nothing.
        A group whose documents are all gone is left out.
        """
        schema = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt long"
        last = F.max("attempt").over(Window.partitionBy("batch"))
        changes = spark.read.schema(schema).parquet(self.path).withColumn("last", last).where("attempt = last")
        sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")
