"""Exact deduplication with a keyed state that never expires.

Every document becomes a small record: digest of its normalised text, id and
address (file and row). A Structured Streaming job folds the records into one
state entry for each digest: the id and address of the document that stays and
the number of documents seen. The state lives in RocksDB on the executors' disks
and is copied to the checkpoint folder, so it outlives memory and executors.

A digest seen before is only a hint. The full texts of such a document and of the
one that stays are fetched by address and compared; where they differ, all texts
with that digest are grouped by the text itself.

Two texts are equal if they are identical after lower-casing A-Z.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.llm import word_arrays as W
from pitwise.llm.storage import LARGE_SHARE, bounded_broadcast, row_address, saved, scratch_path, with_files, with_groups, without_rows
from pitwise.llm.worker_memory import let_go

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    # Without this, each state partition reserves megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Column 0, a text, becomes the SHA-256 of its normalised form."""
    let_go()
    for batch in W.small_batches(batches, 0):
        data, offsets = W.text_bytes(batch.column(0))
        data = memoryview(W.LOWER[data])
        made = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), *batch.columns[1:]], ["sha256", "id", "file", "row"])


def fold_into_state(spark: SparkSession, records: str, work: str, digest_bytes: int = 32) -> DataFrame:
    """Stream the record files in folder ``records`` into the state kept in ``work``.

    Returns the current entry of every digest: ``digest, keeper, n``. A later
    call with the same ``work`` continues from the state and reads new files only;
    a batch that is repeated after a failure replaces its own output.
    """
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        session.readStream.schema(spark.read.parquet(records).schema)
        .parquet(records)
        .groupBy(F.substring("sha256", 1, digest_bytes).alias("digest"))
        .agg(F.max(F.struct("id", "file", "row")).alias("keeper"), F.count("*").alias("n"))
    )

    def put(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work}/entries/batch={batch}")

    query = (
        entries.writeStream.outputMode("update").option("checkpointLocation", f"{work}/state")
        .trigger(availableNow=True).foreachBatch(put).start()
    )
    query.awaitTermination()
    changes = spark.read.schema(entries.schema).parquet(f"{work}/entries")
    return changes.groupBy("digest").agg(F.max_by("keeper", "n").alias("keeper"), F.max("n").alias("n"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_bytes: int = 32) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256, address``.

    Of equal texts the row with the largest id stays; a null id is the smallest,
    and of equal ids the last by address stays. A null text is empty. Other
    columns are not read. An empty table gives an empty result. ``digest_bytes``
    shortens the state's key; results do not depend on it.
    """
    docs, spark = with_files(docs), docs.sparkSession
    rows = docs.select(
        F.col(text_col).alias("text"), F.col(id_col).alias("id"), row_address(docs).alias("address")
    ).select("text", "id", "address.*")
    id_type = rows.schema["id"].dataType.simpleString()
    work = scratch_path(spark, "exact-dedup")
    rows.mapInArrow(_digest, f"sha256 binary, id {id_type}, file string, row long").write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records").withColumn("digest", F.substring("sha256", 1, digest_bytes))
    if records.isEmpty():
        state = records.groupBy("digest").agg(F.max(F.struct("id", "file", "row")).alias("keeper"), F.count("*").alias("n"))
    else:
        state = saved(fold_into_state(spark, f"{work}/records", work, digest_bytes), "state")

    hits = saved(with_groups(records, state.where("n > 1"), "digest").select("digest", "id", "file", "row", "keeper", "n"), "hits")
    texts = rows.drop("id").join(bounded_broadcast(hits), ["file", "row"])
    is_keeper = (F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))
    # A large group is compared in several parts, each with a copy of the text that stays.
    parts = F.ceil(F.col("n") / (hits.count() * LARGE_SHARE + 1)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    kept_texts = texts.where(is_keeper).select("digest", F.col("text").alias("kept_text"), copies)
    compared = texts.withColumn("part", F.pmod(F.hash("file", "row"), parts)).join(kept_texts, ["digest", "part"])
    differs = ~F.col("text").eqNullSafe(F.col("kept_text")) & (normalised(F.col("text")) != normalised(F.col("kept_text")))
    collided = saved(compared.where(differs).select("digest").distinct(), "collided")

    address = F.struct("file", "row")
    whole = with_groups(records.join(collided, "digest", "left_anti"), state, "digest").select("sha256", "id", "file", "row", "keeper", "n")
    by_text = texts.join(collided, "digest").select(normalised(F.col("text")).alias("same"), "id", "file", "row")
    split = by_text.groupBy("same").agg(F.max(F.struct("id", "file", "row")).alias("keeper"), F.count("*").alias("n"))
    parted = by_text.join(split, "same").select(F.unhex(F.sha2("same", 256)).alias("sha256"), "id", "file", "row", "keeper", "n")
    return whole.unionByName(parted).select(
        F.col("id").alias("doc_id"),
        F.col("keeper.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        is_keeper.alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        address.alias("address"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    docs = with_files(docs)
    found = saved(exact_duplicates(docs, id_col, text_col).where("NOT kept").select("address.*"), "dropped")
    return without_rows(docs, found)
