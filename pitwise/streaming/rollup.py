"""The behaviour-log roll-up maintained by a Structured Streaming job.

New log files arriving in a folder update the per-(user, item, hour text,
behaviour) action counts. The stream runs in update mode: each micro-batch
appends the groups it changed, with their new totals and the batch id, to a
parquet table; ``latest_counts`` reads that table and keeps each group's
newest total. Results never pass through the driver, and a restart resumes
from the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.plans.behaviour import KEYS, user_item_key

LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("time", T.StringType()),
    ]
)


def rollup_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming action counts per group over parquet log files in ``source_dir``."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    log = reader.parquet(source_dir)
    cond = F.lit(True)
    for k in KEYS:
        cond = cond & F.col(k).isNotNull()
    return log.where(cond).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("cnt"))


def run_rollup(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet") -> None:
    """Process every file available now, appending changed groups to ``sink_dir``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink_dir)

    q = (
        rollup_stream(spark, source_dir, file_glob)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Each group's newest total from the appended updates."""
    updates = spark.read.parquet(sink_dir)
    latest = updates.groupBy(*KEYS).agg(F.max_by("cnt", "batch_id").alias("cnt"))
    return latest.select(user_item_key().alias("user_item_id"), *KEYS, "cnt")
