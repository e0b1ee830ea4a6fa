"""Intermediate tables and stable row addresses.

Both helpers keep a job restartable: intermediate results are files in the
shared folder that ``spark.checkpoint.dir`` names, and a row is addressed by the
file and position it was read from, which does not change when a task is rerun.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.session import scratch_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder in the shared checkpoint folder (a local one without it)."""
    return scratch_dir(spark, name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{scratch_path(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_address(df: DataFrame) -> Column:
    """Where a row was read from: ``struct<file: string, row: bigint>``."""
    meta = df.metadataColumn("_metadata")
    return F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row"))


def with_files(df: DataFrame) -> DataFrame:
    """``df`` itself when its rows come straight from Parquet files, else a saved copy."""
    try:
        df.select(row_address(df))
        return df
    except AnalysisException:
        return saved(df, "rows")


#: A table up to this many bytes may be broadcast, a longer one is shuffled.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` with a broadcast hint if its counted rows of ``row_bytes`` each are within the bound."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def bounded_broadcast(addresses: DataFrame) -> DataFrame:
    """Row addresses with a broadcast hint if their measured size is within the bound."""
    size = addresses.agg(F.sum(F.length("file") + F.lit(64))).first()[0] or 0
    return F.broadcast(addresses) if size <= BROADCAST_BYTES else addresses


#: A group with more than this share of all rows is large; there are fewer than 1 / LARGE_SHARE of them.
LARGE_SHARE = 0.001


def with_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, one short row for each key with its number of rows ``n``.

    The entries of large groups are broadcast, so that no task gets all rows of one; others are shuffled.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    is_large = F.col("n") > total * LARGE_SHARE
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(~is_large), key)
    return rows.join(large, key).unionByName(others)


def without_rows(docs: DataFrame, addresses: DataFrame) -> DataFrame:
    """``docs`` without the rows at ``addresses(file, row)``; all columns stay as they are."""
    packed = docs.select(F.struct("*").alias("doc"), row_address(docs).alias("address")).select("doc", "address.*")
    return packed.join(bounded_broadcast(addresses), ["file", "row"], "left_anti").select("doc.*")
