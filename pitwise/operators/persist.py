"""Saving fitted stages.

Parameters are written as one JSON row through Spark, so a path can be on any
filesystem the cluster reads (HDFS, object stores); tables such as label-code
vocabularies are written as parquet beside them.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_params(spark: SparkSession, params: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.text(os.path.join(path, "params"))


def load_params(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(os.path.join(path, "params")).first()[0])


def content_key(df: DataFrame, *settings) -> str:
    """A name for the rows of ``df``, in any order, together with ``settings``; one pass over the rows."""
    row = F.xxhash64(*[F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in df.columns])
    sums = df.agg(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()
    return hashlib.sha256(repr((df.dtypes, tuple(sums), settings)).encode()).hexdigest()


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None if there is none or it was never finished."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
