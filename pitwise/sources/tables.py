"""Reading the named tables of a data folder.

A data folder holds one parquet dataset per table, ``{folder}/{name}.parquet``.
Reading is lazy, so column pruning and filters reach the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a lazy DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
