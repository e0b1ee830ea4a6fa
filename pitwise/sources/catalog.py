"""Catalog SQL source: run a query over tables registered in the session catalog.

On a cluster with a Hive metastore (``enableHiveSupport()``) the same call reads
metastore tables; here tables can also be registered as temporary views.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def catalog_query(spark: SparkSession, query: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The result of ``query`` as a lazy DataFrame, after registering ``tables``."""
    if tables:
        register(tables)
    return spark.sql(query)
