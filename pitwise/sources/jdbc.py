"""JDBC query source with parallel partitioned reads.

The query runs as a subquery on the database; with a numeric partition column
and bounds, Spark opens ``num_partitions`` connections, each reading one range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows of ``query`` as a DataFrame, read in ``num_partitions`` ranges of
    ``partition_column`` when it is given (the bounds only shape the ranges;
    rows outside them are still read)."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "errorifexists", properties: Mapping[str, str] | None = None) -> None:
    """Write a DataFrame to a database table."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
