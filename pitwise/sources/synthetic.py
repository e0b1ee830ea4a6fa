"""Seeded synthetic sample and event tables for load tests.

Every value is a hash of (row id, seed, column), so the tables are the same
whatever the partitioning and can be generated at any size in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _draw(seed: int, salt: int, n: int) -> Column:
    """A uniform integer in [0, n) from the row id."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(int(seed)), F.lit(int(salt))), F.lit(int(n)))


def _day(start: dt.date, offset: Column) -> Column:
    return F.timestamp_add("DAY", offset, F.lit(dt.datetime(start.year, start.month, start.day)).cast("timestamp_ntz"))


def sample_table(spark: SparkSession, n_customers: int, n_products: int, start: dt.date, end: dt.date, seed: int = 42) -> DataFrame:
    """Every customer x product pair, each at a midnight drawn from [start, end]."""
    days = (end - start).days + 1
    base = spark.range(int(n_customers) * int(n_products))
    return base.select(
        F.concat(F.lit("cust_"), (F.col("id") / n_products).cast("long").cast("string")).alias("cust_id"),
        F.concat(F.lit("prd_"), F.pmod(F.col("id"), F.lit(n_products)).cast("string")).alias("prd_id"),
        _day(start, _draw(seed, 1, days).cast("int")).alias("sample_date"),
    )


def event_table(spark: SparkSession, n_rows: int, n_customers: int, start: dt.date, end: dt.date, seed: int = 42, n_products: int = 3) -> DataFrame:
    """Random events: customer, midnight day, product, two categories and two measures."""
    days = (end - start).days + 1
    base = spark.range(int(n_rows))
    return base.select(
        F.concat(F.lit("cust_"), _draw(seed, 1, n_customers).cast("string")).alias("cust_id"),
        _day(start, _draw(seed, 2, days).cast("int")).alias("data_date"),
        F.concat(F.lit("prd_"), _draw(seed, 3, n_products).cast("string")).alias("item_id"),
        _draw(seed, 4, 3).alias("kind"),
        _draw(seed, 5, 4).alias("item"),
        (_draw(seed, 6, 99) + 1).alias("cnt"),
        (F.lit(1.0) + _draw(seed, 7, 999_000_000).cast("double") / 1_000_000.0).alias("val"),
    )
