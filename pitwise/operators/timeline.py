"""Timeline operators: one tagged timeline of samples and events, and an
explicit sort position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwise.session import materialize


def tagged_timeline(
    samples: DataFrame,
    events: DataFrame,
    sample_roles: Mapping[str, str],
    event_roles: Mapping[str, str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Union samples (flag 1) and events (flag 0) under common role names.

    ``sample_roles`` and ``event_roles`` map a source column to its role name
    (for example ``{"cust_id": "key", "sample_date": "sort"}``). Columns a side
    lacks are null. ``columns`` fixes the output order (roles, ``flag``, then
    the rest by default).
    """
    s = samples.withColumnsRenamed(dict(sample_roles)).withColumn("flag", F.lit(1))
    e = events.withColumnsRenamed(dict(event_roles)).withColumn("flag", F.lit(0))
    u = s.unionByName(e, allowMissingColumns=True)
    if columns is not None:
        u = u.select(*columns)
    return u


def sort_with_position(df: DataFrame, order: Sequence[Column], *, partitions: int | None = None, name: str = "pos") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, without sending all rows to one task.

    Rows are range-partitioned on the sort keys and sorted within each
    partition; a row's position is its index in the partition plus the row
    count of the earlier partitions (one small aggregate, broadcast back).
    Ties get distinct positions in an unspecified order.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    out = tagged.join(F.broadcast(offsets), "__pid", "left").withColumn(
        name, (F.coalesce(F.col("__off"), F.lit(0)) + local + 1).cast("bigint")
    )
    return out.drop("__pid", "__mid", "__off")


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column], *, partitions: int | None = None, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n within each group of ``groups`` following ``order``.

    Like ``sort_with_position``, rows are range-partitioned on (groups, order),
    so a group holding most rows is split over many tasks; each row's rank is
    its index within its partition and group plus the group's row count in
    earlier partitions (zero for every group that starts in its partition).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    keys = [F.col(g) for g in groups] + list(order)
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn("__pid", F.spark_partition_id()))
    local = F.row_number().over(Window.partitionBy("__pid", *groups).orderBy(*order))
    within = ranged.withColumn("__local", local)
    sizes = ranged.groupBy("__pid", *groups).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        F.col("__pid").alias("__opid"),
        *[F.col(g).alias(f"__og{i}") for i, g in enumerate(groups)],
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    ).where(F.col("__off") > 0)
    # Only the first group of a partition can continue from earlier ones, so
    # at most ``n - 1`` offsets are non-zero: a bounded table to broadcast.
    cond = F.col("__pid") == F.col("__opid")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__og{i}"))
    out = within.join(F.broadcast(offsets), cond, "left").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local")).cast("bigint").alias(name)
    )
    return out
