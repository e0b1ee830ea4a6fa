"""Evaluation metrics as distributed jobs.

ROC AUC is computed exactly from score-grouped counts: for each distinct score
the positives there beat every negative with a lower score and tie with half
of the negatives at that score. The "negatives below" come from a running sum
over the range-partitioned distinct scores, so no task holds a whole class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwise.session import materialize


def exclusive_running_sums(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], values: Sequence[str], names: Sequence[str], *, partitions: int | None = None
) -> DataFrame:
    """Add, for each of ``values``, the sum over rows of the same group that come
    earlier by ``order`` (as ``names``).

    Rows are range-partitioned on (groups, order), so a group holding most rows
    is split over many tasks. Each row's sum is its running sum within its
    partition plus the group's totals in earlier partitions. Only the first
    group of a partition can continue from earlier ones, so the offset table
    has fewer rows than there are partitions and is broadcast. Rows that tie on
    ``order`` must carry zero values (or ``order`` be unique within a group).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(n, *[F.col(g) for g in groups], *[F.col(o) for o in order]).withColumn("__pid", F.spark_partition_id()))
    w = Window.partitionBy("__pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select("*", *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"__loc{i}") for i, v in enumerate(values)])
    sizes = ranged.groupBy("__pid", *groups).agg(*[F.sum(v).alias(f"__s{i}") for i, v in enumerate(values)])
    prior = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("__pid").alias("__opid"),
        *[F.col(g).alias(f"__og{i}") for i, g in enumerate(groups)],
        *[F.sum(f"__s{i}").over(prior).alias(f"__off{i}") for i in range(len(values))],
        (F.col("__pid") > F.min("__pid").over(Window.partitionBy(*groups))).alias("__cont"),
    ).where(F.col("__cont"))
    cond = F.col("__pid") == F.col("__opid")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__og{i}"))
    joined = within.join(F.broadcast(offsets), cond, "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[(F.coalesce(F.col(f"__off{i}"), F.lit(0)) + F.col(f"__loc{i}")).alias(name) for i, name in enumerate(names)],
    )


def exclusive_running_sum(df: DataFrame, groups: Sequence[str], order: str, value: str, *, partitions: int | None = None, name: str = "before") -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows of the same group with a smaller ``order``.

    ``order`` must be unique within a group (for example a distinct score).
    """
    return exclusive_running_sums(df, groups, [order], [value], [name], partitions=partitions)


def binary_auc(df: DataFrame, score: Column, positive: Column, groups: Sequence[str] = (), weight: Column | None = None) -> DataFrame:
    """``(groups..., auc, n_rows)``: probability that a random positive outscores a
    random negative, ties counting one half. Rows with a null score are left
    out; the AUC is null when a class is absent. ``weight`` (a row count, for
    rows already counted per score) makes each row stand for that many."""
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    base = df.select(*[F.col(g) for g in groups], score.alias("__score"), positive.cast("boolean").alias("__pos"), w.alias("__w")).where(
        F.col("__score").isNotNull() & F.col("__pos").isNotNull()
    )
    counts = base.groupBy(*groups, "__score").agg(
        F.sum(F.when(F.col("__pos"), F.col("__w")).otherwise(0)).alias("__p"), F.sum(F.when(~F.col("__pos"), F.col("__w")).otherwise(0)).alias("__n")
    )
    with_below = exclusive_running_sum(counts, groups, "__score", "__n", name="__nbelow")
    part = with_below.groupBy(*groups).agg(
        F.sum(F.col("__p") * (F.col("__nbelow") + F.col("__n") * 0.5)).alias("__wins"),
        F.sum("__p").alias("__P"),
        F.sum("__n").alias("__N"),
    )
    auc = F.try_divide(F.col("__wins"), F.when(F.col("__P") * F.col("__N") > 0, (F.col("__P") * F.col("__N")).cast("double")))
    return part.select(*groups, auc.alias("auc"), F.coalesce(F.col("__P") + F.col("__N"), F.lit(0)).cast("bigint").alias("n_rows"))


def confusion_counts(df: DataFrame, actual: Column, predicted: Column, classes: Sequence[int]) -> DataFrame:
    """``(actual, prediction, count)`` for every pair of the given classes, zeros included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, prediction int")
    counts = df.select(actual.cast("int").alias("actual"), predicted.cast("int").alias("prediction")).groupBy("actual", "prediction").count()
    return grid.join(counts, ["actual", "prediction"], "left").select(
        "actual", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def rmse(df: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    return df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))).first()[0]


def r_squared(df: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    row = df.agg(F.sum(F.pow(F.col(prediction) - F.col(label), 2)).alias("sse"), F.var_pop(label).alias("v"), F.count(label).alias("n")).first()
    if not row["n"] or not row["v"]:
        return None
    return 1.0 - row["sse"] / (row["v"] * row["n"])
