"""How far a feature's distribution moved between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.operators.metrics import exclusive_running_sums


def distribution_gaps(df: DataFrame, in_second: Column, features: Sequence[str], names: tuple[str, str] = ("first", "second")) -> DataFrame:
    """``feature, n_{first}, n_{second}, mean_{first}, mean_{second}, ks`` for each numeric feature.

    ``in_second`` tells the rows of the second set from those of the first; where it is
    null, a row belongs to neither. ``ks`` is the largest difference between the two
    cumulative distributions, from 0 (alike) to 1 (apart); it is null if a set is empty.
    Null values are left out. All features share one pass: rows are counted per value
    before anything is ordered, and running counts are split over tasks.
    """
    first, second = names
    wide = df.where(in_second.isNotNull()).select(in_second.alias("__second"), *[F.col(f"`{f}`").cast("double").alias(f) for f in features])
    values = wide.unpivot(["__second"], list(features), "feature", "value").where("value IS NOT NULL")
    counts = values.groupBy("feature", "value").agg(F.count_if(~F.col("__second")).alias("a"), F.count_if("__second").alias("b"))
    running = exclusive_running_sums(counts, ["feature"], ["value"], ["a", "b"], ["a_before", "b_before"])
    totals = counts.groupBy("feature").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"),
        F.try_divide(F.sum(F.col("a") * F.col("value")), F.sum("a")).alias("mean_a"),
        F.try_divide(F.sum(F.col("b") * F.col("value")), F.sum("b")).alias("mean_b"),
    )
    # Whole numbers keep a gap of exactly 0 where the shares are equal.
    gap = F.abs((F.col("a_before") + F.col("a")) * F.col("n_b") - (F.col("b_before") + F.col("b")) * F.col("n_a"))
    found = running.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("gap"))
    every = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    pairs = F.col("n_a").cast("double") * F.col("n_b")
    return every.join(totals, "feature", "left").join(found, "feature", "left").select(
        "feature",
        F.coalesce("n_a", F.lit(0)).alias(f"n_{first}"), F.coalesce("n_b", F.lit(0)).alias(f"n_{second}"),
        F.col("mean_a").alias(f"mean_{first}"), F.col("mean_b").alias(f"mean_{second}"),
        F.when(pairs > 0, F.col("gap") / pairs).alias("ks"),
    )
