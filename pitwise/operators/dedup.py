"""Deduplication with explicit order.

Spark tables have no row order, so keep-first and keep-last take the ordering
columns. Both are partial aggregates (``min``/``max`` of a struct holding the
ordering keys and the row), so a key held by a large share of rows is reduced
on every partition before the shuffle rather than sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _keep_one(df: DataFrame, subset: Sequence[str], order_by: Sequence[Column], last: bool) -> DataFrame:
    keys = [c.alias(f"__o{i}") for i, c in enumerate(order_by)]
    rest = [_q(c) for c in df.columns]
    packed = F.struct(*keys, F.struct(*rest).alias("__row"))
    pick = F.max(packed) if last else F.min(packed)
    out = df.groupBy(*[_q(c) for c in subset]).agg(pick.alias("__pick")) if subset else df.agg(pick.alias("__pick"))
    return out.select(*[F.col(f"__pick.__row.`{c}`").alias(c) for c in df.columns])


def keep_first(df: DataFrame, subset: Sequence[str] | None = None, order_by: Sequence[Column] = ()) -> DataFrame:
    """The first row per ``subset`` by ``order_by`` (nulls sort first); whole-row
    duplicates collapse. Without a subset this is ``distinct()``."""
    if not subset:
        return df.distinct()
    return _keep_one(df, subset, list(order_by), last=False)


def keep_last(df: DataFrame, subset: Sequence[str] | None = None, order_by: Sequence[Column] = ()) -> DataFrame:
    """The last row per ``subset`` by ``order_by``."""
    if not subset:
        return df.distinct()
    return _keep_one(df, subset, list(order_by), last=True)


def drop_all_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``subset`` (default: all columns) occurs exactly once; nulls equal nulls."""
    cols = list(subset) if subset else df.columns
    if set(cols) == set(df.columns):
        counted = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
        return counted.where(F.col("__n") == 1).select(*[_q(c) for c in df.columns])
    singles = df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == 1).drop("__n")
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(singles[c])
        cond = e if cond is None else cond & e
    return df.join(singles, cond, "left_semi")
