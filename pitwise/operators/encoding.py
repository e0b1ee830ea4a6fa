"""Encoding, scaling and category crosses.

Vocabularies are fitted with distributed aggregates. One-hot encoding makes
one column per value, so its vocabulary is collected and capped; label codes
are a table joined back (broadcast when small), so they need no cap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.operators.persist import load_params, save_params
from pitwise.operators.samples import composite_key
from pitwise.operators.timeline import sort_with_position

BROADCAST_MAX_CODES = 1_000_000


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


@dataclass
class OneHotModel:
    vocab: dict[str, list[object]]

    def save(self, spark, path: str) -> None:
        save_params(spark, {"vocab": self.vocab}, path)

    @classmethod
    def load(cls, spark, path: str) -> OneHotModel:
        return cls(load_params(spark, path)["vocab"])

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.vocab:
                out += [_q(c).eqNullSafe(F.lit(v)).cast("int").alias(f"{c}_{v}") for v in self.vocab[c]]
            else:
                out.append(_q(c))
        return df.select(*out)


def fit_one_hot(df: DataFrame, columns: Sequence[str], max_categories: int | None = None) -> OneHotModel:
    """Sorted distinct non-null values per column (one job for all columns).

    Null gives all zeros; unseen values also give zeros. Each value becomes a
    column; with ``max_categories``, more values in one column are an error.
    """
    long = df.select(*[_q(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    vocab_df = long.where(F.col("value").isNotNull()).distinct()
    if max_categories is not None and (
        big := {r[0]: r[1] for r in vocab_df.groupBy("column_name").count().collect() if r[1] > max_categories}
    ):
        raise ValueError(f"too many categories for one-hot columns: {big}")
    vocab: dict[str, list[object]] = {c: [] for c in columns}
    for r in vocab_df.collect():
        vocab[r[0]].append(r[1])
    names = set()
    for c in columns:
        vocab[c].sort()
        for v in vocab[c]:
            n = f"{c}_{v}"
            if n in names or n in df.columns:
                raise ValueError(f"one-hot column name collision: {n!r}")
            names.add(n)
    return OneHotModel(vocab)


@dataclass
class LabelCodes:
    """Per-column code tables ``(value, code)``; null and unseen values get -1."""

    tables: dict[str, DataFrame]
    sizes: dict[str, int]

    def save(self, spark, path: str) -> None:
        import os

        names = list(self.tables)
        for i, c in enumerate(names):
            self.tables[c].write.parquet(os.path.join(path, f"codes_{i}"))
        save_params(spark, {"columns": names, "sizes": self.sizes}, path)

    @classmethod
    def load(cls, spark, path: str) -> LabelCodes:
        import os

        p = load_params(spark, path)
        tables = {c: spark.read.parquet(os.path.join(path, f"codes_{i}")) for i, c in enumerate(p["columns"])}
        return cls(tables, p["sizes"])

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c, table in self.tables.items():
            t = table.withColumnRenamed("value", "__lc_value").withColumnRenamed("code", "__lc_code")
            t = F.broadcast(t) if self.sizes[c] <= BROADCAST_MAX_CODES else t
            out = out.join(t, _q(c) == F.col("__lc_value"), "left")
            out = out.withColumn(c, F.coalesce(F.col("__lc_code"), F.lit(-1)).cast("int")).drop("__lc_value", "__lc_code")
        return out.select(*df.columns)


def fit_label_codes(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column]) -> LabelCodes:
    """Codes from 0 in order of first appearance, rows ordered by ``order_by``.

    The first appearance of a value is the smallest ordering key among its
    rows (a partial ``min`` per value); values are then numbered in that
    order without gathering the vocabulary in one task.
    """
    tables, sizes = {}, {}
    for c in columns:
        first = df.where(_q(c).isNotNull()).groupBy(_q(c).alias("value")).agg(F.min(F.struct(*order_by)).alias("__first"))
        coded = sort_with_position(first, [F.asc("__first")], name="__pos")
        tables[c] = coded.select("value", (F.col("__pos") - 1).cast("int").alias("code"))
        sizes[c] = first.count()
    return LabelCodes(tables, sizes)


# --- scaling ---------------------------------------------------------------------


@dataclass
class ScaleModel:
    params: dict[str, tuple[float | None, float | None]]
    kind: str

    def save(self, spark, path: str) -> None:
        save_params(spark, {"params": {c: list(v) for c, v in self.params.items()}, "kind": self.kind}, path)

    @classmethod
    def load(cls, spark, path: str) -> ScaleModel:
        p = load_params(spark, path)
        return cls({c: tuple(v) for c, v in p["params"].items()}, p["kind"])

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c not in self.params:
                out.append(_q(c))
                continue
            a, b = self.params[c]
            x = _q(c).cast("double")
            if a is None:
                out.append(F.lit(None).cast("double").alias(c))
            elif not b:
                # A constant column scales to 0; nulls stay null.
                out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((x - F.lit(a)) / F.lit(b)).alias(c))
        return df.select(*out)


def fit_standard_scale(df: DataFrame, columns: Sequence[str]) -> ScaleModel:
    """``(x - mean) / population sd`` over non-null values."""
    row = df.agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(columns)], *[F.stddev_pop(_q(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return ScaleModel({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}, "standard")


def fit_minmax_scale(df: DataFrame, columns: Sequence[str]) -> ScaleModel:
    """``(x - min) / (max - min)`` over non-null values."""
    row = df.agg(*[F.min(_q(c)).alias(f"lo{i}") for i, c in enumerate(columns)], *[F.max(_q(c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    params = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        params[c] = (None, None) if lo is None else (float(lo), float(hi) - float(lo))
    return ScaleModel(params, "minmax")


# --- crosses ---------------------------------------------------------------------


def cross_column(cols: Sequence[str]) -> tuple[str, Column]:
    """``a_b`` name and value: the parts' text joined by '_', null written as 'nan'."""
    return "_".join(cols), composite_key(*[_q(c) for c in cols])


def pairwise_crosses(columns: Sequence[str]) -> list[tuple[str, Column]]:
    """Every pair of columns, in reverse pair order (last pair first)."""
    return [cross_column(p) for p in reversed(list(combinations(columns, 2)))]


def add_crosses(df: DataFrame, crosses: Sequence[tuple[str, Column]]) -> DataFrame:
    for name, _ in crosses:
        if name in df.columns:
            raise ValueError(f"cross column {name!r} already exists")
    return df.select("*", *[c.alias(n) for n, c in crosses])
