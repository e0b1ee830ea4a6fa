"""Data cleaning: missing-value reports, sparse-column drops, fills and
interquartile-range outlier handling.

Fitting collects only one row of statistics per column to the driver;
applying the fit is a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.operators import stats as ST
from pitwise.operators.persist import load_params, save_params

FILL_STRATEGIES = ("mean", "median", "most_frequent")


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def missing_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, missing_count, missing_pct, rank)`` for columns with nulls.

    ``missing_pct`` is 100 * nulls / rows rounded to one decimal, halves to
    even; rank orders by percentage descending, then name.
    """
    cols = list(columns) if columns is not None else df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(_q(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot(["__rows"], cols, "column_name", "missing_count").where(F.col("missing_count") > 0)
    pct = F.bround(F.col("missing_count") * 100.0 / F.col("__rows"), 1)
    out = long.select("column_name", F.col("missing_count").cast("bigint").alias("missing_count"), pct.alias("missing_pct"))
    rank = F.row_number().over(Window.orderBy(F.desc("missing_pct"), F.asc("column_name")))
    return out.withColumn("rank", rank.cast("int"))


def _threshold_pct(threshold: float) -> float:
    return threshold * 100.0 if 0 <= threshold <= 1 else float(threshold)


def sparse_columns(df: DataFrame, threshold: float = 0.9, columns: Sequence[str] | None = None) -> list[tuple[str, float]]:
    """Columns whose rounded missing percentage is at least the threshold.

    A threshold in [0, 1] is a fraction, otherwise a percentage.
    """
    limit = _threshold_pct(threshold)
    rep = missing_report(df, columns).where(F.col("missing_pct") >= F.lit(limit))
    return [(r["column_name"], r["missing_pct"]) for r in rep.select("column_name", "missing_pct").collect()]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.9, fill: object | None = None) -> tuple[DataFrame, list[tuple[str, float]]]:
    """Drop sparse columns (see ``sparse_columns``), then optionally fill the rest."""
    dropped = sparse_columns(df, threshold)
    out = df.drop(*[c for c, _ in dropped])
    if fill is not None:
        out = FillMissing(fill).fit(out).transform(out)
    return out, dropped


def _is_numeric(t: T.DataType) -> bool:
    return isinstance(t, T.NumericType)


def _is_integral(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def fill_constant(df: DataFrame, value: float | int, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls with one number; text columns get the number's text.

    Integer columns are widened to double when the number has a fraction.
    """
    cols = set(columns) if columns is not None else set(df.columns)
    text = str(value)
    out = []
    for f in df.schema.fields:
        c = _q(f.name)
        if f.name in cols:
            if _is_numeric(f.dataType):
                if _is_integral(f.dataType) and float(value) != int(value):
                    c = F.coalesce(c.cast("double"), F.lit(float(value)))
                else:
                    c = F.coalesce(c, F.lit(value).cast(f.dataType))
            elif isinstance(f.dataType, T.StringType):
                c = F.coalesce(c, F.lit(text))
        out.append(c.alias(f.name))
    return df.select(*out)


@dataclass
class FillMissingModel:
    """Fitted fill values per column; ``numeric_to_double`` casts numeric columns."""

    values: dict[str, object]
    numeric_to_double: bool = False
    numeric_columns: list[str] = field(default_factory=list)

    def save(self, spark, path: str) -> None:
        save_params(spark, {"values": self.values, "numeric_to_double": self.numeric_to_double, "numeric_columns": self.numeric_columns}, path)

    @classmethod
    def load(cls, spark, path: str) -> FillMissingModel:
        return cls(**load_params(spark, path))

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for f in df.schema.fields:
            c = _q(f.name)
            if f.name in self.values:
                v = self.values[f.name]
                if self.numeric_to_double and f.name in self.numeric_columns:
                    c = c.cast("double")
                    c = F.coalesce(c, F.lit(v).cast("double")) if v is not None else c
                elif v is not None:
                    c = F.coalesce(c, F.lit(v).cast(f.dataType))
            out.append(c.alias(f.name))
        return df.select(*out)


@dataclass
class FillMissing:
    """Fill nulls with a constant or a statistic fitted on the data.

    ``strategy`` is a number, ``"mean"``, ``"median"`` (numbers get the
    statistic and text the most frequent value) or ``"most_frequent"`` (every
    column gets its mode, ties to the smallest value). An all-null column stays
    null. With mean or median, numeric columns become double.
    """

    strategy: object
    columns: Sequence[str] | None = None

    def fit(self, df: DataFrame) -> FillMissingModel:
        cols = list(self.columns) if self.columns is not None else df.columns
        types = {f.name: f.dataType for f in df.schema.fields}
        num = [c for c in cols if _is_numeric(types[c])]
        txt = [c for c in cols if isinstance(types[c], T.StringType)]
        if isinstance(self.strategy, (int, float)) and not isinstance(self.strategy, bool):
            vals = {c: self.strategy for c in num} | {c: str(self.strategy) for c in txt}
            return FillMissingModel(vals)
        if self.strategy not in FILL_STRATEGIES:
            raise ValueError(f"unknown fill strategy {self.strategy!r}; expected a number or one of {FILL_STRATEGIES}")
        if self.strategy == "most_frequent":
            return FillMissingModel(ST.column_modes(df, num + txt))
        vals: dict[str, object] = {}
        if self.strategy == "mean":
            row = df.agg(*[F.avg(_q(c)).alias(c) for c in num]).first() if num else {}
            vals |= {c: row[c] for c in num}
        else:
            med = ST.exact_quantiles(df, num, [0.5])
            vals |= {c: med[c][0] for c in num}
        vals |= ST.column_modes(df, txt) if txt else {}
        return FillMissingModel(vals, numeric_to_double=True, numeric_columns=num)


# --- interquartile-range outliers -----------------------------------------------


@dataclass
class IqrFences:
    """Inlier fences ``[p25 - k*IQR, p75 + k*IQR]`` per column."""

    fences: dict[str, tuple[float | None, float | None]]

    def save(self, spark, path: str) -> None:
        save_params(spark, {"fences": {c: list(v) for c, v in self.fences.items()}}, path)

    @classmethod
    def load(cls, spark, path: str) -> IqrFences:
        return cls({c: tuple(v) for c, v in load_params(spark, path)["fences"].items()})

    def inlier(self, c: str) -> Column:
        lo, hi = self.fences[c]
        if lo is None:
            return F.lit(False)
        return F.coalesce(_q(c).between(F.lit(lo), F.lit(hi)), F.lit(False))

    def mask(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """One boolean per column, ``{column}_inlier``; true means inlier, null is never one."""
        return df.select(*[_q(k) for k in keep], *[self.inlier(c).alias(f"{c}_inlier") for c in self.fences])

    def delete(self, df: DataFrame) -> DataFrame:
        """Rows whose cells in every fenced column are inliers."""
        cond = F.lit(True)
        for c in self.fences:
            cond = cond & self.inlier(c)
        return df.where(cond)

    def replace(self, df: DataFrame, strategy: object = "mean") -> DataFrame:
        """Blank outliers, then fill them and existing nulls from the inliers' statistic."""
        fenced = [c for c in self.fences if c in df.columns]
        blanked = df.select(*[F.when(self.inlier(c), _q(c).cast("double")).alias(c) if c in fenced else _q(c) for c in df.columns])
        model = FillMissing(strategy, fenced).fit(blanked)
        return model.transform(blanked)


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 3.0) -> IqrFences:
    """Fit fences from exact interpolated quartiles of each column's non-null values."""
    qs = ST.exact_quantiles(df, columns, [0.25, 0.75])
    fences = {}
    for c in columns:
        p25, p75 = qs[c]
        if p25 is None:
            fences[c] = (None, None)
        else:
            iqr = p75 - p25
            fences[c] = (p25 - k * iqr, p75 + k * iqr)
    return IqrFences(fences)
