"""Column statistics that stay distributed at any size.

``exact_quantiles`` and ``column_modes`` never hold a column's distinct values
in one task: ranks are narrowed down by sketches and counts, and values are
counted with a distributed ``groupBy``. Plain
moments (mean, variance, min, max) use Spark's partial aggregates directly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long_form(df: DataFrame, columns: Sequence[str], value_type: str | None) -> DataFrame:
    cols = [F.col(f"`{c}`").cast(value_type).alias(c) if value_type else F.col(f"`{c}`").alias(c) for c in columns]
    wide = df.select(*cols)
    return wide.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str], value_type: str | None = None) -> DataFrame:
    """``(column_name, value, n)`` for every non-null value of every column."""
    return _long_form(df, columns, value_type).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; ties go to the smallest value.

    Columns are handled one type at a time so values keep their own ordering
    (numeric order for numbers, byte order for text). All-null columns map to None.
    """
    out: dict[str, object] = {c: None for c in columns}
    by_type: dict[str, list[str]] = {}
    for f in df.select(*[f"`{c}`" for c in columns]).schema.fields:
        by_type.setdefault(f.dataType.simpleString(), []).append(f.name)
    for _, cols in by_type.items():
        counts = value_counts(df, cols)
        best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("b"))
        for r in best.select("column_name", "b.value").collect():
            out[r[0]] = r[1]
    return out


#: A sketch is off by at most this share of the values it saw; brackets allow for twice as much.
SKETCH_ERROR = 1e-3
#: Values between two brackets that are counted one by one.
BRACKET_VALUES = 20_000


@dataclass
class _Bracket:
    """Where ranks ``lo`` and ``hi`` of a column lie: among the ``inside`` values from ``first`` to ``last``, after ``below`` smaller ones."""

    column: str
    lo: int
    hi: int
    inside: int
    first: float | None = None
    last: float | None = None
    below: int = 0
    stalled: bool = False

    def values(self) -> Column:
        value = F.col(f"`{self.column}`").cast("double")
        return value if self.first is None else F.when((value >= F.lit(self.first)) & (value <= F.lit(self.last)), value)

    def sketch(self) -> Column:
        """Two values on either side of the ranks."""
        shares = [(self.lo - self.below) / self.inside - 2 * SKETCH_ERROR, (self.hi + 1 - self.below) / self.inside + 2 * SKETCH_ERROR]
        return F.percentile_approx(self.values(), [min(max(x, 0.0), 1.0) for x in shares], round(1 / SKETCH_ERROR))

    @property
    def open(self) -> bool:
        return self.inside > BRACKET_VALUES and (self.first is None or self.first != self.last) and not self.stalled


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles by linear interpolation at position q(n - 1) of the sorted
    non-null values, for each column and probability.

    A sketch brackets each rank, and the next pass counts what lies below and inside.
    Every pair of passes leaves a few thousandths of the values inside, until they are
    few enough to count one by one. All columns share each pass; nothing is sorted,
    shuffled as a whole or written, and the driver gets at most two values of each
    bracket. Only where a rank falls between two values that nearly all rows hold,
    brackets do not narrow, and running counts find it.
    """
    if not columns or not probs:
        return {c: [None] * len(probs) for c in columns}
    counts = df.agg(*[F.count(f"`{c}`") for c in columns]).first()
    found: dict[tuple[str, int], _Bracket] = {}
    for c, n in zip(columns, counts):
        for i, q in enumerate(probs if n else ()):
            found[c, i] = _Bracket(c, math.floor(q * (n - 1)), math.ceil(q * (n - 1)), n)
    while wide := [b for b in found.values() if b.open]:
        sketches = df.agg(*[b.sketch() for b in wide]).first()
        for bracket, (first, last) in zip(wide, sketches):
            bracket.first, bracket.last = first, last
        value = lambda b: F.col(f"`{b.column}`").cast("double")
        sizes = df.agg(*[x for b in wide for x in (F.count_if(value(b) < F.lit(b.first)), F.count(b.values()))]).first()
        for i, bracket in enumerate(wide):
            bracket.stalled = sizes[2 * i + 1] > bracket.inside / 2
            bracket.below, bracket.inside = sizes[2 * i], sizes[2 * i + 1]

    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    stalled = [k for k, b in found.items() if b.stalled and b.inside > BRACKET_VALUES and b.first != b.last]
    if stalled:
        each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("__idx"), F.col(f"`{c}`").cast("double").alias("__v")) for c, p in stalled])
        long = df.select(F.explode(each).alias("x")).select("x.*").where("__v IS NOT NULL")
        for c, p, value in grouped_exact_quantiles(long, ["column_name"], probs).collect():
            out[c][p] = value
    names = [k for k in found if k not in stalled]
    inside = F.array(*[F.struct(F.lit(i).alias("i"), found[k].values().alias("value")) for i, k in enumerate(names)])
    ends: dict[int, list[tuple[float, int, int]]] = {}
    if names:
        counted = df.select(F.explode(inside).alias("x")).select("x.*").where("value IS NOT NULL").groupBy("i", "value").count()
        upto = F.sum("count").over(Window.partitionBy("i").orderBy("value")) + F.element_at(F.array(*[F.lit(found[k].below) for k in names]), F.col("i") + 1)
        ranks = F.element_at(F.array(*[F.array(F.lit(found[k].lo), F.lit(found[k].hi)) for k in names]), F.col("i") + 1)
        held = counted.withColumn("upto", upto).withColumn("ranks", ranks)
        for i, value, n, upto, _ in held.where(F.exists("ranks", lambda r: (r >= F.col("upto") - F.col("count")) & (r < F.col("upto")))).collect():
            ends.setdefault(i, []).append((value, upto - n, upto))
    for i, (c, p) in enumerate(names):
        bracket = found[c, p]
        position = probs[p] * (counts[columns.index(c)] - 1)
        low, high = (next(v for v, first, end in ends[i] if first <= rank < end) for rank in (bracket.lo, bracket.hi))
        out[c][p] = low + (position - bracket.lo) * (high - low)
    return out


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and null count per column, in one aggregate."""
    cols = list(columns) if columns is not None else df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols]).first()
    return row["__rows"], {c: row[c] for c in cols}


def grouped_exact_quantiles(long: DataFrame, group_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles per group, without a per-group buffer.

    ``long`` has the group columns, ``__idx`` (which quantile, an index into
    ``probs``) and ``__v`` (a non-null value). Values are counted per
    ``(group, idx, value)``, a running count over the range-partitioned counts
    gives each value's rank span, and the two values around position
    ``q(n - 1)`` are found by a join on the group. Returns the group columns,
    ``__idx`` and ``__q``.
    """
    from pitwise.operators.metrics import exclusive_running_sum

    keys = [*group_cols, "__idx"]
    counts = long.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__n"))
    spans = exclusive_running_sum(counts, keys, "__v", "__n", name="__start")
    totals = counts.groupBy(*keys).agg(F.sum("__n").alias("__total"))
    prob = F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("__idx") + 1)
    pos = prob * (F.col("__total") - 1)
    targets = totals.select(*keys, F.floor(pos).alias("__lo"), F.ceil(pos).alias("__hi"), (pos - F.floor(pos)).alias("__frac"))
    s_keys = [F.col(k).alias(f"__s_{k}") for k in keys]
    sp = spans.select(*s_keys, "__v", "__start", (F.col("__start") + F.col("__n")).alias("__end"))
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"__s_{k}"))
        cond = e if cond is None else cond & e
    hit = (F.col("__start") <= F.col("__lo")) & (F.col("__lo") < F.col("__end")) | (F.col("__start") <= F.col("__hi")) & (F.col("__hi") < F.col("__end"))
    joined = targets.join(sp, cond & hit, "inner")
    lo_v = F.max(F.when((F.col("__start") <= F.col("__lo")) & (F.col("__lo") < F.col("__end")), F.col("__v")))
    hi_v = F.max(F.when((F.col("__start") <= F.col("__hi")) & (F.col("__hi") < F.col("__end")), F.col("__v")))
    out = joined.groupBy(*keys).agg(lo_v.alias("__a"), hi_v.alias("__b"), F.first("__frac").alias("__frac"))
    return out.select(*keys, (F.col("__a") + F.col("__frac") * (F.col("__b") - F.col("__a"))).alias("__q"))
