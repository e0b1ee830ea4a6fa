"""Aggregate registry for feature extraction.

Every reducer is an aggregate ``Column`` built from a value column and a mask:
the mask says "this event is in the window, on the right product and meets the
condition". Masked-out rows become null inside the aggregate, so one
``groupBy().agg(...)`` computes every window, condition and statistic in a
single pass, with Spark's partial (map-side) aggregation.

Two naming families exist:

- *spec statistics* (``SPEC_STATS``): ``count`` counts rows, nulls included;
  ``sum`` is 0 when empty; ``mean``, ``max``, ``min`` and ``median`` skip nulls.
  With ``k`` set, ``sum``, ``mean``, ``max`` and ``min`` run over the k largest
  non-null values (duplicates kept).
- *named reducers* (``NAMED_REDUCERS``), following the pandas names: ``count``
  counts non-null values, ``size`` counts rows, ``std`` and ``var`` are sample
  statistics, ``nunique`` counts distinct non-null values.

A user reducer is any function ``Column -> Column`` that returns an aggregate
over the masked values, for example ``lambda c: F.percentile(c, 0.25)``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Builder = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Reducer:
    """An aggregate over masked values plus the value to use when no event matched.

    Top-k reducers also carry ``top_k`` and ``finish``: engines that keep the k
    largest values per group in bounded memory apply ``finish`` to that
    array (largest first) instead of calling ``build``. ``additive`` names
    reducers that can be merged from partial results: ``rows`` (row count), ``values``
    (non-null count), ``sum``, ``mean`` (sum over non-null count), ``min``, ``max``, ``std``, ``var`` and ``top`` (the k largest values).
    ``distinct`` marks the count of distinct values.
    """

    build: Builder
    empty: Any = None
    top_k: int | None = None
    finish: Callable[[Column], Column] | None = None
    quantile: float | None = None
    additive: str | None = None
    distinct: bool = False


def _masked(value: Column, mask: Column) -> Column:
    return F.when(mask, value)


def _row_count(value: Column, mask: Column) -> Column:
    return F.count(F.when(mask, F.lit(1)))


def _top_values(value: Column, mask: Column, k: int) -> Column:
    """The k largest non-null masked values, largest first; empty array when none."""
    return F.slice(F.sort_array(F.collect_list(_masked(value, mask)), asc=False), 1, k)


def _array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def _top_sum(k: int) -> Builder:
    return lambda v, m: F.aggregate(_top_values(v, m, k), F.lit(0.0), lambda acc, x: acc + x)


def _top_mean(k: int) -> Builder:
    def build(v: Column, m: Column) -> Column:
        top = _top_values(v, m, k)
        total = F.aggregate(top, F.lit(0.0), lambda acc, x: acc + x)
        return F.try_divide(total, F.size(top).cast("double"))

    return build


def _top_min(k: int) -> Builder:
    return lambda v, m: F.array_min(_top_values(v, m, k))


SPEC_STATS: dict[str, Reducer] = {
    "count": Reducer(_row_count, 0, additive="rows"),
    "sum": Reducer(lambda v, m: F.sum(_masked(v, m)), 0, additive="sum"),
    "mean": Reducer(lambda v, m: F.avg(_masked(v, m)), additive="mean"),
    "max": Reducer(lambda v, m: F.max(_masked(v, m)), additive="max"),
    "min": Reducer(lambda v, m: F.min(_masked(v, m)), additive="min"),
    "median": Reducer(lambda v, m: F.percentile(_masked(v, m), F.lit(0.5)), quantile=0.5),
}

TOPK_STATS = ("sum", "mean", "max", "min")
TOPK_ALIASES = {"sum_topk": "sum", "mean_topk": "mean", "max_topk": "max", "min_topk": "min"}


def top_k_reducer(stat: str, k: int) -> Reducer:
    """Reducer for ``stat`` over the k largest values (``sum`` is 0 when empty)."""
    stat = TOPK_ALIASES.get(stat, stat)
    if k is None or int(k) < 1:
        raise ValueError(f"top-k statistic {stat!r} needs a positive k")
    k = int(k)
    if stat == "sum":
        return Reducer(_top_sum(k), 0.0, k, _array_sum, additive="top")
    if stat == "mean":
        return Reducer(_top_mean(k), None, k, lambda a: F.try_divide(_array_sum(a), F.size(a).cast("double")), additive="top")
    if stat == "max":
        # The largest of the k largest is the maximum itself.
        return Reducer(lambda v, m: F.max(_masked(v, m)), additive="max")
    if stat == "min":
        return Reducer(_top_min(k), None, k, F.array_min, additive="top")
    raise ValueError(f"unknown top-k statistic {stat!r}; expected one of {TOPK_STATS}")


NAMED_REDUCERS: dict[str, Reducer] = {
    "count": Reducer(lambda v, m: F.count(_masked(v, m)), 0, additive="values"),
    "size": Reducer(_row_count, 0, additive="rows"),
    "sum": Reducer(lambda v, m: F.sum(_masked(v, m)), 0, additive="sum"),
    "mean": Reducer(lambda v, m: F.avg(_masked(v, m)), additive="mean"),
    "max": Reducer(lambda v, m: F.max(_masked(v, m)), additive="max"),
    "min": Reducer(lambda v, m: F.min(_masked(v, m)), additive="min"),
    "median": Reducer(lambda v, m: F.percentile(_masked(v, m), F.lit(0.5)), quantile=0.5),
    "std": Reducer(lambda v, m: F.stddev_samp(_masked(v, m)), additive="std"),
    "var": Reducer(lambda v, m: F.var_samp(_masked(v, m)), additive="var"),
    "nunique": Reducer(lambda v, m: F.count_distinct(_masked(v, m)), 0, distinct=True),
}


def custom_reducer(fn: Callable[[Column], Column], empty: Any = None) -> Reducer:
    """Wrap a user reducer ``Column -> aggregate Column`` over masked values."""
    return Reducer(lambda v, m: fn(_masked(v, m)), empty)


def quantile(q: float) -> Reducer:
    """Exact quantile by linear interpolation at position q(n - 1), as a user reducer.

    Engines compute it from distributed value counts rather than one buffer
    per group."""
    return Reducer(lambda v, m: F.percentile(_masked(v, m), F.lit(float(q))), quantile=float(q))
