"""Snapshot features: every entity at one cut-off, without a join.

Recency, trailing-window and same-period features are conditional aggregates
of one ``groupBy(key)``; second-level features are ratios of first-level ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.functions.dates import days_between


def _lit_ts(t: dt.datetime) -> Column:
    return F.lit(t).cast("timestamp_ntz")


def recency_features(
    df: DataFrame, key: str, time: str, cutoff: dt.datetime, *, last_values: Mapping[str, str], tie_break: str,
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Days from each entity's last event before the cut-off, with that event's values.

    ``last_values`` maps output names to columns read from the latest row (ties
    on time go to the largest ``tie_break``). ``flags`` adds
    ``{name}_last_days`` over the rows where the condition holds (null if none).
    """
    cut = _lit_ts(cutoff)
    t = F.col(time)
    rows = df.where(t < cut)
    latest = F.max(F.struct(t.alias("t"), F.col(tie_break).alias("tb"), *[F.col(c).alias(n) for n, c in last_values.items()]))
    aggs = [latest.alias("__last")]
    for name, cond in (flags or {}).items():
        aggs.append(F.max(F.when(cond, t)).alias(f"__flag_{name}"))
    g = rows.groupBy(key).agg(*aggs)
    out = [F.col(key), days_between(F.col("__last.t"), cut).alias("last_days")]
    out += [F.col(f"__last.{n}").alias(n) for n in last_values]
    out += [days_between(F.col(f"__flag_{n}"), cut).alias(f"{n}_last_days") for n in (flags or {})]
    return g.select(*out)


def snapshot_window_features(
    df: DataFrame, key: str, time: str, cutoff: dt.datetime, windows: Sequence[int], stats: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Trailing-window aggregates for every entity with a row before the cut-off.

    A w-day window holds ``cutoff - w days <= time < cutoff``. ``stats`` maps a
    suffix to ``(kind, value)`` where kind is count (rows), sum (0 when empty),
    mean, max or count_if (rows where the boolean value holds).
    """
    cut = _lit_ts(cutoff)
    t = F.col(time)
    rows = df.where(t < cut)
    aggs = []
    for w in windows:
        inw = t >= F.timestamp_add("DAY", F.lit(-int(w)), cut)
        for suffix, (kind, v) in stats.items():
            name = f"f_{w}D_{suffix}"
            if kind == "count":
                aggs.append(F.count(F.when(inw, F.lit(1))).alias(name))
            elif kind == "sum":
                aggs.append(F.coalesce(F.sum(F.when(inw, v)), F.lit(0.0)).cast("double").alias(name))
            elif kind == "mean":
                aggs.append(F.avg(F.when(inw, v)).alias(name))
            elif kind == "max":
                aggs.append(F.max(F.when(inw, v)).cast("double").alias(name))
            elif kind == "count_if":
                aggs.append(F.count(F.when(inw & v, F.lit(1))).alias(name))
            else:
                raise ValueError(f"unknown snapshot statistic {kind!r}")
    return rows.groupBy(key).agg(*aggs)


def same_period_features(df: DataFrame, key: str, time: str, cutoff: dt.datetime, amount: str) -> DataFrame:
    """Counts and amount sums for the current month to date and the same span a year earlier.

    Current span: first of the cut-off's month up to the cut-off; prior span:
    both bounds shifted back one year.
    """
    cut = _lit_ts(cutoff)
    start = F.timestamp_add("DAY", 1 - F.dayofmonth(cut), F.to_date(cut).cast("timestamp_ntz"))
    prev_start, prev_end = F.timestamp_add("YEAR", F.lit(-1), start), F.timestamp_add("YEAR", F.lit(-1), cut)
    t = F.col(time)
    cur = (t >= start) & (t < cut)
    prev = (t >= prev_start) & (t < prev_end)
    rows = df.where(cur | prev)
    return rows.groupBy(key).agg(
        F.count(F.when(cur, F.lit(1))).alias("cur_orders"),
        F.coalesce(F.sum(F.when(cur, F.col(amount))), F.lit(0.0)).cast("double").alias("cur_amount_sum"),
        F.count(F.when(prev, F.lit(1))).alias("prev_orders"),
        F.coalesce(F.sum(F.when(prev, F.col(amount))), F.lit(0.0)).cast("double").alias("prev_amount_sum"),
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; a zero or null denominator gives null."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
