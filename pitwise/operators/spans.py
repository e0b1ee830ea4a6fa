"""Point-in-time features of keys with very many sample times.

Pairing each event with every anchor (a key's sample time) that sees it takes events x
anchors. Here, partial results are merged over spans of events or of anchors instead, so
work grows with events + anchors times a logarithm. All steps are keyed by span or by
time, so a busy key is spread over many tasks.

Nothing but whole counts is ever subtracted, so sums lose nothing to cancellation and
extremes work alike.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.operators.metrics import exclusive_running_sums
from pitwise.operators.temporal import A_KEY, A_TIME, E_KEY, E_TIME, MICROS_PER_DAY, Feature, _sql_ref, as_timestamp, days_before, epoch_micros
from pitwise.session import materialize

# Partial results that are merged into one of the next level.
SPAN_FACTOR = 8
_MERGE = {"rows": F.sum, "values": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
# The partial results that a reducer needs, where it is not one itself.
_PARTS = {"mean": ["sum", "values"], "std": ["moments"], "var": ["moments"]}
# Digits of a value's place that one step of a quantile settles, in bits.
DIGIT_BITS = 6


def mergeable(f: Feature) -> bool:
    """Whether this module can compute the feature."""
    if f.match_product:
        return False
    if f.arrival is not None:
        return f.reducer.additive in (*_MERGE, "mean")
    return f.reducer.additive is not None or f.reducer.distinct or f.reducer.quantile is not None


def busy_features(ev: DataFrame, anchors: DataFrame, features: list[Feature], closed: bool, times: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """All features per anchor, each by the plan that suits it. ``times`` are the first and last sample time."""
    ranged = [f for f in features if f.arrival is not None or f.reducer.distinct]
    ranked = [f for f in features if f not in ranged and f.reducer.quantile is not None]
    merged = [f for f in features if f not in ranged and f not in ranked]
    parts = [span_features(ev, anchors, merged, closed)] if merged else []
    parts += [range_features(ev, anchors, ranged, closed, times)] if ranged else []
    for scope in dict.fromkeys((f.column, f.condition, f.window_days) for f in ranked):
        parts.append(window_quantiles(ev, anchors, [f for f in ranked if (f.column, f.condition, f.window_days) == scope], closed, times))
    out = anchors
    for part in parts:
        out = out.join(part, [A_KEY, A_TIME], "left")
    return out


def _masked(f: Feature) -> Column:
    value = F.col(_sql_ref(f.column)) if f.column else F.lit(1)
    return value if f.condition is None else F.when(F.col(_sql_ref(f.condition[0])) == F.lit(f.condition[1]), value)


def _plain_type(ev: DataFrame, f: Feature) -> T.DataType:
    """The type that the feature has as a plain aggregate."""
    return ev.agg(f.reducer.build(F.col(_sql_ref(f.column)) if f.column else F.lit(1), F.lit(True)).alias("x")).schema["x"].dataType


def _moments(values: Column) -> Column:
    """Count, mean and summed squared distance from the mean."""
    return F.struct(F.count(values).cast("double").alias("n"), F.coalesce(F.avg(values), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop(values) * F.count(values), F.lit(0.0)).alias("m2"))


def _join_moments(a: Column, b: Column) -> Column:
    n = F.greatest(a["n"] + b["n"], F.lit(1.0))
    apart = b["mean"] - a["mean"]
    return F.struct(
        (a["n"] + b["n"]).alias("n"), F.when(a["n"] == 0, b["mean"]).otherwise(a["mean"] + apart * b["n"] / n).alias("mean"), (a["m2"] + b["m2"] + apart * apart * a["n"] * b["n"] / n).alias("m2")
    )


def _merge(kind: str, k: int | None, partial: Column) -> Column:
    """Partial results of one kind as one; those of ``top`` are arrays of the k largest values, largest first."""
    if kind == "top":
        return F.slice(F.sort_array(F.flatten(F.collect_list(partial)), asc=False), 1, k)
    if kind == "moments":
        return F.aggregate(F.collect_list(partial), F.struct(*[F.lit(0.0).alias(x) for x in ("n", "mean", "m2")]), _join_moments)
    return _MERGE[kind](partial)


def _finish(f: Feature, merged: list[Column]) -> Column:
    """The feature's value from its merged partial results."""
    if f.reducer.additive == "mean":
        return F.try_divide(merged[0].cast("double"), merged[1])
    if f.reducer.additive in ("std", "var"):
        variance = F.when(merged[0]["n"] > 1, F.try_divide(merged[0]["m2"], merged[0]["n"] - 1))
        return F.sqrt(variance) if f.reducer.additive == "std" else variance
    return f.reducer.finish(merged[0]) if f.reducer.additive == "top" else merged[0]


def _span(size: int, number: Column) -> Column:
    return F.struct(F.lit(size).cast("bigint").alias("size"), F.floor(number / size).cast("bigint").alias("number"))


def _span_sizes(last: int) -> list[int]:
    sizes = [1]
    while sizes[-1] * SPAN_FACTOR <= last:
        sizes.append(sizes[-1] * SPAN_FACTOR)
    return sizes


def _spans_between(lo: Column, hi: Column, sizes: Sequence[int]) -> Column:
    """The few spans that hold the numbers from ``lo`` up to but not including ``hi``."""

    def one_size(size: int, a: Column, z: Column) -> Column:
        numbers = F.when(a < z, F.sequence(a.cast("bigint"), (z - 1).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda n: F.struct(F.lit(size).cast("bigint").alias("size"), n.alias("number")))

    ranges = []
    for i, size in enumerate(sizes):
        first, end = F.ceil(lo / size), F.floor(hi / size)
        whole = [(first, end)]
        if i + 1 < len(sizes):
            # Left and right of the spans that the next level covers; all of them if it covers none.
            upper_first, upper_end = F.ceil(lo / sizes[i + 1]) * SPAN_FACTOR, F.floor(hi / sizes[i + 1]) * SPAN_FACTOR
            covered = upper_first < upper_end
            whole = [(first, F.when(covered, upper_first).otherwise(end)), (F.when(covered, upper_end).otherwise(end), end)]
        ranges += [one_size(size, a, z) for a, z in whole]
    return F.concat(*ranges)


def span_features(ev: DataFrame, anchors: DataFrame, features: list[Feature], closed: bool) -> DataFrame:
    """Features per anchor from merged partial results of spans of events.

    Events (already pruned to the scope's floor) are reduced to one row per (key, time)
    with one partial result per component: masked row count, non-null count, sum,
    minimum, maximum, moments or largest values. The times of a key are numbered, and
    partial results are merged over spans of 8, 64, 512 ... of them. On the same timeline
    each anchor finds the numbers its windows begin and end with. A window is then a few
    spans, whose partial results are merged once more.

    Ties put ``ts <= x`` bounds after events at the same time and ``ts < x`` bounds before them.
    """
    comps: dict[tuple, str] = {}

    def comp(kind: str, f: Feature) -> str:
        return comps.setdefault((kind, f.reducer.top_k, f.column, f.condition), f"__pit_c{len(comps)}")

    wanted = [(f, [comp(k, f) for k in _PARTS.get(f.reducer.additive, [f.reducer.additive])]) for f in features]

    def component(kind: str, k: int | None, column: str | None, condition) -> Column:
        mask = F.lit(True) if condition is None else F.col(_sql_ref(condition[0])) == F.lit(condition[1])
        value = F.col(_sql_ref(column)) if column else F.lit(1)
        if kind in ("rows", "values"):
            return F.count_if(mask if kind == "rows" else mask & value.isNotNull())
        masked = F.when(mask, value)
        if kind == "moments":
            return _moments(masked.cast("double"))
        return _merge(kind, k, F.when(masked.isNotNull(), F.array(masked)) if kind == "top" else masked)

    per_time = ev.groupBy(F.col(E_KEY).alias("__k"), F.col(E_TIME).alias("__t")).agg(*[component(*key).alias(name) for key, name in comps.items()])
    names = list(comps.values())
    none = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in per_time.schema.fields}
    event_rows = per_time.select(
        "__k", "__t", F.lit(0).alias("__tie"), F.lit(1).cast("bigint").alias("__one"), F.lit(None).cast("timestamp_ntz").alias("__at"), F.lit(None).cast("int").alias("__b"), *names
    )
    windows = sorted({f.window_days for f in features if f.window_days is not None})
    t = F.col(A_TIME)
    timeline = event_rows
    for b, (at, tie) in enumerate([(t, 1 if closed else -1), *[(days_before(t, w), -1) for w in windows]]):
        timeline = timeline.unionByName(anchors.select(
            F.col(A_KEY).alias("__k"), at.alias("__t"), F.lit(tie).alias("__tie"), F.lit(0).cast("bigint").alias("__one"), t.alias("__at"), F.lit(b).alias("__b"), *[none[n] for n in names]
        ))
    numbered = exclusive_running_sums(timeline, ["__k"], ["__t", "__tie"], ["__one"], ["__number"])
    timed = numbered.where(F.col("__b").isNull())
    sizes = _span_sizes(timed.agg(F.max("__number")).first()[0] or 0)
    # Each level is merged from the one below, so no merge holds more than a few partial results.
    level = timed.select("__k", "__number", *names)
    levels = []
    for size in sizes:
        if size > 1:
            merged = [_merge(*key[:2], F.col(name)).alias(name) for key, name in comps.items()]
            level = level.groupBy("__k", F.floor(F.col("__number") / SPAN_FACTOR).alias("__number")).agg(*merged)
        levels.append(level.select("__k", _span(size, F.col("__number") * size).alias("__span"), *names))
    spans = reduce(DataFrame.unionByName, levels)

    ends = numbered.where(F.col("__b").isNotNull()).groupBy("__k", "__at").agg(
        *[F.max(F.when(F.col("__b") == b, F.col("__number"))).alias(f"__n{b}") for b in range(len(windows) + 1)]
    )
    scopes = [w for w in [None, *windows] if any(f.window_days == w for f in features)]
    scope = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), (F.lit(0).cast("bigint") if w is None else F.col(f"__n{windows.index(w) + 1}")).alias("lo"), F.col("__n0").alias("hi")) for i, w in enumerate(scopes)
    ])).alias("__scope")
    pieces = ends.select("__k", "__at", scope).select("__k", "__at", F.col("__scope.i").alias("__i"), F.explode(_spans_between(F.col("__scope.lo"), F.col("__scope.hi"), sizes)).alias("__span"))

    out = []
    for f, used in wanted:
        inside = F.col("__i") == scopes.index(f.window_days)
        kinds = _PARTS.get(f.reducer.additive, [f.reducer.additive])
        merged = [_merge(kind, f.reducer.top_k, F.when(inside, F.col(name))) for kind, name in zip(kinds, used)]
        out.append(_finish(f, merged).cast(_plain_type(ev, f)).alias(f.name))
    return pieces.join(spans, ["__k", "__span"]).groupBy(F.col("__k").alias(A_KEY), F.col("__at").alias(A_TIME)).agg(*out)


def _per_anchor(ranges: DataFrame, anchors: DataFrame, kinds: dict[str, str], times: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """For each anchor and ``__i``, the merged partial results of the ranges of time that hold the anchor.

    A range has a key ``__k``, a number ``__i``, its ends ``__from`` and ``__until`` (both
    included, but ``__from`` only if ``__tie`` is -1, not 1) and partial results of the given ``kinds``.

    The anchors of a key are numbered by time, which turns each range into numbers from lo
    to hi; ranges between the same anchors merge into one. That is a few spans of anchors,
    and each anchor then merges the spans it lies in, one of each size.
    """
    first, last = (F.lit(x).cast("timestamp_ntz") for x in times)
    merged = [_MERGE[kind](name).alias(name) for name, kind in kinds.items()]
    early = F.col("__from") < first
    seen = ranges.where((F.col("__from") <= last) & (F.col("__until") >= first) & (F.col("__from") <= F.col("__until")))
    # No anchor lies outside the first and last sample time, so ranges that reach further end there.
    seen = materialize(seen.groupBy(
        "__k", "__i", F.when(early, first).otherwise(F.col("__from")).alias("__from"), F.when(early, -1).otherwise(F.col("__tie")).alias("__tie"), F.least("__until", last).alias("__until")
    ).agg(*merged))
    own = anchors.select(F.col(A_KEY).alias("__k"), F.col(A_TIME).alias("__t"), F.lit(0).alias("__tie"), F.lit(1).cast("bigint").alias("__one"))
    ends = F.array(F.struct(F.col("__from").alias("t"), F.col("__tie").alias("tie")), F.struct(F.col("__until").alias("t"), F.lit(1).alias("tie")))
    marks = seen.select("__k", F.explode(ends).alias("__end")).distinct().select("__k", F.col("__end.t").alias("__t"), F.col("__end.tie").alias("__tie"), F.lit(0).cast("bigint").alias("__one"))
    numbered = exclusive_running_sums(own.unionByName(marks), ["__k"], ["__t", "__tie"], ["__one"], ["__number"])
    sizes = _span_sizes(numbered.agg(F.max("__number")).first()[0] or 0)
    mark = numbered.where("__one = 0")
    lo = mark.select("__k", F.col("__t").alias("__from"), "__tie", F.col("__number").alias("__lo"))
    hi = mark.where("__tie = 1").select("__k", F.col("__t").alias("__until"), F.col("__number").alias("__hi"))
    placed = seen.join(lo, ["__k", "__from", "__tie"]).join(hi, ["__k", "__until"]).where("__lo < __hi")
    alike = placed.groupBy("__k", "__i", "__lo", "__hi").agg(*merged)
    spans = alike.select("__k", "__i", F.explode(_spans_between(F.col("__lo"), F.col("__hi"), sizes)).alias("__span"), *kinds).groupBy("__k", "__i", "__span").agg(*merged)
    inside = F.explode(F.array(*[_span(size, F.col("__number")) for size in sizes])).alias("__span")
    found = numbered.where("__one = 1").select("__k", F.col("__t").alias("__at"), inside).join(spans, ["__k", "__span"])
    return found.groupBy("__k", "__at", "__i").agg(*merged)


def _value_ranges(ev: DataFrame, f: Feature, last: dt.datetime) -> DataFrame:
    """For each key and value, the ranges of time in which an anchor sees the value at least once.

    They do not overlap. Occurrences within one stretch as long as the window always share
    a range, so only the first and last of each stretch are put in order.
    """
    held = ev.select(F.col(E_KEY).alias("__k"), F.col(E_TIME).alias("__t"), _masked(f).alias("__v")).where("__v IS NOT NULL")
    if f.window_days is None:
        return held.groupBy("__k", "__v").agg(F.min("__t").alias("__from")).select("__k", "__from", F.lit(last).cast("timestamp_ntz").alias("__until"))
    stretch = F.floor(epoch_micros(F.col("__t")) / (f.window_days * MICROS_PER_DAY)).alias("__stretch")
    stretches = held.groupBy("__k", "__v", stretch).agg(F.min("__t").alias("__from"), F.max("__t").alias("__last"))
    order = Window.partitionBy("__k", "__v").orderBy("__stretch")
    apart = F.col("__from") > days_before(F.lag("__last").over(order), -f.window_days)
    ranges = stretches.withColumn("__apart", F.when(apart, 1).otherwise(0)).withColumn("__range", F.sum("__apart").over(order))
    return ranges.groupBy("__k", "__v", "__range").agg(F.min("__from").alias("__from"), days_before(F.max("__last"), -f.window_days).alias("__until")).drop("__v", "__range")


def range_features(ev: DataFrame, anchors: DataFrame, features: list[Feature], closed: bool, times: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Distinct counts, and features of events known by the sample time, per anchor.

    An event counts for the anchors from its own time, or its arrival if that is later,
    until the window has passed.
    """
    tie = F.lit(-1 if closed else 1)
    scopes = list(dict.fromkeys((f.arrival, f.window_days, f.name if f.reducer.distinct else None) for f in features))
    scope_of = {f.name: scopes.index((f.arrival, f.window_days, f.name if f.reducer.distinct else None)) for f in features}
    kinds: dict[str, str] = {}
    used: dict[str, list[str]] = {}
    tables = []
    for f in features:
        if f.reducer.distinct:
            used[f.name] = [f"__pit_r{len(kinds)}"]
            kinds[used[f.name][0]] = "rows"
            ranges = _value_ranges(ev, f, times[1])
            tables.append(ranges.select("__k", F.lit(scope_of[f.name]).alias("__i"), "__from", tie.alias("__tie"), "__until", F.lit(1).cast("bigint").alias(used[f.name][0])))
    for arrival in dict.fromkeys(f.arrival for f in features if f.arrival is not None):
        comps: dict[tuple, tuple[str, Column]] = {}
        for f in features:
            if f.arrival != arrival:
                continue
            value, names = _masked(f), []
            for kind in _PARTS.get(f.reducer.additive, [f.reducer.additive]):
                one = F.when(value.isNotNull(), 1).otherwise(0).cast("bigint") if kind == "values" else value
                if kind == "rows":
                    one = F.when(F.lit(True) if f.condition is None else F.col(_sql_ref(f.condition[0])) == F.lit(f.condition[1]), 1).otherwise(0).cast("bigint")
                name, _ = comps.setdefault((kind, f.column, f.condition), (f"__pit_r{len(kinds)}", one))
                kinds[name] = kind
                names.append(name)
            used[f.name] = names
        t, known = F.col(E_TIME), as_timestamp(F.col(_sql_ref(arrival)))
        until = lambda w: F.lit(times[1]).cast("timestamp_ntz") if w is None else days_before(t, -w)
        each = F.array(*[F.struct(F.lit(i).alias("i"), until(w).alias("until")) for i, (a, w, _) in enumerate(scopes) if a == arrival])
        rows = ev.where(known.isNotNull()).select(
            F.col(E_KEY).alias("__k"), F.greatest(t, known).alias("__from"), F.when(known > t, -1).otherwise(tie).alias("__tie"), F.explode(each).alias("__e"), *[one.alias(name) for name, one in comps.values()]
        )
        tables.append(rows.select("__k", F.col("__e.i").alias("__i"), "__from", "__tie", F.col("__e.until").alias("__until"), *[name for name, _ in comps.values()]))
    ranges = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    found = _per_anchor(ranges, anchors, kinds, times)
    out = []
    for f in features:
        merged = [F.max(F.when(F.col("__i") == scope_of[f.name], F.col(name))) for name in used[f.name]]
        out.append(_finish(f, merged).cast(_plain_type(ev, f)).alias(f.name))
    return found.groupBy(F.col("__k").alias(A_KEY), F.col("__at").alias(A_TIME)).agg(*out)


def window_quantiles(ev: DataFrame, anchors: DataFrame, features: list[Feature], closed: bool, times: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Exact quantiles of one column over one window, per anchor.

    All values of a key are numbered in order. The number of the value at a wanted rank is
    found digit by digit: each step counts, for every anchor, the values in its window by
    their next digit, among those that share the digits found so far.
    """
    f = features[0]
    held = ev.select(F.col(E_KEY).alias("__k"), F.col(E_TIME).alias("__t"), _masked(f).cast("double").alias("__v")).where("__v IS NOT NULL")
    counts = held.groupBy("__k", "__v", "__t").agg(F.count(F.lit(1)).alias("__n")).withColumn("__one", F.lit(1).cast("bigint"))
    placed = materialize(exclusive_running_sums(counts, ["__k"], ["__v", "__t"], ["__one"], ["__place"]))
    last = placed.agg(F.max("__place")).first()[0] or 0
    until = F.lit(times[1]).cast("timestamp_ntz") if f.window_days is None else days_before(F.col("__t"), -f.window_days)
    probs = [g.reducer.quantile for g in features]
    node = lambda key, found: F.struct(key.alias("key"), found.cast("bigint").alias("found"))

    asked = None
    for shift in reversed(range(0, max(1, last.bit_length()), DIGIT_BITS)):
        place = F.col("__place")
        digit = F.shiftright(place, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
        ranges = placed.select(
            node(F.col("__k"), F.shiftright(place, shift + DIGIT_BITS)).alias("__k"), digit.alias("__i"), F.col("__t").alias("__from"), F.lit(-1 if closed else 1).alias("__tie"), until.alias("__until"), "__n"
        )
        at = anchors.select(node(F.col(A_KEY), F.lit(0)).alias(A_KEY), A_TIME)
        if asked is not None:
            at = asked.select(F.col("__k").alias(A_KEY), F.col("__at").alias(A_TIME)).distinct()
            ranges = ranges.join(at.select(F.col(A_KEY).alias("__k")).distinct(), "__k", "left_semi")
        by_digit = _per_anchor(ranges, at, {"__n": "rows"}, times)
        upto = by_digit.withColumn("__upto", F.sum("__n").over(Window.partitionBy("__k", "__at").orderBy("__i")))
        if asked is None:
            position = lambda q: F.lit(float(q)) * (F.sum("__n") - 1)
            ranks = F.array(*[F.struct(F.lit(i).alias("q"), position(q).alias("position"), r.cast("bigint").alias("rank")) for i, q in enumerate(probs) for r in (F.floor(position(q)), F.ceil(position(q)))])
            asked = by_digit.groupBy("__k", "__at").agg(ranks.alias("__r")).select("__k", "__at", F.explode(F.array_distinct("__r")).alias("__r")).select("__k", "__at", "__r.*").withColumn("left", F.col("rank"))
        hit = (F.col("left") >= F.col("__upto") - F.col("__n")) & (F.col("left") < F.col("__upto"))
        found = F.shiftleft(F.col("__k.found"), DIGIT_BITS) + F.col("__i")
        asked = materialize(asked.join(upto, ["__k", "__at"]).where(hit).select(
            node(F.col("__k.key"), found).alias("__k"), "__at", "q", "position", "rank", (F.col("left") - F.col("__upto") + F.col("__n")).alias("left")
        ))
    values = asked.select(F.col("__k.key").alias("__k"), F.col("__k.found").alias("__place"), "__at", "q", "position", "rank").join(placed.select("__k", "__place", "__v"), ["__k", "__place"])
    out = []
    for i, g in enumerate(features):
        mine = F.col("q") == i
        low, high = F.min_by("__v", F.when(mine, F.col("rank"))), F.max_by("__v", F.when(mine, F.col("rank")))
        position = F.max(F.when(mine, F.col("position")))
        between = (F.ceil(position) - position) * low + (position - F.floor(position)) * high
        out.append(F.when(low == high, low).otherwise(between).alias(g.name))
    return values.groupBy(F.col("__k").alias(A_KEY), F.col("__at").alias(A_TIME)).agg(*out)
