"""Point-in-time feature extraction.

For every sample row (entity, time t[, product]) aggregate that entity's events
over trailing windows that end at t. The plan is a range join followed by one
conditional aggregate:

1. Take the distinct anchors ``(key, t[, product])`` from the samples.
2. Prune the events to the time range any anchor can see, and to the columns
   the features read (both reach the parquet scan).
3. Join events to anchors on the key with the widest time bound. When the
   anchors are few enough (a checked count), they are broadcast and the events
   are never shuffled, so a hot entity costs no more than any other. Otherwise
   the join key also carries a time bucket as wide as the widest window: each
   anchor is copied to the buckets it overlaps and a hot entity's events spread
   over many tasks.
4. ``groupBy(anchor).agg(...)`` computes every window x condition x statistic
   at once; each is a masked aggregate (see ``functions.aggregates``).
5. Join the per-anchor features back to the samples. Repeated samples keep one
   row each and samples without matching events get each statistic's empty
   value (0 for counts and sums, null otherwise).

Keys with very many anchors leave this join: each of their events would pair with
every anchor that sees it. Their features are put together from partial results
(``operators.spans``), whose work grows with events + anchors.

The scopes of the three classic extractors are presets of ``Scope``:
closed windows ``[t - w, t]``, half-open windows ``[t - w, t)``, cumulative
``[floor, t]`` and entity lifetime (every event, future included).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.functions.aggregates import Reducer
from pitwise.session import materialize

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Internal column names; chosen so they do not collide with user columns.
A_KEY, A_TIME, A_PROD, A_BUCKET = "__pit_a_key", "__pit_a_time", "__pit_a_prod", "__pit_a_bucket"
E_KEY, E_TIME, E_PROD, E_BUCKET = "__pit_e_key", "__pit_e_time", "__pit_e_prod", "__pit_e_bucket"

DEFAULT_BROADCAST_MAX_ANCHORS = 2_000_000
# Largest estimated size of a broadcast side (anchors, or per-anchor features
# joined back to the samples): anchor count x row width from the schema.
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Keys with more anchors than this make the pairwise range join costly (each
# event pairs with every anchor that sees it); their features are then put
# together from partial results instead.
DEFAULT_SWEEP_MIN_ANCHORS = 64
# Bytes per broadcast row beyond its columns (row header and hash-table slot).
ROW_OVERHEAD_BYTES = 16
# Largest number of events one entity may have in scope for top-k and exact
# quantiles to be computed in a single per-group buffer; above it they take
# the distributed bounded-memory paths.
DEFAULT_MAX_GROUP_VALUES = 1_000_000


@dataclass(frozen=True)
class Roles:
    """Which columns play the key, time and product roles in samples and events."""

    sample_key: str
    sample_time: str
    event_key: str
    event_time: str
    sample_product: str | None = None
    event_product: str | None = None


@dataclass(frozen=True)
class Feature:
    """One output column: a reducer over an event column within a scope.

    ``window_days`` None means unwindowed: the cumulative scope ``[floor, t]``
    (or all history up to t without a floor). ``condition`` is an
    ``(event column, value)`` equality; a null value never matches.
    ``match_product`` requires the event's product to equal the sample's.
    ``arrival`` names the event column that tells when the event became known;
    only events known by the sample's time count then, and a null time never is.
    """

    name: str
    column: str | None
    reducer: Reducer
    window_days: int | None = None
    condition: tuple[str, Any] | None = None
    match_product: bool = False
    dtype: str | None = None
    arrival: str | None = None


def epoch_seconds(c: Column) -> Column:
    return F.timestamp_diff("SECOND", F.expr(EPOCH), c)


def epoch_micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), c)


def _sql_ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def days_before(t: Column, days: int) -> Column:
    """``t`` minus an exact number of days, keeping the time of day."""
    return t - F.make_dt_interval(days=F.lit(int(days)))


def as_timestamp(c: Column) -> Column:
    """Timestamps without zone; dates become midnight."""
    return c.cast("timestamp_ntz")


def _needed_event_columns(features: list[Feature], roles: Roles) -> list[str]:
    cols: list[str] = []
    for f in features:
        for c in (f.column, f.condition[0] if f.condition else None, f.arrival):
            if c is not None and c not in cols:
                cols.append(c)
    return cols


def _validate(samples: DataFrame, events: DataFrame, features: list[Feature], roles: Roles) -> None:
    for c in (roles.sample_key, roles.sample_time):
        if c not in samples.columns:
            raise ValueError(f"sample column {c!r} not found")
    for c in [roles.event_key, roles.event_time, *_needed_event_columns(features, roles)]:
        if c not in events.columns:
            raise ValueError(f"event column {c!r} not found")
    if any(f.match_product for f in features):
        if not roles.sample_product or not roles.event_product:
            raise ValueError("product-matched features need sample_product and event_product")
    names = [f.name for f in features]
    dup = {n for n in names if names.count(n) > 1}
    if dup:
        raise ValueError(f"duplicate feature names: {sorted(dup)}")
    clash = set(names) & set(samples.columns)
    if clash:
        raise ValueError(f"feature names collide with sample columns: {sorted(clash)}")


def _value_bytes(dtype: T.DataType) -> int:
    """Estimated bytes of one value in a broadcast row: fixed widths for
    numbers and times, 32 for text and other variable-width values."""
    if isinstance(dtype, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(dtype, T.ShortType):
        return 2
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    return 32


def _finish(joined: DataFrame, sample_cols: list[str], features: list[Feature]) -> DataFrame:
    out = [F.col(_sql_ref(c)) for c in sample_cols]
    for f in features:
        c = F.col(_sql_ref(f.name))
        if f.reducer.empty is not None:
            c = F.coalesce(c, F.lit(f.reducer.empty))
        if f.dtype:
            c = c.cast(f.dtype)
        out.append(c.alias(f.name))
    return joined.select(*out)


def point_in_time_features(
    samples: DataFrame,
    events: DataFrame,
    features: list[Feature],
    roles: Roles,
    *,
    closed: bool = True,
    history_start: dt.datetime | None = None,
    floor_days: int | None = None,
    broadcast_max_anchors: int = DEFAULT_BROADCAST_MAX_ANCHORS,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
    bucket_days: int | None = None,
    max_group_values: int = DEFAULT_MAX_GROUP_VALUES,
    plan: str = "auto",
    sweep_min_anchors: int = DEFAULT_SWEEP_MIN_ANCHORS,
) -> DataFrame:
    """Attach point-in-time features to every sample row.

    ``floor_days`` sets the floor to the earliest sample time minus that many
    days (computed in the same small job that bounds the scan), as an
    alternative to a fixed ``history_start``.

    ``closed`` picks the upper bound ``ts <= t`` (True) or ``ts < t`` (False).
    ``history_start`` is the floor of the cumulative scope and prunes every
    event before it. Windowed features also need ``ts >= t - w days``.
    Anchors up to ``broadcast_max_anchors`` (an approximate distinct count)
    whose estimated size is within ``broadcast_max_bytes`` are broadcast; above
    it the join is shuffled on ``(key, time bucket)`` with buckets of
    ``bucket_days`` (default: the widest window). The per-anchor features are
    broadcast back to the samples only if they, too, fit the byte budget;
    otherwise that join is shuffled on the anchor.

    ``plan`` is ``"join"`` (the range join above), ``"sweep"`` (merged spans of
    events, for counts, sums, means, extremes, deviations and top-k statistics without product
    matching or arrival times) or ``"auto"``: the join, but for keys with more than
    ``sweep_min_anchors`` anchors partial results (``operators.spans``) if every feature
    allows it, since the join's work grows with events x anchors per key and theirs with
    events + anchors. Both ways give the same values and types; sums of doubles may
    differ in the last digits, as they do between two runs of one plan.
    """
    from pitwise.operators import spans

    if not features:
        raise ValueError("no features requested")
    _validate(samples, events, features, roles)
    sample_cols = samples.columns
    windows = [f.window_days for f in features]
    all_windowed = all(w is not None for w in windows)
    max_window = max((w for w in windows if w is not None), default=None)
    carry_product = any(f.match_product for f in features)
    by_product = all(f.match_product for f in features)

    s_key = F.col(_sql_ref(roles.sample_key))
    s_time = as_timestamp(F.col(_sql_ref(roles.sample_time)))
    s_prod = F.col(_sql_ref(roles.sample_product)) if carry_product else None

    anchor_cols = [s_key.alias(A_KEY), s_time.alias(A_TIME)] + ([s_prod.alias(A_PROD)] if carry_product else [])
    anchors = samples.select(*anchor_cols).where(F.col(A_KEY).isNotNull() & F.col(A_TIME).isNotNull())
    if by_product:
        anchors = anchors.where(F.col(A_PROD).isNotNull())
    anchors = anchors.distinct()

    # One small job over the samples: the time range they cover and how many
    # anchors there are, to bound the event scan and to choose the join.
    stats = samples.agg(
        F.min(s_time).alias("lo"),
        F.max(s_time).alias("hi"),
        F.approx_count_distinct(F.struct(*[c for c in (s_key, s_time, s_prod) if c is not None])).alias("n"),
        F.approx_count_distinct(s_time).alias("times"),
    ).first()
    min_t, max_t, n_anchors = stats["lo"], stats["hi"], stats["n"] or 0
    anchor_bytes = ROW_OVERHEAD_BYTES + sum(_value_bytes(f.dataType) for f in anchors.schema.fields)
    feature_bytes = anchor_bytes + 8 * len(features)
    broadcast = n_anchors <= broadcast_max_anchors and n_anchors * anchor_bytes <= broadcast_max_bytes
    broadcast_back = broadcast and n_anchors * feature_bytes <= broadcast_max_bytes
    if floor_days is not None and min_t is not None:
        history_start = min_t - dt.timedelta(days=int(floor_days))

    e_cols = [F.col(_sql_ref(roles.event_key)).alias(E_KEY), as_timestamp(F.col(_sql_ref(roles.event_time))).alias(E_TIME)]
    if carry_product:
        e_cols.append(F.col(_sql_ref(roles.event_product)).alias(E_PROD))
    e_cols += [F.col(_sql_ref(c)) for c in _needed_event_columns(features, roles)]
    ev = events.select(*e_cols).where(F.col(E_KEY).isNotNull() & F.col(E_TIME).isNotNull())
    if by_product:
        ev = ev.where(F.col(E_PROD).isNotNull())

    lower_literal: dt.datetime | None = history_start
    if min_t is not None:
        ev = ev.where(F.col(E_TIME) <= F.lit(max_t).cast("timestamp_ntz"))
        if all_windowed:
            edge = min_t - dt.timedelta(days=max_window)
            lower_literal = edge if history_start is None else max(edge, history_start)
    if lower_literal is not None:
        ev = ev.where(F.col(E_TIME) >= F.lit(lower_literal).cast("timestamp_ntz"))

    t, ts = F.col(A_TIME), F.col(E_TIME)
    cond = F.col(E_KEY) == F.col(A_KEY)
    if by_product:
        cond = cond & (F.col(E_PROD) == F.col(A_PROD))
    cond = cond & ((ts <= t) if closed else (ts < t))
    if all_windowed:
        cond = cond & (ts >= days_before(t, max_window))

    if plan not in ("auto", "join", "sweep"):
        raise ValueError(f"unknown plan {plan!r}; expected auto, join or sweep")
    if plan == "sweep" and (carry_product or not all(f.reducer.additive and f.arrival is None for f in features)):
        raise ValueError("the sweep plan takes only count, size, sum, mean, min, max, std, var and top-k features without product matching or arrival times")
    back = (s_key == F.col(A_KEY)) & (s_time == F.col(A_TIME))
    if plan == "sweep":
        per_anchor = spans.span_features(ev, anchors, features, closed)
        right = F.broadcast(per_anchor) if broadcast_back else per_anchor
        return _finish(samples.join(right, back, "left"), sample_cols, features)
    # No key has more anchors than there are distinct sample times (or anchors);
    # only when that bound, with room for the estimate's error, is above the
    # threshold are busy keys looked for.
    from_busy = None
    anchor_bound = 1.1 * min(n_anchors, stats["times"] or 0)
    if plan == "auto" and anchor_bound > sweep_min_anchors and all(spans.mergeable(f) and _same_in_any_order(f, ev.schema) for f in features):
        busy = materialize(anchors.groupBy(A_KEY).count().where(F.col("count") > sweep_min_anchors).select(F.col(A_KEY).alias("__pit_busy")))
        n_busy = busy.count()
        if n_busy:
            small = n_busy * anchor_bytes <= broadcast_max_bytes
            among = lambda rows, key, how: rows.join(F.broadcast(busy) if small else busy, F.col(key) == F.col("__pit_busy"), how)
            from_busy = spans.busy_features(among(ev, E_KEY, "left_semi"), among(anchors, A_KEY, "left_semi"), features, closed, (min_t, max_t))
            ev, anchors = among(ev, E_KEY, "left_anti"), among(anchors, A_KEY, "left_anti")

    if broadcast:
        pairs = ev.join(F.broadcast(anchors), cond, "inner")
    elif all_windowed or lower_literal is not None:
        width = int(bucket_days or max_window or 30) * SECONDS_PER_DAY
        lower = days_before(t, max_window) if all_windowed else F.lit(lower_literal).cast("timestamp_ntz")
        bucketed = anchors.withColumn(
            A_BUCKET,
            F.explode(F.sequence(F.floor(epoch_seconds(lower) / width), F.floor(epoch_seconds(t) / width))),
        )
        ev_b = ev.withColumn(E_BUCKET, F.floor(epoch_seconds(ts) / width))
        pairs = ev_b.join(bucketed, cond & (F.col(E_BUCKET) == F.col(A_BUCKET)), "inner")
    else:
        pairs = ev.join(anchors, cond, "inner")

    def mask_of(f: Feature) -> Column:
        mask = F.lit(True)
        if f.window_days is not None and not (all_windowed and f.window_days == max_window):
            mask = mask & (ts >= days_before(t, f.window_days))
        if f.condition is not None:
            mask = mask & (F.col(_sql_ref(f.condition[0])) == F.lit(f.condition[1]))
        if f.match_product and not by_product:
            mask = mask & (F.col(E_PROD) == F.col(A_PROD))
        if f.arrival is not None:
            mask = mask & (as_timestamp(F.col(_sql_ref(f.arrival))) <= t)
        return mask

    def value_of(f: Feature) -> Column:
        return F.col(_sql_ref(f.column)) if f.column else F.lit(1)

    group_cols = [A_KEY, A_TIME] + ([A_PROD] if carry_product else [])
    per_anchor = _aggregate_groups(pairs, group_cols, features, mask_of, value_of, _largest_group(ev, E_KEY, features) <= max_group_values)

    if from_busy is not None:
        per_anchor = per_anchor.select(from_busy.columns).unionByName(from_busy)

    if by_product:
        back = back & (s_prod == F.col(A_PROD))
    elif carry_product:
        back = back & s_prod.eqNullSafe(F.col(A_PROD))
    right = F.broadcast(per_anchor) if broadcast_back else per_anchor
    return _finish(samples.join(right, back, "left"), sample_cols, features)


def _same_in_any_order(f: Feature, events: T.StructType) -> bool:
    """Whether merged partial results equal the feature's plain aggregate, up to the rounding of double sums."""
    return f.reducer.additive != "mean" or not isinstance(events[f.column].dataType, T.DecimalType)


def _largest_group(ev: DataFrame, key: str, features: list[Feature]) -> int:
    """Events of the busiest entity in scope, measured only when a feature keeps
    values per group (top-k, exact quantiles); 0 otherwise."""
    if not any(f.reducer.top_k or f.reducer.quantile is not None for f in features):
        return 0
    return ev.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def _aggregate_groups(rows: DataFrame, group_cols: list[str], features: list[Feature], mask_of, value_of, groups_small: bool = False) -> DataFrame:
    """All features per group in one aggregate when every group is known to be
    small; otherwise top-k and exact quantile reducers take bounded-memory
    branches joined on the group."""
    from pitwise.operators.stats import grouped_exact_quantiles

    ranked = [] if groups_small else [f for f in features if f.reducer.top_k]
    quant = [] if groups_small else [f for f in features if f.reducer.quantile is not None]
    plain = [f for f in features if f not in ranked and f not in quant]
    aggs = [f.reducer.build(value_of(f), mask_of(f)).alias(f.name) for f in plain] or [F.count(F.lit(1)).alias("__pit_rows")]
    out = rows.groupBy(*group_cols).agg(*aggs)
    if ranked:
        tops = _bounded_top_values(rows, group_cols, [F.when(mask_of(f), value_of(f)) for f in ranked], [f.reducer.top_k for f in ranked])
        tops = tops.select(*group_cols, *[f.reducer.finish(F.col(f"__top{i}")).alias(f.name) for i, f in enumerate(ranked)])
        out = out.join(tops, group_cols, "left")
    if quant:
        vals = F.array(*[F.struct(F.lit(i).alias("i"), F.when(mask_of(f), value_of(f)).cast("double").alias("v")) for i, f in enumerate(quant)])
        long = rows.select(*group_cols, F.explode(vals).alias("__e")).select(*group_cols, F.col("__e.i").alias("__idx"), F.col("__e.v").alias("__v"))
        qs = grouped_exact_quantiles(long.where(F.col("__v").isNotNull()), group_cols, [f.reducer.quantile for f in quant])
        wide = qs.groupBy(*group_cols).agg(*[F.max(F.when(F.col("__idx") == i, F.col("__q"))).alias(f.name) for i, f in enumerate(quant)])
        out = out.join(wide, group_cols, "left")
    return out


def _bounded_top_values(pairs: DataFrame, group_cols: list[str], values: list[Column], ks: list[int]) -> DataFrame:
    """Per group, the k largest non-null values of each value column (largest first, NaN above all).

    Values keep their type.

    Each task keeps only the k largest values per group and column over its
    whole partition (pandas inside ``mapInPandas``), so what crosses the
    shuffle and what the merge holds is at most k values per group, column and
    partition, however many events a group has.
    """
    import pandas as pd

    names = [f"__v{i}" for i in range(len(values))]
    slim = pairs.select(*group_cols, *[v.alias(n) for v, n in zip(values, names)])
    types = {f.name: f.dataType.simpleString() for f in slim.schema.fields}
    schema = ", ".join([f"`{c}` {types[c]}" for c in group_cols] + [f"{n} array<{types[n]}>" for n in names])
    # pandas turns whole numbers beside a null into floating point, so nulls are filled and flagged.
    low = {n: F.lit(0).cast(types[n]) for n in names}
    slim = slim.select(*group_cols, *[F.coalesce(n, low[n]).alias(n) for n in names], *[F.col(n).isNotNull().alias(f"{n}_set") for n in names])
    keys = list(group_cols)

    def top(part, n, k):
        ordered = part.sort_values(n, ascending=False, kind="stable", na_position="first")
        return ordered.groupby(keys, sort=False, dropna=False).head(k)

    def keep_top(batches):
        kept = {n: [] for n in names}
        for pdf in batches:
            for n, k in zip(names, ks):
                part = pdf.loc[pdf[f"{n}_set"], [*keys, n]]
                if len(part):
                    kept[n].append(top(part, n, k))
            for n, k in zip(names, ks):
                if len(kept[n]) > 8:
                    kept[n] = [top(pd.concat(kept[n]), n, k)]
        for n, k in zip(names, ks):
            if not kept[n]:
                continue
            best = top(pd.concat(kept[n]), n, k)
            lists = best.groupby(keys, sort=False, dropna=False)[n].agg(list).reset_index()
            yield lists.assign(**{other: None for other in names if other != n})[[*keys, *names]]

    partial = slim.mapInPandas(keep_top, schema)

    def lists(n):
        values = F.flatten(F.collect_list(n))
        # A null in a list is a NaN that pandas handed over.
        return F.transform(values, lambda x: F.coalesce(x, F.lit("NaN").cast(types[n]))) if types[n] in ("float", "double") else values

    merged = partial.groupBy(*group_cols).agg(
        *[
            F.slice(F.sort_array(lists(names[i]), asc=False), 1, k).alias(f"__top{i}")
            for i, k in enumerate(ks)
        ]
    )
    return merged


def entity_lifetime_features(samples: DataFrame, events: DataFrame, features: list[Feature], roles: Roles) -> DataFrame:
    """Whole-history aggregates per entity, future events included, on every sample.

    A plain ``groupBy(key)`` with partial aggregation, then a left join back.
    Windows are ignored; conditions apply.
    """
    _validate(samples, events, features, roles)
    ev = events.where(F.col(_sql_ref(roles.event_key)).isNotNull()).withColumn(A_KEY, F.col(_sql_ref(roles.event_key)))

    def mask_of(f: Feature) -> Column:
        if f.condition is None:
            return F.lit(True)
        return F.col(_sql_ref(f.condition[0])) == F.lit(f.condition[1])

    def value_of(f: Feature) -> Column:
        return F.col(_sql_ref(f.column)) if f.column else F.lit(1)

    per_key = _aggregate_groups(ev, [A_KEY], features, mask_of, value_of, _largest_group(ev, A_KEY, features) <= DEFAULT_MAX_GROUP_VALUES)
    joined = samples.join(per_key, F.col(_sql_ref(roles.sample_key)) == F.col(A_KEY), "left")
    return _finish(joined, samples.columns, features)


# --- every event is its own sample -------------------------------------------------

_TRAILING_STATS = ("count", "sum", "mean", "min", "max")


def trailing_window_on_events(
    events: DataFrame,
    key: str,
    time: str,
    window_days: int,
    stats: dict[str, tuple[str | None, str]],
    *,
    closed: bool = True,
    bucket_days: int | None = None,
) -> DataFrame:
    """Add trailing-window aggregates to every event row (each event is a sample).

    ``stats`` maps an output name to ``(value column, stat)`` with stat one of
    count (rows, nulls included), sum (0 when empty), mean, min or max.

    Events are first reduced to one row per ``(key, time)``, so tied and
    repeated events cost one row. The range frame then runs per
    ``(key, time bucket)``: each bucket also receives, as read-only context, the
    last ``window_days`` of the previous bucket, so a hot key is split into
    bounded tasks and no task ever holds a whole key. Results join back to the
    events on ``(key, time)``.
    """
    for name, (col, stat) in stats.items():
        if stat not in _TRAILING_STATS:
            raise ValueError(f"unsupported trailing statistic {stat!r} for {name!r}")
        if stat != "count" and col is None:
            raise ValueError(f"{name!r}: {stat} needs a value column")
    width_days = int(bucket_days or max(4 * window_days, 28))
    if width_days < window_days:
        raise ValueError("bucket_days must be at least the window")
    k, t = F.col(_sql_ref(key)), as_timestamp(F.col(_sql_ref(time)))
    value_cols = sorted({c for c, _ in stats.values() if c})
    parts = [F.count(F.lit(1)).alias("__n")]
    for c in value_cols:
        parts += [
            F.count(F.col(_sql_ref(c))).alias(f"__nn_{c}"),
            F.sum(F.col(_sql_ref(c))).alias(f"__s_{c}"),
            F.min(F.col(_sql_ref(c))).alias(f"__mn_{c}"),
            F.max(F.col(_sql_ref(c))).alias(f"__mx_{c}"),
        ]
    per_instant = events.where(k.isNotNull() & t.isNotNull()).groupBy(k.alias(A_KEY), t.alias(A_TIME)).agg(*parts)

    width_s = width_days * SECONDS_PER_DAY
    bucket = F.floor(epoch_seconds(F.col(A_TIME)) / width_s)
    next_start_s = (bucket + 1) * width_s
    in_halo = epoch_seconds(F.col(A_TIME)) >= next_start_s - window_days * SECONDS_PER_DAY
    copies = F.when(
        in_halo,
        F.array(
            F.struct(bucket.alias("b"), F.lit(False).alias("halo")),
            F.struct((bucket + 1).alias("b"), F.lit(True).alias("halo")),
        ),
    ).otherwise(F.array(F.struct(bucket.alias("b"), F.lit(False).alias("halo"))))
    spread = per_instant.withColumn("__copy", F.explode(copies)).select(
        "*", F.col("__copy.b").alias(A_BUCKET), F.col("__copy.halo").alias("__halo")
    ).drop("__copy")

    upper = 0 if closed else -1
    frame = (
        Window.partitionBy(A_KEY, A_BUCKET)
        .orderBy(epoch_micros(F.col(A_TIME)))
        .rangeBetween(-window_days * MICROS_PER_DAY, upper)
    )
    outs = []
    for name, (col, stat) in stats.items():
        if stat == "count":
            expr = F.coalesce(F.sum("__n").over(frame), F.lit(0))
        elif stat == "sum":
            expr = F.coalesce(F.sum(f"__s_{col}").over(frame), F.lit(0))
        elif stat == "mean":
            expr = F.try_divide(F.sum(f"__s_{col}").over(frame), F.sum(f"__nn_{col}").over(frame))
        elif stat == "min":
            expr = F.min(f"__mn_{col}").over(frame)
        else:
            expr = F.max(f"__mx_{col}").over(frame)
        outs.append(expr.alias(name))
    windowed = spread.select(A_KEY, A_TIME, "__halo", *outs).where(~F.col("__halo")).drop("__halo")
    joined = events.join(windowed, (k == F.col(A_KEY)) & (t == F.col(A_TIME)), "left")
    cols = [F.col(_sql_ref(c)) for c in events.columns]
    for name, (_, stat) in stats.items():
        c = F.col(_sql_ref(name))
        if stat in ("count", "sum"):
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias(name))
    return joined.select(*cols)


def history_floor(samples: DataFrame, events: DataFrame, sample_time: str, event_time: str, max_window_days: int) -> DataFrame:
    """Events any sample can see: ``ts >= min(sample time) - max window``.

    The floor is computed by one small aggregate over the samples and applied
    as a literal, so it reaches the scan as a pushed filter.
    """
    lo = samples.agg(F.min(as_timestamp(F.col(_sql_ref(sample_time))))).first()[0]
    if lo is None:
        return events.limit(0)
    floor = lo - dt.timedelta(days=int(max_window_days))
    return events.where(as_timestamp(F.col(_sql_ref(event_time))) >= F.lit(floor).cast("timestamp_ntz"))
