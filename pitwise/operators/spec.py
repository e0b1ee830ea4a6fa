"""Feature specifications: validate a request and expand it into named features.

Two request styles are accepted.

**Stat configs** (``stat_config_features``) are a list of dicts::

    [{"col": "val", "stats": ["sum", "mean"], "is_window": 1},
     {"col": "cnt", "stats": ["sum"], "is_window": 0},
     {"col": "val", "stats": ["sum"], "condition": {"kind": [0, 1]}, "is_window": 1},
     {"col": "val", "stats": ["sum"], "k": 3}]

They expand spec x window x condition value x stat and are named
``{prefix}_[{cat}{value}_][{w}D_]{col}_{stat}[_{k}]``. ``count`` counts rows,
nulls included. With ``k`` the statistics run over the k largest values. Several
condition columns fan out separately; they are never combined with AND.
``is_window`` defaults to windowed when windows are given.

**Aggregate maps** (``aggregate_map_features``) name pandas-style reducers per
column, ``{"val": ["count", "size", "std"]}``, optionally with category columns
whose values each get their own feature. Names are
``{prefix}_{grain}_[{cat}{value}_]{col}_{w}D_{agg}`` with grain ``cust_id`` for
the entity and ``prod_id`` for the entity's own product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column

from pitwise.functions.aggregates import NAMED_REDUCERS, SPEC_STATS, TOPK_ALIASES, TOPK_STATS, Reducer, custom_reducer, top_k_reducer
from pitwise.operators.temporal import Feature

_CONFIG_KEYS = {"col", "stats", "is_window", "condition", "k"}


def validate_stat_configs(configs: Sequence[Mapping[str, Any]], windows: Sequence[int] | None, event_columns: Iterable[str] | None = None) -> None:
    """Reject unknown keys, statistics or columns, and windowed specs without windows."""
    cols = set(event_columns) if event_columns is not None else None
    if not configs:
        raise ValueError("empty feature spec")
    for i, cfg in enumerate(configs):
        unknown = set(cfg) - _CONFIG_KEYS
        if unknown:
            raise ValueError(f"spec {i}: unknown keys {sorted(unknown)}")
        col = cfg.get("col")
        if not col:
            raise ValueError(f"spec {i}: 'col' is required")
        if cols is not None and col not in cols:
            raise ValueError(f"spec {i}: unknown column {col!r}")
        stats = cfg.get("stats")
        if not stats:
            raise ValueError(f"spec {i}: 'stats' is required")
        k = cfg.get("k")
        for s in stats:
            if s in TOPK_ALIASES or (k is not None and s in TOPK_STATS):
                if k is None:
                    raise ValueError(f"spec {i}: top-k statistic {s!r} needs 'k'")
                continue
            if s not in SPEC_STATS:
                raise ValueError(f"spec {i}: unknown statistic {s!r}")
        if k is not None and any(s not in TOPK_STATS and s not in TOPK_ALIASES for s in stats):
            raise ValueError(f"spec {i}: with 'k', stats must be among {TOPK_STATS}")
        cond = cfg.get("condition") or {}
        for ccol, vals in cond.items():
            if cols is not None and ccol not in cols:
                raise ValueError(f"spec {i}: unknown condition column {ccol!r}")
            if not isinstance(vals, (list, tuple)) or not vals:
                raise ValueError(f"spec {i}: condition {ccol!r} needs a non-empty list of values")
        if _is_windowed(cfg, windows) and not windows:
            raise ValueError(f"spec {i}: windowed statistic needs windows")


def _is_windowed(cfg: Mapping[str, Any], windows: Sequence[int] | None) -> bool:
    flag = cfg.get("is_window")
    if flag is None:
        return bool(windows)
    return int(flag) == 1


def _spec_reducer(stat: str, k: int | None) -> Reducer:
    if k is not None or stat in TOPK_ALIASES:
        return top_k_reducer(stat, k)
    return SPEC_STATS[stat]


def stat_config_features(
    configs: Sequence[Mapping[str, Any]],
    windows: Sequence[int] | None,
    *,
    prefix: str = "f",
    event_columns: Iterable[str] | None = None,
    dtype: str | None = None,
) -> list[Feature]:
    """Expand stat configs into features, in spec, window, condition, stat order."""
    validate_stat_configs(configs, windows, event_columns)
    out: list[Feature] = []
    for cfg in configs:
        col, stats, k = cfg["col"], list(cfg["stats"]), cfg.get("k")
        cond = cfg.get("condition") or {}
        scopes = [int(w) for w in windows] if _is_windowed(cfg, windows) else [None]
        for w in scopes:
            wpart = f"{w}D_" if w is not None else ""
            conds: list[tuple[str, Any] | None] = [(c, v) for c, vals in cond.items() for v in vals] or [None]
            for c in conds:
                cpart = f"{c[0]}{c[1]}_" if c is not None else ""
                for s in stats:
                    name = f"{prefix}_{cpart}{wpart}{col}_{s}" + (f"_{k}" if k is not None else "")
                    out.append(Feature(name, col, _spec_reducer(s, k), w, c, dtype=dtype))
    return out


AggSpec = str | tuple[str, Callable[[Column], Column] | Reducer]


def _named_reducer(agg: AggSpec) -> tuple[str, Reducer]:
    if isinstance(agg, tuple):
        name, fn = agg
        return name, fn if isinstance(fn, Reducer) else custom_reducer(fn)
    if agg not in NAMED_REDUCERS:
        raise ValueError(f"unknown reducer {agg!r}; expected one of {sorted(NAMED_REDUCERS)} or (name, function)")
    return agg, NAMED_REDUCERS[agg]


def aggregate_map_features(
    agg_map: Mapping[str, Sequence[AggSpec]],
    windows: Sequence[int],
    *,
    prefix: str = "f",
    grains: Sequence[str] = ("cust_id",),
    categories: Mapping[str, Sequence[Any]] | None = None,
    category_grains: Sequence[str] | None = None,
    dtypes: Mapping[str, str] | None = None,
) -> list[Feature]:
    """Expand an aggregate map over windows, grains and category values.

    ``grains`` lists which plain features to build: ``cust_id`` (entity) and/or
    ``prod_id`` (entity and the sample's product). ``categories`` maps a
    category column to its values (for example from ``category_vocabulary``);
    their features are built for each grain in ``category_grains``. Within a
    window the order is entity, entity-product, entity-product-category,
    entity-category. Custom reducers are ``(name, Column -> Column)`` pairs.
    """
    if not windows:
        raise ValueError("aggregate maps need windows")
    for g in [*grains, *(category_grains or [])]:
        if g not in ("cust_id", "prod_id"):
            raise ValueError(f"unknown grain {g!r}")
    categories = categories or {}
    cat_grains = list(category_grains) if category_grains is not None else (["cust_id"] if categories else [])
    dtypes = dict(dtypes or {})
    out: list[Feature] = []

    def add(grain: str, w: int, cond: tuple[str, Any] | None) -> None:
        cpart = f"{cond[0]}{cond[1]}_" if cond else ""
        for col, aggs in agg_map.items():
            for agg in aggs:
                aname, red = _named_reducer(agg)
                name = f"{prefix}_{grain}_{cpart}{col}_{w}D_{aname}"
                out.append(Feature(name, col, red, int(w), cond, match_product=grain == "prod_id", dtype=dtypes.get(aname)))

    for w in windows:
        for grain in ("cust_id", "prod_id"):
            if grain in grains:
                add(grain, w, None)
        order = [g for g in ("prod_id", "cust_id") if g in cat_grains]
        for grain in order:
            for ccol, vals in categories.items():
                for v in vals:
                    add(grain, w, (ccol, v))
    return out
