"""The plan of merged spans of the point-in-time engine against the range-join
plan: same features for closed and half-open windows, cumulative scopes,
conditions, null values, repeated samples and repeated event times."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwise.functions.aggregates import NAMED_REDUCERS, SPEC_STATS, quantile, top_k_reducer
from pitwise.operators import temporal as TP
from pitwise.operators.spec import stat_config_features
from pitwise.plans import customer as C

from .conftest import _norm, rows_of, same_value


def _same(a, b) -> None:
    assert a.columns == b.columns
    assert a.dtypes == b.dtypes
    x, y = rows_of(a.toPandas()), rows_of(b.toPandas())
    assert len(x) == len(y)
    for p, q in zip(x, y):
        assert all(same_value(u, v) for u, v in zip(p, q)), (p, q)


def _named(windows):
    out = []
    for w in windows:
        for stat in ("count", "size", "sum", "mean", "min", "max"):
            out.append(TP.Feature(f"val_{stat}_{w}", "val", NAMED_REDUCERS[stat], window_days=w))
        out.append(TP.Feature(f"cnt_sum_kind1_{w}", "cnt", SPEC_STATS["sum"], window_days=w, condition=("kind", 1)))
    return out


@pytest.mark.parametrize("closed", [True, False])
def test_sweep_equals_join_on_odd_rows(spark, odd, closed):
    samples, events = C._inputs(spark, odd)
    feats = stat_config_features(C.EVENT_WINDOW_SPEC, C.EVENT_WINDOWS, dtype="double") + _named([7, 30])
    a = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=closed, floor_days=180, plan="join")
    b = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=closed, floor_days=180, plan="sweep")
    _same(a, b)


def test_sweep_equals_join_without_floor(spark, sf01):
    samples, events = C._inputs(spark, sf01)
    feats = [TP.Feature("n_all", None, SPEC_STATS["count"]), TP.Feature("val_sum_all", "val", SPEC_STATS["sum"])] + _named([30])
    a = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=True, plan="join")
    b = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=True, plan="sweep")
    _same(a, b)


def test_auto_takes_sweep_for_many_anchors_per_key(spark, sf01, capsys):
    samples, events = C._inputs(spark, sf01)
    feats = [TP.Feature(f"n_{w}", None, SPEC_STATS["count"], window_days=w) for w in (7, 90)]
    feats.append(TP.Feature("values_30", "val", NAMED_REDUCERS["count"], window_days=30))
    a = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=True, floor_days=180, plan="join")
    b = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=True, floor_days=180, sweep_min_anchors=0)
    c = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=True, floor_days=180)
    b.explain()
    assert "__pit_c0" in capsys.readouterr().out
    c.explain()
    assert "__pit_c0" not in capsys.readouterr().out
    assert a.dtypes == b.dtypes
    _same(a, b)


@pytest.mark.parametrize("times", [2, 500])
@pytest.mark.parametrize(
    "kind, values, total",
    [
        ("double", ["1e-13", "1e-13"], 2e-13),
        ("double", ["NaN", "NaN"], math.nan),
        ("double", ["1e27", "1e27"], 2e27),
        ("decimal(18,2)", ["0.10", "0.20"], Decimal("0.30")),
    ],
)
def test_sums_do_not_depend_on_the_number_of_sample_times(spark, times, kind, values, total):
    events = spark.createDataFrame([(1, v) for v in values], "k int, v string").selectExpr(
        "k", "TIMESTAMP_NTZ'2020-01-01 00:00:00' AS t", f"CAST(v AS {kind}) AS v"
    )
    samples = spark.range(times).selectExpr("1 AS k", "TIMESTAMP_NTZ'2020-01-02 00:00:00' + make_dt_interval(0, 0, CAST(id AS int)) AS t")
    feats = [TP.Feature("s", "v", SPEC_STATS["sum"], window_days=30)]
    found = TP.point_in_time_features(samples, events, feats, TP.Roles("k", "t", "k", "t"))
    assert dict(found.dtypes)["s"] == ("decimal(28,2)" if "decimal" in kind else "double")
    sums = [r["s"] for r in found.collect()]
    assert len(sums) == times and all(x == total or (x != x and total != total) for x in sums)


@pytest.mark.parametrize("max_group_values", [0, 1_000_000])
def test_top_values_keep_their_type_at_any_group_size(spark, max_group_values):
    """2**53 + 1 has no double; NaN counts as the largest value."""
    big = 2**53 + 1
    events = spark.createDataFrame([(1, big, 1.0), (1, big + 2, float("nan")), (1, 5, 2.0), (1, None, None)], "k int, v long, x double")
    events = events.selectExpr("*", "TIMESTAMP_NTZ'2020-01-01 00:00:00' AS t")
    samples = events.select("k", "t").distinct()
    feats = [TP.Feature("v", "v", top_k_reducer("min", 2)), TP.Feature("x", "x", top_k_reducer("min", 2))]
    found = TP.point_in_time_features(samples, events, feats, TP.Roles("k", "t", "k", "t"), max_group_values=max_group_values)
    assert dict(found.dtypes)["v"] == "bigint"
    assert found.select("v", "x").collect() == [(big, 2.0)]


def test_sweep_rejects_other_reducers(spark, odd):
    samples, events = C._inputs(spark, odd)
    feats = [TP.Feature("val_median_30", "val", SPEC_STATS["median"], window_days=30)]
    with pytest.raises(ValueError, match="sweep"):
        TP.point_in_time_features(samples, events, feats, C.ROLES, plan="sweep")


@pytest.mark.parametrize("closed", [True, False])
def test_one_busy_key_equals_a_loop(spark, closed):
    """Made-up events every few hours and a sample every hour, all of one key."""
    events = spark.range(3000).selectExpr("7 AS k", "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_dt_interval(0, CAST(id * 5 % 9000 AS int)) AS t", "CAST(id % 101 AS double) AS v")
    samples = spark.range(2000).selectExpr("7 AS k", "TIMESTAMP_NTZ'2020-03-01 00:00:00' + make_dt_interval(0, CAST(id * 4 AS int)) AS t")
    feats = [TP.Feature(f"{stat}_{w}", "v", SPEC_STATS[stat], window_days=w) for w in (1, 90, None) for stat in ("count", "sum", "mean", "min", "max")]
    found = TP.point_in_time_features(samples, events, feats, TP.Roles("k", "t", "k", "t"), closed=closed, plan="sweep").orderBy("t").toPandas()
    rows = events.toPandas()
    t, v = rows["t"].to_numpy(), rows["v"].to_numpy()
    for r in found.iloc[::97].to_dict("records"):
        end = r["t"].to_datetime64()
        for w in (1, 90, None):
            inside = ((t <= end) if closed else (t < end)) & (True if w is None else t >= end - np.timedelta64(w, "D"))
            x = v[inside]
            expected = (len(x), x.sum(), x.mean(), x.min(), x.max()) if len(x) else (0, 0, None, None, None)
            assert all(same_value(_norm(r[f"{stat}_{w}"]), e) for stat, e in zip(("count", "sum", "mean", "min", "max"), expected)), (end, w)


@pytest.mark.parametrize("stat", ["mean", "min", "sum"])
def test_top_values_of_a_busy_key_come_from_merged_spans(spark, capsys, stat):
    """Made-up events with nulls, NaN and repeated times; one key has 200 sample times, others one."""
    events = spark.range(3000).selectExpr(
        "IF(id % 10 < 7, 0, id % 10) AS k", "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_dt_interval(0, CAST(id * 5 % 1500 AS int)) AS t",
        "IF(id % 6 = 0, NULL, IF(id = 1501, double('NaN'), CAST(id * 37 % 1009 AS double))) AS v",
    )
    samples = spark.range(205).selectExpr("IF(id < 200, 0, id - 195) AS k", "TIMESTAMP_NTZ'2019-12-31 00:00:00' + make_dt_interval(0, CAST(id * 9 AS int)) AS t")
    feats = [TP.Feature(f"top_{w}", "v", top_k_reducer(stat, 3), window_days=w) for w in (1, 30)]
    feats.append(TP.Feature("two", "v", top_k_reducer(stat, 2), window_days=1))
    roles = TP.Roles("k", "t", "k", "t")
    found = TP.point_in_time_features(samples, events, feats, roles)
    found.explain()
    assert "__pit_c0" in capsys.readouterr().out
    _same(found, TP.point_in_time_features(samples, events, feats, roles, plan="join"))


def _busy_key(spark):
    """Made-up events and samples: key 0 has 200 sample times, others one. Values repeat, and some are null or NaN."""
    events = spark.range(3000).selectExpr(
        "IF(id % 10 < 7, 0, id % 10) AS k", "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_dt_interval(0, CAST(id * 5 % 1500 AS int)) AS t",
        "IF(id % 6 = 0, NULL, IF(id = 1501, double('NaN'), CAST(id * 37 % 109 AS double) / 7)) AS v", "id % 3 AS kind", "id % 11 AS late",
    ).selectExpr("*", "IF(late = 0, NULL, t + make_dt_interval(0, CAST(late * 7 - 10 AS int))) AS known")
    samples = spark.range(205).selectExpr("IF(id < 200, 0, id - 195) AS k", "TIMESTAMP_NTZ'2019-12-31 00:00:00' + make_dt_interval(0, CAST(id * 9 AS int)) AS t")
    return samples, events


def _same_as_join(spark, features, closed):
    samples, events = _busy_key(spark)
    roles = TP.Roles("k", "t", "k", "t")
    found = TP.point_in_time_features(samples, events, features, roles, closed=closed)
    _same(found, TP.point_in_time_features(samples, events, features, roles, closed=closed, plan="join"))
    return found


@pytest.mark.parametrize("closed", [True, False])
def test_events_known_by_the_sample_time_of_a_busy_key(spark, capsys, closed):
    stats = ("size", "count", "sum", "mean", "min", "max")
    feats = [TP.Feature(f"{s}_{w}_{c}", "v", NAMED_REDUCERS[s], w, c and ("kind", c), arrival="known") for s in stats for w in (1, 30, None) for c in (None, 1)]
    found = _same_as_join(spark, [*feats, TP.Feature("all", "v", NAMED_REDUCERS["sum"], 30)], closed)
    found.explain()
    assert "__pit_r0" in capsys.readouterr().out


@pytest.mark.parametrize("closed", [True, False])
def test_deviations_and_distinct_values_of_a_busy_key(spark, capsys, closed):
    feats = [TP.Feature(f"{s}_{w}_{c}", "v", NAMED_REDUCERS[s], w, c and ("kind", c)) for s in ("std", "var", "nunique") for w in (1, 30, None) for c in (None, 1)]
    _same_as_join(spark, feats, closed).explain()
    assert "__pit_r0" in capsys.readouterr().out


def test_median_of_a_busy_key(spark, capsys):
    _same_as_join(spark, [TP.Feature("median", "v", SPEC_STATS["median"], 1)], True).explain()
    assert "__place" in capsys.readouterr().out


def test_quartiles_of_a_busy_key(spark, capsys):
    _same_as_join(spark, [TP.Feature(f"q{q}", "v", quantile(q / 100), 30, ("kind", 1)) for q in (25, 75)], False).explain()
    assert "__place" in capsys.readouterr().out
