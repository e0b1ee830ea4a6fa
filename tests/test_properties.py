"""Jobs whose output is not fixed row by row, checked by exact properties,
and the point-in-time engine checked on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwise.functions import aggregates as A
from pitwise.operators import temporal as TP
from pitwise.operators.spec import stat_config_features, validate_stat_configs
from pitwise.plans import churn as CH
from pitwise.plans import customer as C

from .conftest import duck


def test_sort_positions_follow_the_order(spark, odd):
    out = C.sort_by_entity_time(spark, odd).toPandas()
    n = len(out)
    assert sorted(out["pos"]) == list(range(1, n + 1))
    ordered = out.sort_values("pos")
    keys = list(zip(ordered["cust_id"].isna(), ordered["cust_id"].fillna(""), ordered["data_date"]))
    assert keys == sorted(keys)


def test_approx_quantiles_are_within_one_percent_of_rank(spark, odd):
    got = C.approx_event_quantiles(spark, odd).toPandas().set_index("cust_id")
    ev = duck(odd, "SELECT cust_id, val FROM cust_events WHERE cust_id IS NOT NULL")
    for cust, g in ev.groupby("cust_id"):
        vals = np.sort(g["val"].dropna().to_numpy())
        row = got.loc[cust]
        assert row["n_values"] == len(vals)
        if len(vals) == 0:
            assert row[["val_p25", "val_p50", "val_p75"]].isna().all()
            continue
        for q, col in ((0.25, "val_p25"), (0.5, "val_p50"), (0.75, "val_p75")):
            v = row[col]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_one_hot_columns_cover_each_value_once(spark, odd):
    out = CH.one_hot_encode(spark, odd)
    raw = CH.churn(spark, odd).toPandas()
    got = out.toPandas()
    for c in CH.ENCODED:
        cols = [k for k in got.columns if k.startswith(f"{c}_")]
        assert sorted(k[len(c) + 1 :] for k in cols) == sorted(raw[c].dropna().unique())
        assert (got[cols].sum(axis=1) == raw[c].notna().astype(int)).all()
        assert c not in got.columns
    assert len(got) == len(raw)


# --- hand-built window boundary case ------------------------------------------


def _boundary_tables(spark):
    samples = spark.createDataFrame(
        [("u1", dt.datetime(2024, 1, 10)), ("u2", dt.datetime(2024, 1, 10))], "key string, t timestamp_ntz"
    )
    rows = [
        (dt.datetime(2024, 1, 1), 0, 1.0),
        (dt.datetime(2024, 1, 3), 0, 2.0),
        (dt.datetime(2024, 1, 5), 1, None),
        (dt.datetime(2024, 1, 7), 1, 4.0),
        (dt.datetime(2024, 1, 10), 0, 8.0),
        (dt.datetime(2024, 1, 12), 1, 16.0),
    ]
    events = spark.createDataFrame([("u1", *r) for r in rows], "key string, ts timestamp_ntz, kind bigint, val double")
    return samples, events


ROLES = TP.Roles("key", "t", "key", "ts")
SPEC = [
    {"col": "val", "stats": ["count", "sum", "mean"]},
    {"col": "val", "stats": ["sum"], "k": 2},
    {"col": "val", "stats": ["sum", "mean"], "condition": {"kind": [0, 1]}},
]


def _by_key(df):
    return {r["key"]: r.asDict() for r in df.collect()}


def test_closed_window_edges(spark):
    samples, events = _boundary_tables(spark)
    out = _by_key(TP.point_in_time_features(samples, events, stat_config_features(SPEC, [7]), ROLES, closed=True))
    u1 = out["u1"]
    assert (u1["f_7D_val_count"], u1["f_7D_val_sum"], u1["f_7D_val_sum_2"]) == (4, 14.0, 12.0)
    assert (u1["f_kind0_7D_val_sum"], u1["f_kind0_7D_val_mean"]) == (10.0, 5.0)
    assert (u1["f_kind1_7D_val_sum"], u1["f_kind1_7D_val_mean"]) == (4.0, 4.0)
    u2 = out["u2"]
    assert (u2["f_7D_val_count"], u2["f_7D_val_sum"], u2["f_7D_val_mean"], u2["f_7D_val_sum_2"]) == (0, 0.0, None, 0.0)


def test_half_open_cumulative_and_lifetime_scopes(spark):
    samples, events = _boundary_tables(spark)
    feats = stat_config_features(SPEC[:2], [7])
    half = _by_key(TP.point_in_time_features(samples, events, feats, ROLES, closed=False))["u1"]
    assert (half["f_7D_val_count"], half["f_7D_val_sum"], half["f_7D_val_sum_2"]) == (3, 6.0, 6.0)
    cum_feats = stat_config_features([{"col": "val", "stats": ["count", "sum"], "is_window": 0}, {"col": "val", "stats": ["sum"], "k": 2, "is_window": 0}], None)
    cum = _by_key(TP.point_in_time_features(samples, events, cum_feats, ROLES, closed=True))["u1"]
    assert (cum["f_val_count"], cum["f_val_sum"], cum["f_val_sum_2"]) == (5, 15.0, 12.0)
    life = _by_key(TP.entity_lifetime_features(samples, events, cum_feats, ROLES))
    assert (life["u1"]["f_val_count"], life["u1"]["f_val_sum"], life["u1"]["f_val_sum_2"]) == (6, 31.0, 24.0)
    assert (life["u2"]["f_val_count"], life["u2"]["f_val_sum"]) == (0, 0.0)


def test_bucketed_join_equals_broadcast_join(spark, odd):
    samples, events = C._inputs(spark, odd)
    feats = stat_config_features(C.EVENT_WINDOW_SPEC, C.EVENT_WINDOWS, dtype="double")
    floor = C.sample_floor(samples, 180)
    a = TP.point_in_time_features(samples, events, feats, C.ROLES, history_start=floor)
    b = TP.point_in_time_features(samples, events, feats, C.ROLES, history_start=floor, broadcast_max_anchors=0, bucket_days=20)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_shuffled_join_back_equals_broadcast_join_back(spark, odd):
    samples, events = C._inputs(spark, odd)
    feats = stat_config_features(C.EVENT_WINDOW_SPEC, C.EVENT_WINDOWS, dtype="double")
    n = samples.select("cust_id", "sample_date").distinct().count()
    # About 100 bytes per anchor: the anchors (two 8-byte columns) fit, the
    # per-anchor features (50 doubles each) do not.
    a = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=True, floor_days=180)
    b = TP.point_in_time_features(samples, events, feats, C.ROLES, closed=True, floor_days=180, broadcast_max_bytes=100 * n)
    assert a.count() == samples.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_future_events_do_not_change_features(spark, odd):
    samples, events = C._inputs(spark, odd)
    feats = stat_config_features([{"col": "val", "stats": ["count", "sum", "max"]}], [30])
    base = TP.point_in_time_features(samples, events, feats, C.ROLES)
    late = events.withColumn("data_date", F.col("data_date") + F.expr("INTERVAL 400 DAYS")).withColumn("val", F.lit(1e9))
    more = TP.point_in_time_features(samples, events.unionByName(late), feats, C.ROLES)
    assert base.exceptAll(more).count() == 0


def test_repartitioning_changes_nothing(spark, odd):
    samples, events = C._inputs(spark, odd)
    feats = stat_config_features([{"col": "val", "stats": ["count", "sum", "median"]}], [30])
    a = TP.point_in_time_features(samples, events, feats, C.ROLES)
    b = TP.point_in_time_features(samples.repartition(3), events.repartition(11), feats, C.ROLES)

    def rounded(df):
        # Sums of doubles depend on the order of addition in their last bits.
        return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    assert rounded(a).exceptAll(rounded(b)).count() == 0 and a.count() == samples.count()


def test_spec_validation_rejects_bad_requests():
    with pytest.raises(ValueError):
        validate_stat_configs([{"col": "val", "stats": ["sum"], "is_window": 1}], [])
    with pytest.raises(ValueError):
        validate_stat_configs([{"col": "val", "stats": ["mode"]}], [7])
    with pytest.raises(ValueError):
        validate_stat_configs([{"col": "nope", "stats": ["sum"]}], [7], ["val"])
    with pytest.raises(ValueError):
        validate_stat_configs([{"col": "val", "stats": ["sum_topk"]}], [7])
    with pytest.raises(ValueError):
        A.top_k_reducer("median", 3)


def test_single_table_bucket_halo_matches_plain_frame(spark, odd):
    events = C._inputs(spark, odd)[1]
    stats = {"n": (None, "count"), "s": ("val", "sum")}
    a = TP.trailing_window_on_events(events, "cust_id", "data_date", 7, stats, bucket_days=7)
    b = TP.trailing_window_on_events(events, "cust_id", "data_date", 7, stats, bucket_days=400)
    assert a.exceptAll(b).count() == 0


def test_bounded_and_buffered_paths_agree(spark, odd):
    samples, events = C._inputs(spark, odd)
    feats = stat_config_features([{"col": "val", "stats": ["median"]}, {"col": "val", "stats": ["sum", "mean", "min"], "k": 3}], [30])
    small = TP.point_in_time_features(samples, events, feats, C.ROLES)
    forced = TP.point_in_time_features(samples, events, feats, C.ROLES, max_group_values=0)

    def rounded(df):
        return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    assert rounded(small).exceptAll(rounded(forced)).count() == 0 and rounded(forced).exceptAll(rounded(small)).count() == 0
