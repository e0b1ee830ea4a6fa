"""Daily feature histories, their repair after late events, and features by arrival time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwise.operators.history import daily_window_features, sliding
from pitwise.plans import customer as C
from pitwise.plans._sql import load_sql

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("width", [1, 3, 7, 12])
def test_sliding_equals_a_loop(width):
    days = np.random.default_rng(1).integers(-9, 9, (4, 20))
    for merge, empty in ((np.add, 0), (np.maximum, -100)):
        found = sliding(days, width, merge, empty, 12)
        assert found.tolist() == [[int(merge.reduce(row[d - width : d])) for d in range(12, 21)] for row in days]


def test_history_matches_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        found = C.daily_feature_history(spark, folder).withColumn("day", F.col("day").cast("timestamp_ntz"))  # as pandas reads a date
        assert_same_rows(found, duck(folder, load_sql("pitwise.plans.customer", "daily_history")))


def test_windows_end_before_the_day_and_extremes_keep_odd_values(spark):
    """Made-up events: outside the days, on their edges, null, NaN and infinite values."""
    rows = [("a", "2020-01-01 00:00:00", 1.0), ("a", "2020-01-02 23:59:59", None), ("b", "2031-01-01 00:00:00", 5.0), (None, "2020-01-02 00:00:00", 9.0),
            ("c", "2020-01-02 12:00:00", float("nan")), ("c", "2020-01-02 12:00:00", 2.0), ("d", "2020-01-01 00:00:00", float("-inf"))]
    events = spark.createDataFrame(rows, "k string, t string, v double").withColumn("t", F.col("t").cast("timestamp_ntz"))
    stats = {"n": (None, "count"), "sum": ("v", "sum"), "max": ("v", "max"), "min": ("v", "min")}
    found = daily_window_features(events, "k", "t", stats, [1, 2], dt.date(2020, 1, 2), dt.date(2020, 1, 4)).collect()
    text = {(r["k"], r["day"].day): " ".join(str(x) for x in r[2:]) for r in found}
    assert len(found) == 12
    assert [text["a", d] for d in (2, 3, 4)] == ["1 1.0 1.0 1.0 1 1.0 1.0 1.0", "1 0.0 None None 2 1.0 1.0 1.0", "0 0.0 None None 1 0.0 None None"]
    assert [text["b", d] for d in (2, 3, 4)] == ["0 0.0 None None 0 0.0 None None"] * 3
    assert text["c", 3].startswith("2 nan nan") and text["d", 2].startswith("1 -inf -inf -inf")
    assert daily_window_features(events.limit(0), "k", "t", stats, [1], dt.date(2020, 1, 2), dt.date(2020, 1, 4)).count() == 0


def test_repairs_turn_the_published_history_into_the_full_one(spark, odd, tmp_path):
    # So early that some customers were not known yet.
    repairs = C.feature_history_repair(spark, odd, "2022-09-01 00:00:00", output_dir=str(tmp_path))
    full = C.daily_feature_history(spark, odd)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/repaired"), full.toPandas())
    published = spark.read.parquet(f"{tmp_path}/published").select("cust_id", "day", *[F.col(f"f_{w}D_events").alias(f"old{w}") for w in C.EVENT_WINDOWS])
    both = full.join(published, ["cust_id", "day"], "left")
    status = F.when(F.col("old30").isNull(), "added").when(F.expr("old30 < f_30D_events OR old90 < f_90D_events OR old180 < f_180D_events"), "changed")
    expected = both.withColumn("status", status).where("status IS NOT NULL").select(*repairs.columns)
    assert_same_rows(repairs, expected.toPandas())
    assert {r[0] for r in repairs.select("status").distinct().collect()} == {"added", "changed"}
    assert C.feature_history_repair(spark, odd, "2999-01-01 00:00:00").count() == 0


def test_arrival_features_match_sql(spark, odd):
    assert_same_rows(C.arrival_aware_features(spark, odd), duck(odd, load_sql("pitwise.plans.customer", "known_and_final_windows")))


def test_an_event_that_arrives_later_leaves_known_columns_alone(spark, odd, tmp_path):
    """The tables once more, with a made-up event for every sample that arrives just after it."""
    samples, events = C._inputs(spark, odd)
    late = samples.where("cust_id IS NOT NULL").select(
        "cust_id", F.col("sample_date").alias("data_date"), F.lit("prd_1").alias("item_id"), F.lit(1).cast("long").alias("kind"), F.lit(1).cast("long").alias("item"),
        F.lit(1).cast("long").alias("cnt"), F.lit(7.0).alias("val"), F.expr("TIMESTAMP_NTZ'2030-01-01 00:00:00'").alias("load_time"),
    )
    samples.write.parquet(f"{tmp_path}/sample_points.parquet")
    events.unionByName(late).write.parquet(f"{tmp_path}/cust_events.parquet")
    before, after = C.arrival_aware_features(spark, odd), C.arrival_aware_features(spark, str(tmp_path))
    known = ["cust_id", "prd_id", "sample_date", *[c for c in before.columns if c.startswith("known")]]
    assert_same_rows(after.select(known), before.select(known).toPandas())
    assert after.where("cust_id IS NOT NULL AND NOT changed").count() == 0
