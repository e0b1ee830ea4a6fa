"""Small hand-built frames with worked-out answers: missing values, outliers,
duplicates, encoding and scaling, and calendar features."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwise.functions import dates as D
from pitwise.operators import cleaning as CL
from pitwise.operators import dedup as DD
from pitwise.operators import encoding as EN


@pytest.fixture()
def missing(spark):
    rows = [(0, 10.0, None, 7.0, None, "red"), (1, 20.0, 4.0, 8.0, None, "teal"), (2, None, 8.0, 9.0, 2.5, "teal"), (3, 60.0, None, 6.0, None, None)]
    return spark.createDataFrame(rows, "row_id long, `box height` double, `box width` double, `box depth` double, `box weight` double, `box colour` string")


def test_mean_fill(missing):
    cols = ["box height", "box width", "box colour"]
    out = CL.FillMissing("mean", cols).fit(missing).transform(missing).orderBy("row_id").collect()
    assert out[2]["box height"] == pytest.approx(30.0)
    assert out[0]["box width"] == pytest.approx(6.0)
    assert out[3]["box colour"] == "teal"


def test_iqr_fences_and_outliers(spark):
    rows = [(0, 2, -90.0, 10), (1, 4, 1.0, 20), (2, 6, 1.5, 30), (3, 8, 2.0, 40), (4, 400, 2.5, 50)]
    df = spark.createDataFrame(rows, "row_id long, visits long, hours double, age long")
    fences = CL.iqr_fences(df, ["visits", "hours", "age"], 3.0)
    assert fences.fences["visits"] == pytest.approx((-8, 20))
    assert fences.fences["hours"] == pytest.approx((-2, 5))
    assert fences.fences["age"] == pytest.approx((-40, 100))
    assert sorted(r["row_id"] for r in fences.delete(df).collect()) == [1, 2, 3]
    rep = fences.replace(df.select("row_id", "visits", "hours"), "mean").orderBy("row_id").collect()
    assert rep[4]["visits"] == pytest.approx(5.0) and rep[0]["hours"] == pytest.approx(1.75)


def test_dedup_variants(spark):
    rows = [(0, "oak", "desk", 90.0), (1, "elm", "desk", 70.0), (2, "oak", "desk", 90.0), (3, "elm", "shelf", 20.0), (4, "elm", "shelf", 25.0), (5, "ash", "shelf", 20.0)]
    wares = spark.createDataFrame(rows, "row_id long, wood string, item string, price double")
    order, body = [F.col("row_id")], ["wood", "item", "price"]
    ids = lambda df: sorted(r["row_id"] for r in df.collect())
    assert ids(DD.keep_first(wares, body, order)) == [0, 1, 3, 4, 5]
    assert ids(DD.keep_last(wares, body, order)) == [1, 2, 3, 4, 5]
    assert sorted(r["price"] for r in DD.drop_all_duplicates(wares.select(*body)).collect()) == [20.0, 20.0, 25.0, 70.0]
    assert ids(DD.keep_first(wares, ["wood"], order)) == [0, 1, 5]
    assert ids(DD.keep_last(wares, ["wood"], order)) == [2, 4, 5]
    assert ids(DD.drop_all_duplicates(wares, ["wood"])) == [5]


def test_label_codes_and_scaling(spark):
    rows = [(0, 4, "rome", "mon"), (1, 8, "oslo", "tue"), (2, 12, "rome", "tue"), (3, 16, "lima", "mon"), (4, 10, "oslo", "wed")]
    df = spark.createDataFrame(rows, "row_id long, `crate size` long, `to city` string, `on day` string")
    codes = EN.fit_label_codes(df, ["to city", "on day"], [F.col("row_id")]).transform(df).orderBy("row_id").collect()
    assert [r["to city"] for r in codes] == [0, 1, 0, 2, 1]
    assert [r["on day"] for r in codes] == [0, 1, 1, 0, 2]
    std = EN.fit_standard_scale(df, ["crate size"])
    assert std.params["crate size"][0] == pytest.approx(10) and std.params["crate size"][1] == pytest.approx(4)
    mm = EN.fit_minmax_scale(df, ["crate size"]).transform(df).orderBy("row_id").collect()
    assert [r["crate size"] for r in mm] == pytest.approx([0, 1 / 3, 2 / 3, 1, 0.5])


def test_calendar_and_anchor_features(spark):
    times = ["2023-02-18 05:10:00", "2024-12-30 12:00:00", "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in times], "time string").withColumn("t", D.parse_time(F.col("time")))
    anchors = {"start": dt.datetime(2024, 1, 1), "noon": dt.datetime(2024, 3, 1, 12)}
    out = df.select(*D.calendar_parts(F.col("t"), "t"), *D.time_of_day_parts(F.col("t"), "t"), *D.anchor_distance_parts(F.col("t"), "t", anchors)).collect()
    # quarter, ISO week, weekday, weekend, quarter of the day, afternoon, whole days to each anchor
    expect = [(1, 7, 6, 1, 0, 0, 316, 377), (4, 1, 1, 0, 2, 1, -365, -304), (1, 9, 4, 0, 3, 1, -60, 0)]
    for r, e in zip(out, expect):
        got = (r["t_quarter"], r["t_weekofyear"], r["t_dayofweek"], r["t_weekend"], r["t_hour_sec"], r["t_day_or_night"], r["t_diff_days_start"], r["t_diff_days_noon"])
        assert got == e
        assert r["t_diff_months_start"] == pytest.approx(e[6] / 30)


def test_strict_time_parsing_fails_on_bad_text(spark):
    # Made-up bad value for the test.
    df = spark.createDataFrame([("2020-01-01",), (" 2020-01-02",)], "t string")
    with pytest.raises(Exception, match="unparseable time"):
        df.select(D.parse_time_strict(F.col("t"))).collect()
