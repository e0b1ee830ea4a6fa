"""Sources and sinks: delimited text round trips, all-text reads, catalog SQL,
and seeded synthetic tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pitwise.plans import dealers as DL
from pitwise.sources import synthetic as SY
from pitwise.sources.catalog import catalog_query
from pitwise.sources.files import csv_scan, write_delimited


def test_delimited_round_trip_keeps_leading_zeros(spark, odd):
    raw = DL.dealer_orders(spark, odd)
    out = os.path.join(tempfile.mkdtemp(prefix="pitwise-csv-"), "orders")
    write_delimited(raw, out, null_token="\\N")
    back = csv_scan(spark, out, all_text=True, null_token="\\N")
    assert back.columns == raw.columns
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    codes = {r[0] for r in back.select("dealer_code").collect()}
    assert all(c is None or c.startswith("0") for c in codes)


def test_quarantine_keeps_every_row_once(spark, odd):
    good, bad = DL.type_dealer_orders(DL.dealer_orders(spark, odd))
    assert good.count() + bad.count() == DL.dealer_orders(spark, odd).count()
    assert bad.where(F.col("reason") == "").count() == 0


def test_catalog_query(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    got = {r["k"]: r["s"] for r in catalog_query(spark, "SELECT k, sum(v) AS s FROM t_demo GROUP BY k", {"t_demo": df}).collect()}
    assert got == {"a": 3, "b": 5}


def test_synthetic_tables_are_seeded_and_shaped(spark):
    s = SY.sample_table(spark, 20, 5, dt.date(2023, 8, 7), dt.date(2023, 8, 10))
    assert s.count() == 100 and s.select("cust_id", "prd_id").distinct().count() == 100
    days = {r[0].date() for r in s.select("sample_date").distinct().collect()}
    assert days <= {dt.date(2023, 8, d) for d in range(7, 11)}
    e1 = SY.event_table(spark, 1000, 20, dt.date(2022, 8, 7), dt.date(2023, 8, 10))
    e2 = SY.event_table(spark, 1000, 20, dt.date(2022, 8, 7), dt.date(2023, 8, 10)).repartition(7)
    assert e1.exceptAll(e2).count() == 0
    row = e1.agg(F.min("cnt"), F.max("cnt"), F.min("val"), F.max("val"), F.max("kind")).first()
    assert row[0] >= 1 and row[1] <= 99 and row[2] >= 1 and row[3] < 1000 and row[4] <= 2
