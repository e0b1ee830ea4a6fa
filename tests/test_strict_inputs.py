"""Texts that do not parse, times in skipped hours, columns on different scales and many categories."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwise.functions import dates as D
from pitwise.operators import encoding as EN
from pitwise.operators import metrics as ME
from pitwise.operators.samples import coerce_numeric
from pitwise.plans import behaviour, dealers
from pitwise.plans.behaviour.streamed import streaming_behaviour_rollup


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "America/Sao_Paulo"])
def test_times_do_not_follow_the_session_zone(spark, zone):
    """02:30 on 8 March 2020 does not exist in New York, nor midnight of 4 November 2018 in Sao Paulo."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2020-03-08 02:30:00", "2018-11-04", "2020-02-30", "2020-1-01", "2020-01-01\n", None]
        df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
        found = [r[0] for r in df.select(D.parse_time(F.col("t"))).collect()]
        assert found == [dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2018, 11, 4), None, None, None, None]
        month_first = spark.createDataFrame([("3/8/2020 02:30:00",)], "t string").select(D.parse_pattern(F.col("t"), dealers.CREATE_TIME_PATTERN))
        assert month_first.first()[0] == dt.datetime(2020, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_charges_that_are_no_numbers_fail(spark):
    """Made-up charges: blank is 0, other text is an error that names it."""
    df = spark.createDataFrame([(" ",), (" 4.5 ",), (None,)], "t string")
    assert [r[0] for r in df.select(coerce_numeric(F.col("t"))).collect()] == [0.0, 4.5, 0.0]
    with pytest.raises(Exception, match="not a number: 'abc'"):
        spark.createDataFrame([("abc",)], "t string").select(coerce_numeric(F.col("t"))).collect()


def test_orders_from_delimited_text_with_money_that_does_not_fit(spark, tmp_path):
    """Made-up orders; the second amount has more digits than the column's type."""
    head = ",".join(dealers.TEXT_COLUMNS)
    lines = [head, '"0000000001","0000000002","D1","1/2/2020 03:04:05","01","12.5",""', '"0000000001","0000000002","D2","1/2/2020 03:04:05","01","12345678901234567.00","0"']
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    good = dealers.dealer_orders_ingest(spark, "", quarantine_dir=str(tmp_path / "bad"), text_path=str(tmp_path / "orders.csv")).collect()
    assert [(r["dealer_code"], r["code"], str(r["order_total_money"]), r["invoice_money"]) for r in good] == [("0000000001", "D1", "12.50", None)]
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert [(r["code"], r["reason"]) for r in bad] == [("D2", "bad order_total_money")]


def test_more_than_a_thousand_categories(spark):
    df = spark.range(1001).select(F.format_string("v%04d", "id").alias("v"))
    assert len(EN.fit_one_hot(df, ["v"]).vocab["v"]) == 1001
    with pytest.raises(ValueError, match="too many categories"):
        EN.fit_one_hot(df, ["v"], max_categories=1000)


def test_auc_without_scores_counts_no_rows(spark):
    df = spark.createDataFrame([(None, True)], "s double, y boolean")
    assert tuple(ME.binary_auc(df, F.col("s"), F.col("y")).first()) == (None, 0)


def test_streamed_rollup_reads_a_table_of_several_files(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/behavior_log.parquet")
    log.repartition(4).write.parquet(str(tmp_path / "behavior_log.parquet"))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(streaming_behaviour_rollup(spark, str(tmp_path))) == rows(behaviour.behaviour_rollup(spark, sf001).select(*streaming_behaviour_rollup(spark, sf001).columns))
