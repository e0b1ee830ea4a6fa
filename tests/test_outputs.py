"""Jobs that also write their results: each written table is read back and
checked against the returned one, so the files are a faithful copy."""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import functions as F

from pitwise.plans import behaviour as B
from pitwise.plans import churn as CH
from pitwise.plans import credit as CR
from pitwise.plans import customer as CU
from pitwise.plans import dealers as DL

from .conftest import rows_of, same_value


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="pitwise-out-"), "new")


def same_table(a, b) -> None:
    x, y = rows_of(a.toPandas()), rows_of(b.select(*a.columns).toPandas())
    assert len(x) == len(y)
    for p, q in zip(x, y):
        assert all(same_value(u, v) for u, v in zip(p, q)), (p, q)


def test_feature_table_written_as_delimited_text(spark, sf001):
    out = os.path.join(fresh(), "features")
    table = CU.event_window_features(spark, sf001, output_dir=out)
    back = spark.read.option("header", True).schema(table.schema).csv(out)
    assert back.columns == table.columns
    same_table(table, back)


def test_training_sets_written_per_split(spark, sf001):
    out = fresh()
    table = B.behaviour_training_samples(spark, sf001, output_dir=out)
    assert sorted(d for d in os.listdir(out) if d.startswith("split=")) == ["split=train", "split=valid"]
    back = spark.read.parquet(out)
    same_table(table, back)


def test_prepared_churn_table_keeps_categorical_columns(spark, sf001):
    out = fresh()
    model_input = CH.churn_prepare(spark, sf001, output_dir=out)
    written = spark.read.parquet(out)
    assert {"Contract", "InternetService", "PaymentMethod"} <= set(written.columns)
    assert set(model_input.columns) <= set(written.columns)
    assert written.count() == model_input.count()


def test_sparse_columns_left_out_of_written_table(spark, sf001):
    out = fresh()
    dropped = [r["column_name"] for r in CR.drop_sparse_columns(spark, sf001, output_dir=out).collect()]
    written = spark.read.parquet(out)
    original = CR.credit(spark, sf001)
    assert not set(dropped) & set(written.columns)
    assert set(written.columns) | set(dropped) == set(original.columns)
    assert written.count() == original.count()


def test_ingest_writes_typed_rows_and_quarantine(spark, sf001, odd):
    for data in (sf001, odd):
        good_dir, bad_dir = os.path.join(fresh(), "typed"), os.path.join(fresh(), "quarantine")
        good = DL.dealer_orders_ingest(spark, data, output_dir=good_dir, quarantine_dir=bad_dir)
        typed, quarantined = spark.read.parquet(good_dir), spark.read.parquet(bad_dir)
        same_table(good, typed)
        assert typed.count() + quarantined.count() == DL.dealer_orders(spark, data).count()
        assert quarantined.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
