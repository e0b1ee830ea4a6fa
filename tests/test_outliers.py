"""Outlier rules on a made-up table with more distinct amounts than are counted one
by one: results as by Spark's own percentiles, and few rows sent to the driver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwise.operators import cleaning as CL
from pitwise.operators import stats


@pytest.fixture
def amounts(spark, monkeypatch):
    """The rows, their inlier condition, and a bound on what the driver may collect."""
    monkeypatch.setattr(stats, "BRACKET_VALUES", 500)
    rows = spark.range(20_000, numPartitions=4).selectExpr("id", "IF(id % 9 = 0, NULL, pmod(id * 7919, 20011) / 3D * IF(id % 100 = 1, 50, 1)) AS amount")
    low, high = rows.agg(F.percentile("amount", [0.25, 0.75])).first()[0]
    inlier = F.coalesce(F.col("amount").between(low - 3 * (high - low), high + 3 * (high - low)), F.lit(False))
    collect = type(rows).collect

    def few(df):
        found = collect(df)
        assert len(found) <= 4
        return found

    monkeypatch.setattr(type(rows), "collect", few)
    return rows, inlier


def _same(a, b) -> None:
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mask_of_many_amounts(amounts):
    rows, inlier = amounts
    _same(CL.iqr_fences(rows, ["amount"]).mask(rows, ["id"]), rows.select("id", inlier.alias("amount_inlier")))


def test_deletion_of_outliers_among_many_amounts(amounts):
    rows, inlier = amounts
    _same(CL.iqr_fences(rows, ["amount"]).delete(rows), rows.where(inlier))


def test_replacement_of_outliers_among_many_amounts(amounts):
    rows, inlier = amounts
    mean = rows.where(inlier).agg(F.avg("amount")).first()[0]
    rounded = lambda df: df.select("id", F.round("amount", 6))
    _same(rounded(CL.iqr_fences(rows, ["amount"]).replace(rows)), rounded(rows.select("id", F.when(inlier, F.col("amount")).otherwise(mean).alias("amount"))))
