"""Rank, running-sum, quantile and AUC operators against brute force on a
made-up table where one group holds most rows, spread over several range
partitions, plus small groups, ties and nulls."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwise.operators import stats
from pitwise.operators.metrics import binary_auc, exclusive_running_sum
from pitwise.operators.stats import grouped_exact_quantiles
from pitwise.operators.timeline import rank_within_groups, sort_with_position


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", int(i), float(rng.integers(0, 40))) for i in range(600)]
    rows += [(f"g{j}", int(1000 + j * 10 + i), float(rng.integers(0, 5))) for j in range(30) for i in range(j % 4 + 1)]
    rows += [(None, 5000, 1.0), (None, 5001, 1.0), ("g3", 6000, None)]
    return spark.createDataFrame(rows, "g string, id long, v double")


def test_rank_within_groups_matches_row_number(skewed):
    got = rank_within_groups(skewed, ["g"], [F.col("v"), F.col("id")], partitions=7).select("g", "id", "rank")
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    want = skewed.select("g", "id", F.row_number().over(w).cast("bigint").alias("rank"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("ranges", [1, 2, 23])
def test_positions_follow_the_order(spark, skewed, ranges):
    """Each position once, in order, for ties, nulls and repeated rows; names and kinds of columns are made up."""
    rows = skewed.union(skewed.where("id % 3 = 0")).selectExpr("g", "id", "v", "timestamp_ntz '2020-10-25 00:30:00' + make_interval(0, 0, 0, 0, 0, CAST(v AS int)) AS `a time`")
    for order in (["g", "v"], ["`a time`", "g"]):
        out = sorted(sort_with_position(rows, [F.asc_nulls_last(c) for c in order], partitions=ranges).collect(), key=lambda r: r.pos)
        assert [r.pos for r in out] == list(range(1, rows.count() + 1))
        keys = [tuple((r[c.strip('`')] is None, r[c.strip('`')]) for c in order) for r in out]
        assert all(a == b or next(x < y for x, y in zip(a, b) if x != y) for a, b in zip(keys, keys[1:]))
        assert sorted(map(repr, (r[:4] for r in out))) == sorted(map(repr, map(tuple, rows.collect())))
    assert sort_with_position(rows.limit(0), [F.asc("g")], partitions=ranges).count() == 0


def test_exclusive_running_sum_matches_window(skewed):
    counts = skewed.where(F.col("v").isNotNull()).groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    got = exclusive_running_sum(counts, ["g"], "v", "n", partitions=7, name="before").select("g", "v", "before")
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    want = counts.select("g", "v", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_grouped_quantiles_match_percentile(skewed):
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    values = skewed.where(F.col("v").isNotNull() & F.col("g").isNotNull())
    long = values.select("g", F.explode(F.array(*[F.lit(i) for i in range(len(probs))])).alias("__idx"), F.col("v").alias("__v"))
    got = {(r["g"], r["__idx"]): r["__q"] for r in grouped_exact_quantiles(long, ["g"], probs).collect()}
    want = {r["g"]: r["q"] for r in values.groupBy("g").agg(F.percentile("v", probs).alias("q")).collect()}
    assert len(got) == len(want) * len(probs)
    for g, qs in want.items():
        for i, q in enumerate(qs):
            assert math.isclose(got[(g, i)], q, abs_tol=1e-9), (g, i)


def test_binary_auc_matches_pair_count(spark, skewed):
    scored = skewed.where(F.col("g").isNotNull()).select(
        F.when(F.col("g") == "hot", "hot").otherwise("rest").alias("k"), "v", ((F.col("id") % 3) == 0).alias("pos")
    )
    got = {r["k"]: r["auc"] for r in binary_auc(scored, F.col("v"), F.col("pos"), ["k"]).collect()}
    pdf = scored.where(F.col("v").isNotNull()).toPandas()
    for k, part in pdf.groupby("k"):
        p, n = part[part["pos"]]["v"].tolist(), part[~part["pos"]]["v"].tolist()
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(p, n))
        assert math.isclose(got[k], wins / (len(p) * len(n)), abs_tol=1e-12), k


def test_weighted_auc_equals_expanded_rows(spark, skewed):
    rows = skewed.where(F.col("g").isNotNull() & F.col("v").isNotNull()).select("v", ((F.col("id") % 3) == 0).alias("pos"))
    counted = rows.groupBy("v", "pos").agg(F.count(F.lit(1)).alias("n"))
    plain = binary_auc(rows, F.col("v"), F.col("pos")).first()
    weighted = binary_auc(counted, F.col("v"), F.col("pos"), weight=F.col("n")).first()
    assert math.isclose(plain["auc"], weighted["auc"], abs_tol=1e-12)
    assert plain["n_rows"] == weighted["n_rows"]


def test_column_quantiles_send_few_values_to_the_driver(spark, monkeypatch):
    """Made-up columns: distinct values, few values, mostly one value, with nulls and NaN. Above the bound, brackets must narrow."""
    monkeypatch.setattr(stats, "BRACKET_VALUES", 500)
    rows = spark.range(40_000, numPartitions=5).selectExpr(
        "pmod(id * 7919, 40009) / 7D AS many", "CAST(id % 3 AS int) AS few", "IF(id % 50 = 0, id, 0) AS mostly_zero",
        "IF(id % 4 = 0, NULL, IF(id % 5 = 0, double('NaN'), id * 0.5D)) AS gaps", "CAST(NULL AS double) AS none",
    )
    most = 0
    collect = type(rows).collect

    def counted(df):
        nonlocal most
        found = collect(df)
        most = max(most, len(found))
        return found

    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    want = rows.agg(*[F.percentile(c, probs).alias(c) for c in rows.columns]).first()
    monkeypatch.setattr(type(rows), "collect", counted)
    got = stats.exact_quantiles(rows, rows.columns, probs)
    assert most <= 2 * len(probs) * len(rows.columns)
    assert got["none"] == [None] * len(probs)
    for c in rows.columns[:-1]:
        assert all(math.isclose(a, b, abs_tol=1e-9) or (a != a and b != b) for a, b in zip(got[c], want[c])), c
