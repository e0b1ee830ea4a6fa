"""Drift, exact quantiles and the jobs that score customers, purchases, churn and credit: laws and small cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwise.operators import models
from pitwise.operators import snapshots as SN
from pitwise.operators import stats
from pitwise.operators.drift import distribution_gaps
from pitwise.operators.models import Scorer
from pitwise.plans import behaviour as BH
from pitwise.plans import loans as LN


@pytest.mark.parametrize("limit", [3, 20_000])
def test_quantiles_equal_numpy(spark, monkeypatch, limit):
    """Few different values, none, one, and values far apart; with a small limit, several rounds of brackets."""
    monkeypatch.setattr(stats, "BRACKET_VALUES", limit)
    rng = np.random.default_rng(5)
    columns = {"spread": rng.normal(0, 1e6, 5000), "ties": rng.integers(0, 4, 5000).astype(float), "same": np.full(5000, 7.5), "halves": np.arange(5000) // 7 % 2.0}
    rows = [tuple(float(v[i]) if i % 7 or name == "same" else None for name, v in columns.items()) + (None, 3.0 if i == 9 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "spread double, ties double, same double, halves double, nothing double, one double")
    probs = [0.0, 0.25, 0.5, 0.731, 1.0]
    found = stats.exact_quantiles(df, df.columns, probs)
    for i, name in enumerate(columns):
        assert found[name] == pytest.approx(np.quantile([r[i] for r in rows if r[i] is not None], probs), rel=1e-12)
    assert found["nothing"] == [None] * 5 and found["one"] == [3.0] * 5


def test_gaps_equal_a_loop(spark):
    """Made-up counts with ties; a feature alike in both sets, one apart, and one that is null in one set."""
    rng = np.random.default_rng(2)
    rows = [(bool(i % 3), int(rng.integers(0, 5 + i % 3)), 4, 1 if i % 3 else 0, None if i % 3 else 1) for i in range(90)] + [(None, 50, 50, 50, 50)]
    df = spark.createDataFrame(rows, "second boolean, mixed int, same int, apart int, half int")
    found = {r.feature: r for r in distribution_gaps(df, F.col("second"), ["mixed", "same", "apart", "half"]).collect()}
    a, b = ([r[1] for r in rows if r[0] is side] for side in (False, True))
    share = lambda x, v: sum(y <= v for y in x) / len(x)
    assert found["mixed"].ks == pytest.approx(max(abs(share(a, v) - share(b, v)) for v in range(9)))
    assert found["mixed"].mean_second == pytest.approx(np.mean(b)) and found["mixed"].n_first == 30
    assert (found["same"].ks, found["apart"].ks) == (0, 1)
    assert (found["half"].n_second, found["half"].mean_second, found["half"].ks) == (0, None, None)


def test_a_scorer_without_two_labels_is_constant(spark):
    rows = spark.createDataFrame([(1, 0.5, 1), (2, 0.7, 1), (3, 0.1, None)], "id int, x double, label int")
    probability = lambda part: [r.probability for r in Scorer.fit(part, ["x"], ["id"]).score(rows, ["id"]).collect()]
    assert probability(rows) == [1, 1, 1] and probability(rows.where("label IS NULL")) == [None] * 3


def test_candidates_equal_the_training_features(spark, odd):
    """Pairs in both tables have the same counts, though one is a grouping and the other a join."""
    log = BH.behaviour_log(spark, odd)
    samples = BH.training_samples(log).where("split = 'valid'")
    names = [c for c in samples.columns if c.startswith("f_")]
    candidates = BH.daily_candidates(BH.timed_actions(log), "2014-12-18")
    both = samples.select("user_id", "item_id", F.struct(*names).alias("a")).join(candidates.select("user_id", "item_id", F.struct(*names).alias("b")), ["user_id", "item_id"])
    assert both.count() > 0 and both.where("a <> b").count() == 0


def test_openings_equal_the_snapshot_of_each_month(spark, odd):
    applications = LN.loans(spark, odd)
    rows = LN.month_openings(applications)
    assert rows.count() == applications.select("order_no").distinct().count()
    once = applications.dropDuplicates(["order_no"]).withColumn("__t", LN.created(applications))
    for month in (3, 11):
        snapshot = SN.snapshot_window_features(once, "uid", "__t", dt.datetime(2020, month, 1), LN.WINDOWS, LN.loan_window_stats())
        expected = {r.uid: r for r in snapshot.collect()}
        for r in rows.where(f"month = '2020-{month:02d}'").collect():
            own = expected.get(r.uid)
            for w in LN.WINDOWS:
                pairs = [("orders", "application_amount_count"), ("amount_sum", "application_amount_sum"), ("amount_mean", "application_amount_mean"), ("amount_max", "application_amount_max"), ("overdue", "overdue_sum")]
                for theirs, ours in pairs:
                    want = own[f"f_{w}D_{theirs}"] if own else None
                    want = 0 if want is None and ours.endswith(("_sum", "_count")) else want
                    assert r[f"f_{w}D_{ours}"] == (None if want is None else pytest.approx(want, abs=1e-3))


def test_few_training_rows_take_one_task(spark, monkeypatch):
    """Every tree waits for a task per partition, however few rows there are."""
    seen = []

    class Learner:
        def fit(self, data):
            seen.append(data.rdd.getNumPartitions())

    monkeypatch.setattr(models, "gbt_classifier", lambda **settings: Learner())
    rows = spark.range(40).selectExpr("id", "id % 2 AS label", "CAST(id AS double) AS x")
    Scorer.fit(rows, ["x"], ["id"])
    monkeypatch.setattr(models, "ROWS_PER_TASK", 15)
    Scorer.fit(rows, ["x"], ["id"])
    assert seen == [1, 3]


def test_a_weight_equals_as_many_rows(spark):
    rows = spark.range(900).selectExpr("id", "CAST(id % 7 AS double) AS x", "CAST(id % 4 AS double) AS y", "CAST(id * 31 % 10 < id % 7 AS int) AS label")
    alike = rows.groupBy("x", "y", "label").agg(F.count("*").alias("n"))
    params = {"max_iter": 5, "max_depth": 3}
    each = Scorer.fit(rows, ["x", "y"], ["id"], **params).score(rows, ["id"])
    weighed = Scorer.fit(alike, ["x", "y"], ["x", "y"], weight="n", **params).score(rows, ["id"])
    both = each.join(weighed.withColumnRenamed("probability", "again"), "id").toPandas()
    assert len(both) == 900 and both["probability"].nunique() > 5
    assert both["again"].to_numpy() == pytest.approx(both["probability"].to_numpy(), abs=1e-9)
