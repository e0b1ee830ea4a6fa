"""Model jobs: laws that must hold whatever the fitted trees are, SQL for the
metrics, and exact properties of folds, splits and SHAP values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitwise.operators import metrics as MT
from pitwise.operators import models as M
from pitwise.plans import credit as CR
from pitwise.plans import modelling as MO
from pitwise.plans._sql import load_sql

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [(MO.evaluate_scores, "ext_source_3_auc"), (MO.auc_one_vs_rest, "embedding_class_aucs"), (MO.confusion_matrix, "ext_source_2_confusion")],
)
def test_metrics_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, load_sql("pitwise.plans.modelling", sql)))


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 0), (2.0, 1), (0.5, 0), (None, 1)], "s double, y int")
    got = MT.binary_auc(df, F.col("s"), F.col("y") == 1).first()
    # pairs: (1,1)-(0.5): win, (1,1)-(1,0): tie, (2)-(both): wins -> (1 + 0.5 + 2) / 4
    assert got["auc"] == pytest.approx(3.5 / 4)
    assert got["n_rows"] == 4


def test_train_binary_beats_chance(spark, sf01):
    scored = MO.train_binary(spark, sf01)
    assert scored.count() == CR.credit(spark, sf01).count()
    labels = CR.credit(spark, sf01).select("app_id", "TARGET")
    test = scored.where(F.col("split") == "test").join(labels, "app_id")
    auc = MT.binary_auc(test, F.col("probability"), F.col("TARGET") == 1).first()["auc"]
    assert auc > 0.6
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_train_regression_r2(spark, sf01):
    scored = MO.train_regression(spark, sf01)
    labels = CR.credit(spark, sf01).select("app_id", "AMT_GOODS_PRICE")
    test = scored.where(F.col("split") == "test").join(labels, "app_id")
    assert MT.r_squared(test, "AMT_GOODS_PRICE") >= 0.9


def test_multiclass_probabilities_sum_to_one(spark, sf01):
    out = MO.train_multiclass(spark, sf01, n_trees=5).toPandas()
    sums = out["probability"].apply(lambda p: float(np.sum(p)))
    assert (abs(sums - 1) < 1e-6).all()
    best = out["probability"].apply(lambda p: int(np.argmax(p)))
    assert (best == out["prediction"]).all()


def test_stratified_folds_are_balanced(spark, odd):
    folds = MO.cv_stratified(spark, odd).join(CR.credit(spark, odd).select("app_id", "TARGET"), "app_id")
    sizes = folds.groupBy("TARGET", "fold").count().toPandas()
    for _, g in sizes.groupby("TARGET"):
        assert g["count"].max() - g["count"].min() <= 1
    again = MO.cv_stratified(spark, odd).repartition(7).toPandas().sort_values("app_id").reset_index(drop=True)
    first = MO.cv_stratified(spark, odd).toPandas().sort_values("app_id").reset_index(drop=True)
    assert (again["fold"] == first["fold"]).all()


def test_holdout_share_at_ten_thousand_rows(spark):
    import os

    from .conftest import data_root

    share = CR.holdout_split(spark, os.path.join(data_root(), "sf0.1")).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01


def test_holdout_split_depends_only_on_id(spark, sf01):
    a = CR.holdout_split(spark, sf01).toPandas().sort_values("app_id").reset_index(drop=True)
    b = CR.holdout_split(spark, sf01).repartition(5).toPandas().sort_values("app_id").reset_index(drop=True)
    assert (a["split"] == b["split"]).all()
    assert set(a["split"]) <= {"train", "test"}


def test_stop_round_applies_patience():
    losses = [5, 4, 3, 3.5, 3.2, 3.1, 3.3]
    # With patience 3, round 6 is the first whose last three rounds (4, 5, 6) fail to beat 3.
    assert M.stop_round(losses, 3) == 6
    assert M.stop_round([5, 4, 3, 2, 1], 3) is None


def test_tuning_search_shape(spark, sf001):
    small = {"max_depth": (2, 3), "n_trees": (2, 3), "learning_rate": (0.05, 0.5), "feature_fraction": (0.5, 1.0), "row_fraction": (0.5, 1.0), "min_rows_leaf": (5, 30)}
    trials = MO.credit_model_tuning(spark, sf001, n_trials=2, space=small).toPandas()
    assert list(trials["trial"]) == [0, 1]
    assert trials["best"].sum() == 1
    assert trials["cv_auc"].between(0, 1).all()
    assert trials["n_trees"].between(2, 3).all() and trials["learning_rate"].between(0.05, 0.5).all()
    best = trials[trials["best"]].iloc[0]
    assert best["cv_auc"] == trials["cv_auc"].max()


def test_multiclass_scores_every_row_even_without_label_or_vector(spark, odd):
    out = MO.train_multiclass(spark, odd, n_trees=3)
    assert out.count() == MO.embeddings(spark, odd).count()
    assert out.where(F.col("prediction").isNull()).count() == 0


def test_fit_with_patience_stops_on_given_curve(spark, sf01):
    # A made-up validation curve: best at round 3, flat after it.
    df = CR.credit(spark, sf01)
    feats = MO.credit_features(df)
    data = M.FeatureMatrix.fit(df, feats).transform(df.withColumn("label", F.col("TARGET").cast("double")), keep=["label"])
    curve = lambda model, rows: [[5.0, 4.0, 3.0][r] if r < 3 else 3.0 for r in range(model.getNumTrees)]
    res = M.fit_with_patience(data, data, patience=4, max_rounds=40, first_chunk=5, valid_curve=curve, train_curve=False, max_depth=2)
    assert res.best_round == 3
    assert len(res.valid_loss) == 7
    assert res.train_loss == []


def test_folds_of_few_rows_take_one_task(spark, odd, monkeypatch):
    """Every tree waits for a task per partition, however few rows there are."""

    class Fitted(Exception):
        pass

    class Learner:
        def fit(self, data):
            raise Fitted(data.rdd.getNumPartitions())

    monkeypatch.setattr(M, "gbt_regressor", lambda **settings: Learner())
    with pytest.raises(Fitted) as found:
        MO.cv_kfold(spark, odd)
    assert found.value.args == (1,)


def test_first_fit_is_long_enough_for_many_rows(spark, tmp_path, monkeypatch):
    """A fit that is too short is thrown away, so large tables begin with more rounds."""

    class Begun(Exception):
        pass

    def fit(train, valid, first_chunk=50, **settings):
        raise Begun(first_chunk)

    monkeypatch.setattr(M, "fit_with_patience", fit)
    for rows, least, most in ((500, 70, 100), (20_000, 121, 200)):
        made_up = spark.range(rows).selectExpr("id AS app_id", "CAST(id % 2 AS int) AS TARGET", "CAST(id AS double) AS AMT_CREDIT")
        made_up.write.parquet(f"{tmp_path}/{rows}/credit_apps.parquet")
        with pytest.raises(Begun) as begun:
            MO.train_early_stopping(spark, f"{tmp_path}/{rows}")
        assert least <= begun.value.args[0] <= most


def test_a_second_fit_is_as_long_as_the_first_calls_for(spark):
    """Made-up rows and a made-up curve that is best at round 6."""
    rows = spark.range(40).selectExpr("CAST(id % 2 AS double) AS label", "CAST(id AS double) AS x")
    data = M.FeatureMatrix.fit(rows, ["x"]).transform(rows, keep=["label"])
    grown = []
    curve = lambda model, rows: grown.append(model.getNumTrees) or [float(abs(r - 5)) for r in range(model.getNumTrees)]
    res = M.fit_with_patience(data, data, patience=4, max_rounds=40, first_chunk=9, valid_curve=curve, train_curve=False, max_depth=1)
    assert (grown, res.best_round, len(res.valid_loss)) == ([9, 13], 6, 10)
