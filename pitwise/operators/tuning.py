"""Hyperparameter search for boosted trees.

Each trial draws a parameter set from seeded ranges (learning rate on a log
scale) and is scored by the mean ROC AUC over stratified folds; folds of a
trial are fitted in parallel driver threads, each fit a set of Spark jobs. The
best trial (ties: the earliest) is refitted on all rows. The result is a trials
table plus the refitted model.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.operators import metrics as MT
from pitwise.operators import models as M

# Default search space: (low, high) per parameter; learning_rate is drawn on a log scale.
DEFAULT_SPACE = {
    "max_depth": (3, 10),
    "n_trees": (100, 1000),
    "learning_rate": (0.01, 0.5),
    "feature_fraction": (0.1, 1.0),
    "row_fraction": (0.1, 1.0),
    "min_rows_leaf": (5, 30),
}
INT_PARAMS = ("max_depth", "n_trees", "min_rows_leaf")


def draw(space: Mapping[str, tuple[float, float]], rng: random.Random) -> dict[str, float]:
    out = {}
    for name, (lo, hi) in space.items():
        if name in INT_PARAMS:
            out[name] = rng.randint(int(lo), int(hi))
        elif name == "learning_rate":
            out[name] = math.exp(rng.uniform(math.log(lo), math.log(hi)))
        else:
            out[name] = rng.uniform(lo, hi)
    return out


def _classifier(p: Mapping[str, float], seed: int):
    return M.gbt_classifier(
        max_iter=int(p["n_trees"]), max_depth=int(p["max_depth"]), step_size=float(p["learning_rate"]), seed=seed,
        featureSubsetStrategy=str(float(p["feature_fraction"])), subsamplingRate=float(p["row_fraction"]),
        minInstancesPerNode=int(p["min_rows_leaf"]),
    )


@dataclass
class TuningResult:
    trials: DataFrame
    best_params: dict[str, float]
    model: object = field(repr=False)


def tune_boosted_trees(
    spark: SparkSession,
    data: DataFrame,
    *,
    n_trials: int,
    k: int = 5,
    seed: int = 42,
    space: Mapping[str, tuple[float, float]] | None = None,
    parallelism: int = 5,
) -> TuningResult:
    """``data`` has ``features``, ``label`` and ``fold`` (0..k-1) columns."""
    space = dict(space or DEFAULT_SPACE)
    rng = random.Random(seed)
    data = data.cache()
    rows = []
    for trial in range(n_trials):
        p = draw(space, rng)

        def fold_auc(f: int, p=p) -> float | None:
            model = _classifier(p, seed).fit(data.where(F.col("fold") != f))
            scored = M.score_binary(model, data.where(F.col("fold") == f), ["label"])
            return MT.binary_auc(scored, F.col("probability"), F.col("label") == 1).first()["auc"]

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            aucs = [a for a in pool.map(fold_auc, range(k)) if a is not None]
        score = sum(aucs) / len(aucs) if aucs else None
        rows.append((trial, int(p["max_depth"]), int(p["n_trees"]), float(p["learning_rate"]), float(p["feature_fraction"]),
                     float(p["row_fraction"]), int(p["min_rows_leaf"]), score))
    scored = [r for r in rows if r[-1] is not None]
    best = max(scored, key=lambda r: (r[-1], -r[0])) if scored else rows[0]
    table = [(*r, r[0] == best[0]) for r in rows]
    trials = spark.createDataFrame(
        table,
        "trial int, max_depth int, n_trees int, learning_rate double, feature_fraction double, row_fraction double, min_rows_leaf int, cv_auc double, best boolean",
    )
    names = ["max_depth", "n_trees", "learning_rate", "feature_fraction", "row_fraction", "min_rows_leaf"]
    best_params = dict(zip(names, best[1:7]))
    model = _classifier(best_params, seed).fit(data)
    data.unpersist()
    return TuningResult(trials, best_params, model)


def evaluate(df: DataFrame, metric: str, label: str = "label", prediction: str = "prediction", probability: str = "probability") -> float | None:
    """Score predictions by name: roc_auc (binary, exact), accuracy, f1, logloss
    (classification, Spark's evaluator), mse, rmse, mae, r2 (regression)."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

    if metric == "roc_auc":
        return MT.binary_auc(df, F.col(probability), F.col(label) == 1).first()["auc"]
    if metric in ("accuracy", "f1", "logLoss", "logloss"):
        name = "logLoss" if metric.lower() == "logloss" else metric
        return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, probabilityCol=probability, metricName=name).evaluate(df)
    if metric in ("mse", "rmse", "mae", "r2"):
        return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName=metric).evaluate(df)
    raise ValueError(f"unknown metric {metric!r}")


def folds_for(df: DataFrame, id_col: str, label: str, k: int, seed: int, stratified: bool) -> DataFrame:
    return M.stratified_folds(df, id_col, label, k, seed) if stratified else M.shuffled_folds(df, id_col, k, seed)


__all__: Sequence[str] = ["DEFAULT_SPACE", "TuningResult", "draw", "evaluate", "folds_for", "tune_boosted_trees"]
