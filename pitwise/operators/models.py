"""Boosted-tree training, scoring and cross-validation with Spark ML.

Spark's tree learners reject missing feature values, so ``FeatureMatrix``
fills each feature's nulls with a value below its fitted minimum: missing
values then fall on one side of every split, as a dedicated missing branch
would send them. Folds and splits are seeded functions of the row ids, so the
same data gives the same assignment whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.operators.samples import seeded_unit
from pitwise.operators.timeline import rank_within_groups


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


@dataclass
class FeatureMatrix:
    """Assembles numeric features into one vector column, nulls filled below the minimum."""

    features: list[str]
    fills: dict[str, float]
    output: str = "features"

    def save(self, spark, path: str) -> None:
        from pitwise.operators.persist import save_params

        save_params(spark, {"features": self.features, "fills": self.fills, "output": self.output}, path)

    @classmethod
    def load(cls, spark, path: str) -> FeatureMatrix:
        from pitwise.operators.persist import load_params

        return cls(**load_params(spark, path))

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], output: str = "features") -> FeatureMatrix:
        row = df.agg(*[F.min(_q(c)).alias(f"lo{i}") for i, c in enumerate(features)], *[F.max(_q(c)).alias(f"hi{i}") for i, c in enumerate(features)]).first()
        fills = {}
        for i, c in enumerate(features):
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            fills[c] = -1.0 if lo is None else float(lo) - (float(hi) - float(lo)) - 1.0
        return cls(list(features), fills, output)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        filled = df.select(*[_q(k) for k in keep], *[F.coalesce(_q(c).cast("double"), F.lit(self.fills[c])).alias(c) for c in self.features])
        return VectorAssembler(inputCols=self.features, outputCol=self.output).transform(filled).select(*[_q(k) for k in keep], self.output)


#: Training rows that one task handles.
ROWS_PER_TASK = 100_000


def training_rows(rows: DataFrame, ids: Sequence[str], order: Sequence[str] = (), count: int | None = None) -> DataFrame:
    """``rows`` in as few partitions as their number calls for, ordered by ``ids`` and then ``order``.

    Each tree takes several short jobs with a task for every partition, so more
    partitions than the rows need only add waiting. Split points come from a seeded
    sample, which is the same only for the same rows in the same places; the places
    depend on nothing but the rows. ``count`` is their number, if it is known.
    """
    count = rows.count() if count is None else count
    places = max(1, -(-count // ROWS_PER_TASK))
    return rows.repartition(places, *[_q(c) for c in ids]).sortWithinPartitions(*[_q(c) for c in (*ids, *order)])


def seeded_split(df: DataFrame, id_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42) -> Column:
    """'train' or 'test' from a seeded hash of the ids."""
    return F.when(seeded_unit([_q(c) for c in id_cols], seed) < test_fraction, "test").otherwise("train")


def class_probability(col: str = "probability", index: int = 1) -> Column:
    return vector_to_array(F.col(col))[index]


def gbt_classifier(max_iter: int = 50, max_depth: int = 5, step_size: float = 0.1, seed: int = 42, **kw) -> GBTClassifier:
    return GBTClassifier(maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, seed=seed, lossType="logistic", **kw)


def gbt_regressor(max_iter: int = 50, max_depth: int = 5, step_size: float = 0.1, seed: int = 42, **kw) -> GBTRegressor:
    return GBTRegressor(maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, seed=seed, lossType="squared", **kw)


def score_binary(model, data: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Probability of class 1 and the 0/1 prediction (probability >= 0.5)."""
    p = class_probability()
    out = model.transform(data).select(*[_q(k) for k in keep], p.alias("probability"))
    return out.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


@dataclass
class Scorer:
    """A boosted classifier with its features, or one probability for all rows when
    there is nothing to tell apart: no feature, or training rows of one label or none."""

    matrix: FeatureMatrix | None
    model: GBTClassificationModel | None
    constant: float | None = None

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], ids: Sequence[str], label: str = "label", seed: int = 42, weight: str | None = None, **params
    ) -> Scorer:
        """Learn from the rows whose label is 0 or 1. ``ids`` name a row, and each
        row counts ``weight`` times, or once."""
        known = rows.where(_q(label).isin(0, 1))
        mean = F.try_divide(F.sum(_q(label) * _q(weight)), F.sum(_q(weight))) if weight else F.avg(_q(label))
        low, high, mean, count = known.agg(F.min(_q(label)), F.max(_q(label)), mean, F.count(_q(label))).first()
        if low == high or not features:
            return cls(None, None, mean)
        matrix = FeatureMatrix.fit(known, features)
        placed = training_rows(known, ids, [label], count)
        if weight:
            params["weightCol"] = weight
        data = matrix.transform(placed.withColumn("label", _q(label).cast("double")), keep=["label", *([weight] if weight else [])])
        return cls(matrix, gbt_classifier(seed=seed, **params).fit(data))

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` and the ``probability`` of label 1."""
        if self.model is None:
            return rows.select(*[_q(k) for k in keep], F.lit(self.constant).cast("double").alias("probability"))
        return score_binary(self.model, self.matrix.transform(rows, keep=keep), keep).drop("prediction")

    def save(self, spark, path: str) -> None:
        from pitwise.operators.persist import save_params

        save_params(spark, {"constant": self.constant}, f"{path}/constant")
        if self.model is not None:
            self.matrix.save(spark, f"{path}/features")
            self.model.write().save(f"{path}/model")


def walk_forward(
    rows: DataFrame, period: str, periods: Sequence[str], features: Sequence[str], ids: Sequence[str], label: str, keep: Sequence[str],
    parallelism: int = 4, **params,
) -> tuple[dict[str, Scorer], DataFrame]:
    """Score each of ``periods`` with a model that learned from the rows of earlier periods only.

    Periods compare as text, and ``rows`` may reach further back than the first of
    them. Returns the models by period and the columns ``keep`` with ``probability``.
    Every model reads all earlier rows, so store ``rows`` partitioned by ``period``.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        fit = lambda p: Scorer.fit(rows.where(_q(period) < p), features, ids, label, **params)
        models = dict(zip(periods, pool.map(fit, periods)))
    parts = [model.score(rows.where(_q(period) == p), keep) for p, model in models.items()]
    return models, reduce(DataFrame.unionByName, parts)


def fit_one_vs_rest(data: DataFrame, classifier: GBTClassifier, parallelism: int = 4):
    """One boosted binary model per class."""
    return OneVsRest(classifier=classifier, parallelism=parallelism).fit(data)


def score_one_vs_rest(model, data: DataFrame, keep: Sequence[str], classes: Sequence[int]) -> DataFrame:
    """Per-class probabilities that sum to 1 and the most likely class (ties to the smaller).

    Each binary model's margin m gives p = sigmoid(2m); the class scores are
    normalised to sum to one.
    """
    raw = vector_to_array(F.col("rawPrediction"))
    scored = model.transform(data).select(*[_q(k) for k in keep], raw.alias("__m"))
    sig = F.transform(F.col("__m"), lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m)))
    scored = scored.withColumn("__s", sig)
    total = F.aggregate(F.col("__s"), F.lit(0.0), lambda a, x: a + x)
    scored = scored.withColumn("probability", F.transform(F.col("__s"), lambda x: x / total))
    best = F.array_max(F.col("probability"))
    pos = F.array_position(F.col("probability"), best) - 1
    cls = F.element_at(F.array(*[F.lit(int(c)) for c in classes]), (pos + 1).cast("int"))
    return scored.withColumn("prediction", cls.cast("int")).drop("__m", "__s")


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Folds 0..k-1 spread evenly within each class: rows are ranked within
    their class by a seeded hash of the id and dealt out in turn, so fold sizes
    in a class differ by at most one."""
    h = F.xxhash64(F.lit(int(seed)), _q(id_col))
    ranked = rank_within_groups(df.withColumn("__h", h), [label], [F.col("__h"), _q(id_col)], name="__r")
    return ranked.withColumn(name, F.pmod(F.col("__r") - 1, F.lit(k)).cast("int")).drop("__h", "__r")


def shuffled_folds(df: DataFrame, id_col: str, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Folds 0..k-1 by rank of a seeded hash of the id; sizes within one."""
    h = F.xxhash64(F.lit(int(seed)), _q(id_col))
    ranked = rank_within_groups(df.withColumn("__h", h), [], [F.col("__h"), _q(id_col)], name="__r")
    return ranked.withColumn(name, F.pmod(F.col("__r") - 1, F.lit(k)).cast("int")).drop("__h", "__r")


def logistic_losses(model: GBTClassificationModel, data: DataFrame) -> list[float]:
    """Mean log loss after each boosting round.

    Spark's logistic loss is twice the log loss of p = sigmoid(2 * margin).
    """
    return [x / 2.0 for x in model.evaluateEachIteration(data)]


@dataclass
class EarlyStopResult:
    model: GBTClassificationModel
    train_loss: list[float]
    valid_loss: list[float]
    best_round: int


def stop_round(valid_loss: Sequence[float], patience: int) -> int | None:
    """First round r (1-based) at which no round in r-patience+1..r improved on
    the best loss of the rounds before them; None if training should go on."""
    for r in range(patience + 1, len(valid_loss) + 1):
        if min(valid_loss[r - patience : r]) >= min(valid_loss[: r - patience]):
            return r
    return None


def usual_rounds(rows: int) -> int:
    """Rounds within which boosting at a learning rate of 0.05 is usually at its best.

    Larger tables take more rounds before the trees learn noise. A fit that turns out
    too short starts again from the first tree, which costs more than some spare trees.
    """
    return max(50, round(60 * math.log10(max(rows, 1) / 300)))


def fit_with_patience(
    train: DataFrame,
    valid: DataFrame,
    *,
    patience: int = 20,
    max_rounds: int = 1000,
    first_chunk: int = 50,
    valid_curve: Callable[[GBTClassificationModel, DataFrame], list[float]] | None = None,
    train_curve: bool = True,
    **params,
) -> EarlyStopResult:
    """Boost until the validation curve stalls for ``patience`` rounds.

    ``valid_curve(model, valid)`` gives one value per round, lower is better;
    by default it is the validation log loss. Spark trees cannot be grown
    further after a fit, so a fit that was too short starts again with up to twice
    the rounds, but not far beyond what its best round calls for: boosting is
    deterministic (no row or feature sampling), so the first r trees of a
    longer fit equal an r-round fit. Each chunk's curve comes from one pass
    over the validation rows. With ``train_curve`` off, ``train_loss`` is
    left empty.
    """
    curve = valid_curve or logistic_losses
    rounds = min(first_chunk, max_rounds)
    while True:
        model = gbt_classifier(max_iter=rounds, **params).fit(train)
        vl = curve(model, valid)
        stop = stop_round(vl, patience)
        if stop is not None or rounds >= max_rounds:
            n = stop or rounds
            tl = logistic_losses(model, train)[:n] if train_curve else []
            vl = vl[:n]
            best = min(range(n), key=lambda i: (vl[i], i)) + 1
            return EarlyStopResult(model, tl, vl, best)
        best = vl.index(min(vl)) + 1
        rounds = min(rounds * 2, best + patience + best // 2, max_rounds)
