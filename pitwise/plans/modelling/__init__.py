"""Boosted-tree modelling jobs over ``credit_apps`` (default label ``TARGET``),
``embeddings`` (ten classes) and the behaviour-log samples.

Spark's tree learner runs several jobs per tree, so model sizes here are
chosen for jobs that finish in minutes; every size is a parameter.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pitwise.operators import metrics as MT
from pitwise.operators import models as M
from pitwise.operators import tuning as TU
from pitwise.operators.samples import numeric_columns
from pitwise.plans import behaviour as BH
from pitwise.session import kept_dir
from pitwise.sources.tables import read_table

ID, LABEL = "app_id", "TARGET"
SEED = 42


def credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_apps")


def credit_features(df: DataFrame, exclude: tuple[str, ...] = (ID, LABEL)) -> list[str]:
    return numeric_columns(df, exclude)


def _labelled_matrix(df: DataFrame, features: list[str], label: str) -> tuple[M.FeatureMatrix, DataFrame]:
    fm = M.FeatureMatrix.fit(df, features)
    data = fm.transform(df.withColumn("label", F.col(label).cast("double")), keep=[ID, "label"])
    return fm, data.withColumn("split", M.seeded_split(data, [ID], 0.2, SEED))


def default_model(spark: SparkSession, data_dir: str, n_trees: int = 80, max_depth: int = 2):
    """The boosted default classifier (log loss) fit on the seeded 80%, its features and all rows.

    Shallow trees with at least 20 rows per leaf: Spark's first tree enters
    with full weight, so deep trees overfit a few thousand rows at once.
    """
    df = credit(spark, data_dir)
    fm, data = _labelled_matrix(df, credit_features(df), LABEL)
    data = data.cache()
    clf = M.gbt_classifier(max_iter=n_trees, max_depth=max_depth, step_size=0.1, seed=SEED, minInstancesPerNode=20)
    return clf.fit(data.where(F.col("split") == "train")), fm, data


def train_binary(spark: SparkSession, data_dir: str, n_trees: int = 80, max_depth: int = 2) -> DataFrame:
    """The chance of default of every application, by ``default_model``."""
    model, _, data = default_model(spark, data_dir, n_trees, max_depth)
    return M.score_binary(model, data, [ID, "split"])


def train_regression(spark: SparkSession, data_dir: str, n_trees: int = 50) -> DataFrame:
    """Boosted squared-error regressor for AMT_GOODS_PRICE on rows where it is known."""
    df = credit(spark, data_dir).where(F.col("AMT_GOODS_PRICE").isNotNull())
    _, data = _labelled_matrix(df, credit_features(df, (ID, LABEL, "AMT_GOODS_PRICE")), "AMT_GOODS_PRICE")
    data = data.cache()
    model = M.gbt_regressor(max_iter=n_trees, step_size=0.1, seed=SEED).fit(data.where(F.col("split") == "train"))
    return model.transform(data).select(ID, "split", "prediction")


def train_early_stopping(spark: SparkSession, data_dir: str, patience: int = 20, max_rounds: int = 1000) -> DataFrame:
    """Per boosting round, train and validation log loss of a default model that
    stops once the validation loss has not improved for ``patience`` rounds."""
    df = credit(spark, data_dir)
    count = df.count()
    _, data = _labelled_matrix(M.training_rows(df, [ID], count=count), credit_features(df), LABEL)
    data = data.cache()
    res = M.fit_with_patience(
        data.where(F.col("split") == "train"), data.where(F.col("split") == "test"),
        patience=patience, max_rounds=max_rounds, first_chunk=2 * patience + M.usual_rounds(count), max_depth=5, step_size=0.05, seed=SEED,
    )
    rows = [(r + 1, res.train_loss[r], res.valid_loss[r], r + 1 == res.best_round) for r in range(len(res.valid_loss))]
    return spark.createDataFrame(rows, "round int, train_loss double, valid_loss double, best boolean")


def cv_stratified(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five folds, each TARGET class dealt out evenly by a seeded hash."""
    df = credit(spark, data_dir).select(ID, LABEL)
    return M.stratified_folds(df, ID, LABEL, k, SEED).select(ID, "fold")


def cv_kfold(spark: SparkSession, data_dir: str, k: int = 5, n_trees: int = 30) -> DataFrame:
    """Per fold, its size and the RMSE of a goods-price regressor fit on the other folds."""
    df = credit(spark, data_dir).where(F.col("AMT_GOODS_PRICE").isNotNull())
    fm = M.FeatureMatrix.fit(df, credit_features(df, (ID, LABEL, "AMT_GOODS_PRICE")))
    rows = M.training_rows(M.shuffled_folds(df, ID, k, SEED), [ID]).withColumn("label", F.col("AMT_GOODS_PRICE"))
    data = fm.transform(rows, keep=[ID, "label", "fold"]).cache()

    def one(f: int) -> tuple[int, int, float]:
        model = M.gbt_regressor(max_iter=n_trees, step_size=0.1, seed=SEED).fit(data.where(F.col("fold") != f))
        held = model.transform(data.where(F.col("fold") == f))
        row = held.agg(F.count(F.lit(1)), F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()
        return f, int(row[0]), float(row[1])

    with ThreadPoolExecutor(max_workers=k) as pool:
        rows = list(pool.map(one, range(k)))
    return spark.createDataFrame(rows, "fold int, n_rows bigint, rmse double")


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of EXT_SOURCE_3 as a score for no default (TARGET = 0)."""
    df = credit(spark, data_dir)
    auc = MT.binary_auc(df, F.col("EXT_SOURCE_3"), F.col(LABEL) == 0)
    return auc.select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"), "n_rows")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by actual TARGET and the prediction EXT_SOURCE_2 < 0.2, zeros included."""
    df = credit(spark, data_dir).where(F.col("EXT_SOURCE_2").isNotNull())
    return MT.confusion_counts(df, F.col(LABEL), (F.col("EXT_SOURCE_2") < 0.2).cast("int"), [0, 1])


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def train_multiclass(spark: SparkSession, data_dir: str, n_trees: int = 15) -> DataFrame:
    """One boosted model per embedding class, trained on labelled train rows;
    every vector gets normalised class probabilities and the most likely class."""
    df = embeddings(spark, data_dir)
    classes = sorted(r[0] for r in df.where(F.col("label").isNotNull()).select("label").distinct().collect())
    # A missing vector is scored as all elements below the observed minimum.
    stats = df.agg(F.min(F.array_min("embedding")).alias("lo"), F.max(F.size("embedding")).alias("dim")).first()
    fill = F.array_repeat(F.lit(float((stats["lo"] or 0.0) - 1.0)), int(stats["dim"] or 1))
    vec = F.coalesce(F.col("embedding").cast("array<double>"), fill)
    # The trees need classes numbered from 0 without a gap; predictions go back to the labels.
    number = F.array_position(F.array(*[F.lit(int(c)) for c in classes]), F.col("label").cast("int")) - 1
    data = df.select("vec_id", number.cast("double").alias("label"), array_to_vector(vec).alias("features"), F.col("embedding").isNotNull().alias("__has"))
    data = data.withColumn("split", M.seeded_split(data, ["vec_id"], 0.2, SEED)).cache()
    clf = M.gbt_classifier(max_iter=n_trees, max_depth=4, step_size=0.1, seed=SEED)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull() & F.col("__has"))
    model = M.fit_one_vs_rest(train, clf, parallelism=5)
    return M.score_one_vs_rest(model, data, ["vec_id", "split"], classes).select("vec_id", "split", "probability", "prediction")


def auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class c, the AUC of embedding element c for label = c, and their unweighted mean."""
    df = embeddings(spark, data_dir).where(F.col("label").isNotNull())
    classes = sorted(r[0] for r in df.select("label").distinct().collect())
    per = df.select("label", "embedding", F.explode(F.array(*[F.lit(int(c)) for c in classes])).alias("class"))
    per = per.select("class", F.element_at("embedding", F.col("class") + 1).cast("double").alias("score"), (F.col("label") == F.col("class")).alias("pos"))
    aucs = MT.binary_auc(per, F.col("score"), F.col("pos"), ["class"]).select(F.col("class").cast("int").alias("class"), "auc")
    mean = aucs.agg(F.lit(None).cast("int").alias("class"), F.avg("auc").alias("auc"))
    return aucs.unionByName(mean)


def credit_model_tuning(
    spark: SparkSession, data_dir: str, n_trials: int = 100, space: dict | None = None, output_dir: str | None = None
) -> DataFrame:
    """Seeded search over depth, trees, learning rate, feature and row fractions
    and rows per leaf, scored by mean ROC AUC over five stratified folds (seed
    42); the best trial is refitted on all rows. With ``output_dir`` the model
    and the trials table are saved there."""
    df = credit(spark, data_dir)
    fm = M.FeatureMatrix.fit(df, credit_features(df))
    folded = M.stratified_folds(df, ID, LABEL, 5, SEED).withColumn("label", F.col(LABEL).cast("double"))
    data = fm.transform(folded, keep=["label", "fold"])
    res = TU.tune_boosted_trees(spark, data, n_trials=n_trials, k=5, seed=SEED, space=space)
    if output_dir:
        res.model.write().save(os.path.join(output_dir, "model"))
        res.trials.write.parquet(os.path.join(output_dir, "trials"))
    return res.trials
