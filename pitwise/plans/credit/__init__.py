"""Credit application jobs: cleaning, encoding, scaling and feature selection
over ``credit_apps`` (one row per application, ``app_id`` unique, label ``TARGET``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.operators import cleaning as CL
from pitwise.operators import encoding as EN
from pitwise.operators import samples as S
from pitwise.sources.tables import read_table

ID, LABEL = "app_id", "TARGET"
AMOUNT_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_EMPLOYED"]
SCALED_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_BIRTH"]
SELECTION_PARAMS = {"missing_threshold": 0.6, "variance_threshold": 0.0, "corr_threshold": 0.975}


def credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_apps")


def features_of(df: DataFrame) -> list[str]:
    """Every column except the id and the label, in table order."""
    return [c for c in df.columns if c not in (ID, LABEL)]


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every column that has nulls, ranked."""
    return CL.missing_report(credit(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Columns whose rounded missing percentage is at least 60, with that percentage.

    With ``output_dir`` the table without them is written there as parquet.
    """
    df = credit(spark, data_dir)
    kept, dropped = CL.drop_sparse_columns(df, 0.6)
    if output_dir:
        kept.write.parquet(output_dir)
    return spark.createDataFrame(dropped, "column_name string, missing_pct double")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every null becomes -999 (text columns get '-999')."""
    return CL.fill_constant(credit(spark, data_dir), -999)


def _fill(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    df = credit(spark, data_dir)
    return CL.FillMissing(strategy, features_of(df)).fit(df).transform(df)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features get the column mean (as double), text the most frequent value."""
    return _fill(spark, data_dir, "mean")


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features get the exact median (as double), text the most frequent value."""
    return _fill(spark, data_dir, "median")


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature gets its most frequent value, ties to the smallest; types kept."""
    return _fill(spark, data_dir, "most_frequent")


def iqr_inlier_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell of four amount columns: inside three IQRs of the quartiles."""
    df = credit(spark, data_dir)
    return CL.iqr_fences(df, AMOUNT_COLUMNS, 3.0).mask(df, keep=[ID])


def outlier_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose four amount cells are all inliers."""
    df = credit(spark, data_dir)
    return CL.iqr_fences(df, AMOUNT_COLUMNS, 3.0).delete(df)


def outlier_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers and nulls of four amount columns replaced by the mean of the inliers."""
    df = credit(spark, data_dir)
    fences = CL.iqr_fences(df, AMOUNT_COLUMNS, 3.0)
    return fences.replace(df.select(ID, *AMOUNT_COLUMNS), "mean")


def oversample_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults (TARGET = 1) appear eleven times with copy 0..10, others once."""
    df = credit(spark, data_dir)
    return S.oversample(df, F.col(LABEL) == 1, 10)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three columns standardised with the population deviation."""
    df = credit(spark, data_dir).select(ID, *SCALED_COLUMNS)
    return EN.fit_standard_scale(df, SCALED_COLUMNS).transform(df)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three columns rescaled to 0..1."""
    df = credit(spark, data_dir).select(ID, *SCALED_COLUMNS)
    return EN.fit_minmax_scale(df, SCALED_COLUMNS).transform(df)


def project_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature column's kind (numeric, string or other) and 1-based position."""
    df = credit(spark, data_dir)
    return spark.createDataFrame(S.column_kinds(df, (ID, LABEL)), "column_name string, kind string, position int")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 train/test split by a hash of app_id."""
    return S.holdout_split(credit(spark, data_dir).select(ID), [ID], 0.2, seed)
