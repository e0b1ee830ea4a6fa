"""Telecom churn jobs: categorical encoding and crosses over ``churn_accounts``.

Row order matters for label codes, so codes follow ``customerID`` ascending:
a value's code is its rank by the smallest customerID it appears with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.operators import encoding as EN
from pitwise.operators import samples as S
from pitwise.sources.tables import read_table

ENCODED = ["Contract", "InternetService", "PaymentMethod"]
CROSSED = ["SeniorCitizen", "Partner", "Dependents"]
ORDER_BY = "customerID"


def churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_accounts")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract, InternetService and PaymentMethod replaced by one 0/1 column per value."""
    df = churn(spark, data_dir)
    return EN.fit_one_hot(df, ENCODED).transform(df)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes by first appearance for Contract, InternetService and PaymentMethod."""
    df = churn(spark, data_dir).select("customerID", *ENCODED)
    return EN.fit_label_codes(df, ENCODED, [F.col(ORDER_BY)]).transform(df)


def _coded_crosses(df: DataFrame, crosses) -> DataFrame:
    crossed = EN.add_crosses(df.select("customerID", *CROSSED), crosses).select("customerID", *[n for n, _ in crosses])
    names = [n for n, _ in crosses]
    return EN.fit_label_codes(crossed, names, [F.col(ORDER_BY)]).transform(crossed)


def pairwise_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-coded crosses of each pair of SeniorCitizen, Partner, Dependents."""
    return _coded_crosses(churn(spark, data_dir), EN.pairwise_crosses(CROSSED))


def multi_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label-coded cross of SeniorCitizen, Partner and Dependents together."""
    return _coded_crosses(churn(spark, data_dir), [EN.cross_column(CROSSED)])


def prepare_churn(df: DataFrame) -> DataFrame:
    """Model input: numeric TotalCharges (blank is 0), a 0/1 label from Churn,
    the three pairwise crosses as text, Churn dropped and every other column kept."""
    crosses = EN.pairwise_crosses(CROSSED)
    out = df.withColumn("TotalCharges", S.coerce_numeric(F.col("TotalCharges"), 0.0)).withColumn(
        "label", S.binary_label(F.col("Churn"), ["Yes"])
    )
    return EN.add_crosses(out, crosses).drop("Churn")


def churn_prepare(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The prepared churn table, categorical columns kept for encoding; with
    ``output_dir`` it is also written there as parquet."""
    out = prepare_churn(churn(spark, data_dir))
    if output_dir:
        out.write.parquet(output_dir)
    return out
