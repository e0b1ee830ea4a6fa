"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
comparison helper.

The folder holding the scale-factor table folders comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "cust_events", "sample_points", "behavior_log", "mobile_items", "dealer_orders",
    "loan_orders", "churn_accounts", "credit_apps", "embeddings",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="pitwise-test-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("pitwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder")
    return path


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(r: tuple) -> tuple:
    def one(x):
        if x is None:
            return (True, "", 0)
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (False, "number", round(float(x), 3))
        return (False, str(type(x)), x)

    return tuple(one(x) for x in r)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def same_value(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(same_value(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got[cols]), rows_of(expected[cols])
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(same_value(p, q) for p, q in zip(x, y)), (x, y)
