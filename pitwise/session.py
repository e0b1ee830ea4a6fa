"""Session helpers.

Jobs take a ``SparkSession`` from the caller; these helpers only cover what a
job needs to read from it (the shared checkpoint folder) and a builder for
local runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pitwise") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC times."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
    return value or None


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate files (saved models, lineage cuts).

    It lives under the shared ``spark.checkpoint.dir`` when one is set; a local
    session without one gets a new temporary folder. A cluster session without a
    shared folder is an error, since executors cannot read a driver-local path.
    """
    import os
    import tempfile
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return os.path.join(base, f"{name}-{uuid.uuid4().hex}")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"pitwise-{name}-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder")


_kept: dict[tuple[str, str], str] = {}


def kept_dir(spark: SparkSession, name: str) -> str:
    """A folder that later jobs find again under the same name.

    It lasts as long as the shared ``spark.checkpoint.dir``, or as the application
    where a local session has none.
    """
    import os

    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return os.path.join(base, name)
    key = (spark.sparkContext.applicationId, name)
    if key not in _kept:
        _kept[key] = scratch_dir(spark, name)
    return _kept[key]


def materialize(df):
    """Write ``df`` once to the checkpoint folder and read it back.

    Used where a plan reads the same intermediate twice and both reads must see
    identical partitions (range partitioning samples its input, so two
    evaluations may draw different bounds). This also cuts the lineage, so a
    lost executor does not recompute the upstream plan.
    """
    import tempfile

    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            base = tempfile.mkdtemp(prefix="pitwise-checkpoint-")
        sc.setCheckpointDir(base)
    return df.checkpoint(eager=True)
