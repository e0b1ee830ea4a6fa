"""Mobile behaviour-log jobs: hourly roll-ups, labelled user-item samples with
point-in-time behaviour counts, and a purchase model.

``behavior_log`` holds one row per user action; ``behavior_type`` 4 is a
purchase (the positive label). ``time`` is text ``yyyy-MM-dd H`` to the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.functions.dates import parse_time
from pitwise.operators import samples as S
from pitwise.operators import temporal as TP
from pitwise.operators.drift import distribution_gaps
from pitwise.operators.spec import stat_config_features
from pitwise.sources.tables import read_table

KEYS = ["user_id", "item_id", "time", "behavior_type"]
TIME_PATTERNS = ("yyyy-MM-dd H",)
WINDOWS = [1, 5, 7, 14, 30]
SPLIT_DAYS = {"train": "2014-12-17", "valid": "2014-12-18"}
BEHAVIOUR_SPEC = [{"col": "cnt", "stats": ["sum"], "condition": {"behavior_type": [1, 2, 3, 4]}, "is_window": 1}]


def behaviour_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def user_item_key() -> F.Column:
    return S.composite_key(F.col("user_id"), F.col("item_id"))


def rollup(log: DataFrame) -> DataFrame:
    """Actions per (user, item, hour text, behaviour), null keys left out."""
    r = S.behaviour_rollup(log, KEYS, "cnt")
    return r.select(user_item_key().alias("user_item_id"), *KEYS, "cnt")


def behaviour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per user, item, hour text and behaviour type."""
    return rollup(behaviour_log(spark, data_dir))


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with ``user_item_id`` = user id, '_', item id ('nan' for a null id)."""
    return behaviour_log(spark, data_dir).withColumn("user_item_id", user_item_key())


def hourly_rollup(log: DataFrame) -> DataFrame:
    """The roll-up with ``time`` parsed to the hour; rows whose time does not parse are left out."""
    r = rollup(log).withColumn("time", parse_time(F.col("time"), TIME_PATTERNS))
    return r.where(F.col("time").isNotNull())


def timed_actions(log: DataFrame) -> DataFrame:
    """Actions with a known user, item and hour."""
    known = log.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return known.withColumn("time", parse_time(F.col("time"), TIME_PATTERNS)).where(F.col("time").isNotNull())


def daily_candidates(actions: DataFrame, day: str) -> DataFrame:
    """The distinct (user, item) with any action in the 30 days before ``day``: their
    action counts, named as in ``training_samples``, and ``label``, whether the user
    bought the item on the day.

    One grouping of the log gives all of it; no pair is joined with its history.
    """
    t, start = F.col("time"), F.lit(day).cast("timestamp_ntz")
    since = lambda days: t >= TP.days_before(start, days)
    counts = [
        F.count_if((t < start) & since(w) & (F.col("behavior_type") == b)).alias(f"f_behavior_type{b}_{w}D_cnt_sum") for w in WINDOWS for b in (1, 2, 3, 4)
    ]
    bought = F.max(((t >= start) & (F.col("behavior_type") == 4)).cast("int"))
    in_reach = actions.where(since(max(WINDOWS)) & (t < F.timestamp_add("DAY", F.lit(1), start)))
    pairs = in_reach.groupBy("user_id", "item_id").agg(*counts, bought.alias("label"), F.count_if(t < start).alias("__seen"))
    return pairs.where(F.col("__seen") > 0).drop("__seen")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, means and the largest gap between the distributions of each feature on the two days."""
    samples = training_samples(behaviour_log(spark, data_dir))
    features = [c for c in samples.columns if c.startswith("f_behavior_type")]
    return distribution_gaps(samples, F.col("split") == "valid", features, ("train", "valid"))


def training_samples(log: DataFrame) -> DataFrame:
    """Labelled samples of both splits with behaviour counts over 1, 5, 7, 14 and 30 days.

    Samples are the distinct (user, item, label) among one day's actions,
    stamped at that midnight; features count the pair's actions of each
    behaviour in ``[sample_date - w days, sample_date)``.
    """
    parsed = timed_actions(log)
    label = S.binary_label(F.col("behavior_type"), [4])
    samples = None
    for split, day in SPLIT_DAYS.items():
        s = S.daily_samples(parsed, day, ["user_id", "item_id"], label).withColumn("split", F.lit(split))
        samples = s if samples is None else samples.unionByName(s)
    samples = samples.select("split", user_item_key().alias("user_item_id"), "user_id", "item_id", "label", "sample_date")
    events = hourly_rollup(log)
    feats = stat_config_features(BEHAVIOUR_SPEC, WINDOWS, event_columns=events.columns)
    roles = TP.Roles("user_item_id", "sample_date", "user_item_id", "time")
    return TP.point_in_time_features(samples, events, feats, roles, closed=False)


def behaviour_training_samples(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train (2014-12-17) and validation (2014-12-18) samples with behaviour
    counts; with ``output_dir`` both splits are written there as parquet in one
    pass, partitioned by split (``split=train``, ``split=valid``)."""
    out = training_samples(behaviour_log(spark, data_dir))
    if output_dir:
        out.write.partitionBy("split").parquet(output_dir)
    return out
