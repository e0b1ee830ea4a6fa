"""Loan application jobs over ``loan_orders``: time parsing and calendar
columns, per-borrower deduplication, snapshot features at a cut-off and a
catalog SQL source.

``create_time`` is text ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.functions import dates as D
from pitwise.operators import dedup as DD
from pitwise.operators import snapshots as SN
from pitwise.sources.catalog import catalog_query
from pitwise.sources.tables import read_table

CUTOFF = dt.datetime(2020, 12, 10)
ANCHORS = {"p1": dt.datetime(2022, 3, 25, 23, 21, 52), "p2": dt.datetime(2022, 2, 15, 8, 51, 2)}
WINDOWS = [7, 90, 180, 360]


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_orders")


def created(df: DataFrame) -> Column:
    return D.parse_time(F.col("create_time"))


def normalize_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """create_time parsed to a timestamp; text in neither form fails the job."""
    df = loans(spark, data_dir)
    return df.select("uid", "order_no", D.parse_time_strict(F.col("create_time")).alias("create_time"))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day (first 10 characters) and year-month (first 7) labels of create_time."""
    df = loans(spark, data_dir)
    return df.select("uid", "order_no", F.substring("create_time", 1, 10).alias("time_day"), F.substring("create_time", 1, 7).alias("year_month"))


def period_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month start (time of day kept), quarter and year starts (midnight) and quarter number."""
    df = loans(spark, data_dir).select("uid", "order_no", D.parse_time_strict(F.col("create_time")).alias("create_time"))
    t = F.col("create_time")
    return df.select(
        "uid", "order_no", "create_time",
        D.month_start_keep_time(t).alias("month_start"),
        D.quarter_start(t).alias("quarter_start"),
        D.year_start(t).alias("year_start"),
        F.quarter(t).alias("quarter"),
    )


def elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days (floored exact spans), days / 30 and days / 365 from create_time to the cut-off."""
    df = loans(spark, data_dir)
    d = D.days_between(created(df), F.lit(CUTOFF).cast("timestamp_ntz"))
    return df.select("uid", "order_no", d.alias("diff_days"), (d / 30.0).alias("diff_months"), (d / 365.0).alias("diff_years"))


def shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """create_time plus 7 days, plus and minus one month, plus one year; month ends clamp."""
    df = loans(spark, data_dir)
    t = created(df)
    return df.select(
        "uid", "order_no",
        D.shift(t, "DAY", 7).alias("plus_7d"),
        D.shift(t, "MONTH", 1).alias("plus_1m"),
        D.shift(t, "YEAR", 1).alias("plus_1y"),
        D.shift(t, "MONTH", -1).alias("minus_1m"),
    )


def anchor_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and months from create_time to the anchors p1 and p2."""
    df = loans(spark, data_dir)
    return df.select("uid", "order_no", *D.anchor_distance_parts(created(df), "create_time", ANCHORS))


def _ordering(df: DataFrame) -> list[Column]:
    return [created(df), F.col("order_no")]


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's earliest application (ties: smallest order_no)."""
    df = loans(spark, data_dir)
    return DD.keep_first(df, ["uid"], _ordering(df))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's latest application (ties: largest order_no)."""
    df = loans(spark, data_dir)
    return DD.keep_last(df, ["uid"], _ordering(df))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    df = loans(spark, data_dir)
    return df.withColumn("__t", created(df))


def loan_recency_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the last application, and the last overdue one, to the cut-off."""
    df = _timed(spark, data_dir)
    out = SN.recency_features(
        df, "uid", "__t", CUTOFF,
        last_values={"last_order_no": "order_no", "last_amount": "application_amount"},
        tie_break="order_no",
        flags={"overdue": F.col("has_overdue") == 1},
    )
    return out.select("uid", "last_days", "last_order_no", "last_amount", "overdue_last_days")


def loan_window_stats() -> dict:
    """Per window: application count, amount sum, mean and max, overdue count."""
    return {
        "orders": ("count", F.lit(1)),
        "amount_sum": ("sum", F.col("application_amount")),
        "amount_mean": ("mean", F.col("application_amount")),
        "amount_max": ("max", F.col("application_amount")),
        "overdue": ("count_if", F.col("has_overdue") == 1),
    }


def loan_window_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and amounts over trailing 7, 90, 180 and 360 days before the cut-off."""
    return SN.snapshot_window_features(_timed(spark, data_dir), "uid", "__t", CUTOFF, WINDOWS, loan_window_stats())


def same_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date counts and amounts and the same span one year earlier."""
    return SN.same_period_features(_timed(spark, data_dir), "uid", "__t", CUTOFF, "application_amount")


def second_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of the window snapshot: 7 over 90 days, 90 over 360 days, overdue share."""
    w = loan_window_snapshot(spark, data_dir)
    return w.select(
        "uid",
        SN.ratio(F.col("f_7D_orders"), F.col("f_90D_orders")).alias("ratio_orders_7_90"),
        SN.ratio(F.col("f_90D_amount_sum"), F.col("f_360D_amount_sum")).alias("ratio_amount_90_360"),
        SN.ratio(F.col("f_360D_overdue"), F.col("f_360D_orders")).alias("overdue_share_360"),
    )


OVERDUE_BY_BORROWER_SQL = """
SELECT uid, count(*) AS n, sum(application_amount) AS amount
FROM loan_orders
WHERE has_overdue = 1
GROUP BY uid
"""


def hive_query_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower with an overdue application: their count and amount sum, via catalog SQL."""
    return catalog_query(spark, OVERDUE_BY_BORROWER_SQL, {"loan_orders": loans(spark, data_dir)})


HISTORY_WINDOWS = [30, 90, 360]


def loan_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application as a prediction point: the borrower's earlier
    applications in the half-open 30, 90 and 360 days before it (count,
    amount sum and mean, overdue count).

    Applications at the same instant do not see each other; rows whose
    create_time does not parse get empty features.
    """
    from pitwise.operators import temporal as TP
    from pitwise.operators.spec import stat_config_features

    df = loans(spark, data_dir)
    samples = df.withColumn("__t", created(df))
    events = samples.withColumn("overdue", (F.col("has_overdue") == 1).cast("int"))
    feats = stat_config_features(
        [
            {"col": "application_amount", "stats": ["count", "sum", "mean"], "is_window": 1},
            {"col": "overdue", "stats": ["sum"], "is_window": 1},
        ],
        HISTORY_WINDOWS,
    )
    roles = TP.Roles("uid", "__t", "uid", "__t")
    out = TP.point_in_time_features(samples, events.select("uid", "__t", "application_amount", "overdue"), feats, roles, closed=False)
    return out.drop("__t")


def month_openings(applications: DataFrame) -> DataFrame:
    """Every application once, with what was known of its borrower when its month began.

    ``month`` is ``yyyy-MM``. The ``f_`` columns are the borrower's window snapshot at
    midnight of the month's first day: counts and sums are 0 without earlier
    applications, means and maxima null. A null borrower has no history.
    """
    from pitwise.operators import temporal as TP
    from pitwise.operators.spec import stat_config_features

    once = applications.dropDuplicates(["order_no"]).withColumn("__t", created(applications)).where("__t IS NOT NULL")
    rows = once.withColumn("__opening", F.date_trunc("month", "__t").cast("timestamp_ntz"))
    events = once.select("uid", "__t", "application_amount", (F.col("has_overdue") == 1).cast("int").alias("overdue"))
    feats = stat_config_features(
        [{"col": "application_amount", "stats": ["count", "sum", "mean", "max"]}, {"col": "overdue", "stats": ["sum"]}], WINDOWS
    )
    roles = TP.Roles("uid", "__opening", "uid", "__t")
    borrowers = TP.point_in_time_features(rows.select("uid", "__opening").distinct(), events, feats, roles, closed=False)
    # Sums of doubles differ in their last bits with the order of rows; rounding makes reruns agree.
    value = lambda f: F.coalesce(F.round(f"b.{f}", 4), F.lit(0.0)) if f.endswith(("_sum", "_count")) else F.round(f"b.{f}", 4)
    same = F.col("r.uid").eqNullSafe(F.col("b.uid")) & (F.col("r.__opening") == F.col("b.__opening"))
    return rows.alias("r").join(borrowers.alias("b"), same, "left").select(
        "r.order_no", "r.uid", F.date_format("r.__t", "yyyy-MM").alias("month"), "r.has_overdue", "r.application_amount", "r.week",
        *[value(f.name).alias(f.name) for f in feats],
    )
