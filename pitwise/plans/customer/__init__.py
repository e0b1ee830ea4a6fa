"""Customer event jobs: point-in-time features of ``sample_points`` over
``cust_events`` and profiles of the event history.

Samples are prediction points ``(cust_id, prd_id, sample_date, label)``; the
history is ``cust_events`` keyed by ``cust_id`` with event time ``data_date``.
A null customer matches nothing. Every job keeps one output row per sample
row, repeated samples included, with the sample columns unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.functions import aggregates as A
from pitwise.functions import dates as D
from pitwise.operators import samples as S
from pitwise.operators import temporal as TP
from pitwise.operators.history import daily_window_features
from pitwise.operators.spec import aggregate_map_features, stat_config_features
from pitwise.operators.timeline import sort_with_position, tagged_timeline
from pitwise.sources.files import write_delimited
from pitwise.sources.tables import read_table

ROLES = TP.Roles("cust_id", "sample_date", "cust_id", "data_date", "prd_id", "item_id")
EVENT_COLUMNS = ["cust_id", "data_date", "item_id", "kind", "item", "cnt", "val", "load_time"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sample_points"), read_table(spark, data_dir, "cust_events")


def _closed_30d(spark: SparkSession, data_dir: str, configs: list[dict]) -> DataFrame:
    samples, events = _inputs(spark, data_dir)
    feats = stat_config_features(configs, [30], event_columns=events.columns)
    return TP.point_in_time_features(samples, events, feats, ROLES, closed=True)


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the customer's events in the closed 30-day window, null values included."""
    return _closed_30d(spark, data_dir, [{"col": "val", "stats": ["count"], "is_window": 1}])


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest non-null val in the closed 30-day window."""
    return _closed_30d(spark, data_dir, [{"col": "val", "stats": ["max"], "is_window": 1}])


def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest non-null val in the closed 30-day window."""
    return _closed_30d(spark, data_dir, [{"col": "val", "stats": ["min"], "is_window": 1}])


def agg_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated median of non-null val in the closed 30-day window."""
    return _closed_30d(spark, data_dir, [{"col": "val", "stats": ["median"], "is_window": 1}])


def _top3(stat: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _closed_30d(spark, data_dir, [{"col": "val", "stats": [stat], "k": 3, "is_window": 1}])

    job.__doc__ = f"{stat} of the three largest non-null val in the closed 30-day window."
    job.__name__ = f"topk_{stat}"
    return job


topk_sum = _top3("sum")
topk_mean = _top3("mean")
topk_max = _top3("max")
topk_min = _top3("min")


def agg_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named reducers of val over the half-open 30-day window: non-null count,
    row count, sample std and variance, distinct count."""
    samples, events = _inputs(spark, data_dir)
    feats = aggregate_map_features({"val": ["count", "size", "std", "var", "nunique"]}, [30])
    return TP.point_in_time_features(samples, events, feats, ROLES, closed=False)


def agg_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and third quartiles of val over the half-open 30-day window, as user reducers."""
    samples, events = _inputs(spark, data_dir)
    feats = aggregate_map_features({"val": [("quantile25", A.quantile(0.25)), ("quantile75", A.quantile(0.75))]}, [30])
    return TP.point_in_time_features(samples, events, feats, ROLES, closed=False)


EVENT_WINDOW_SPEC = [
    {"col": "val", "stats": ["sum", "mean"], "is_window": 1},
    {"col": "cnt", "stats": ["sum", "mean"], "is_window": 0},
    {"col": "cnt", "stats": ["sum", "mean"], "condition": {"kind": [0, 1, 2]}, "is_window": 1},
    {"col": "val", "stats": ["sum", "mean"], "condition": {"kind": [0, 1, 2, 3]}, "is_window": 1},
]
EVENT_WINDOWS = [30, 90, 180]


def sample_floor(samples: DataFrame, days: int) -> dt.datetime | None:
    """Earliest sample time minus ``days``, keeping the time of day."""
    lo = samples.agg(F.min(TP.as_timestamp(F.col("sample_date")))).first()[0]
    return None if lo is None else lo - dt.timedelta(days=days)


def event_window_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: list[dict] | None = None,
    windows: list[int] | None = None,
) -> DataFrame:
    """The point-in-time feature table: val sums and means over closed windows of
    30, 90 and 180 days, cnt sum and mean since the floor, and the same per kind.

    The floor of unwindowed features is the earliest sample time minus the
    largest window. With ``output_dir`` the table is also written there as
    delimited text with a header.
    """
    samples, events = _inputs(spark, data_dir)
    spec = spec or EVENT_WINDOW_SPEC
    windows = windows or EVENT_WINDOWS
    feats = stat_config_features(spec, windows, event_columns=events.columns, dtype="double")
    out = TP.point_in_time_features(samples, events, feats, ROLES, closed=True, floor_days=max(windows))
    if output_dir:
        write_delimited(out, output_dir)
    return out


def pit_cumulative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of count, sum, mean, max and min of val over ``floor <= ts <= t``,
    with floor = earliest sample time minus 180 days."""
    samples, events = _inputs(spark, data_dir)
    feats = stat_config_features([{"col": "val", "stats": ["count", "sum", "mean", "max", "min"], "is_window": 0}], None)
    return TP.point_in_time_features(samples, events, feats, ROLES, closed=True, floor_days=180)


def entity_lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's whole-history aggregates, future events included."""
    samples, events = _inputs(spark, data_dir)
    feats = stat_config_features(
        [{"col": "val", "stats": ["count", "sum", "mean"], "is_window": 0}, {"col": "cnt", "stats": ["sum"], "is_window": 0}],
        None,
        prefix="f_life",
    )
    return TP.entity_lifetime_features(samples, events, feats, ROLES)


def pit_half_open_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (rows), sum and mean of val over half-open windows of 7 and 30 days."""
    samples, events = _inputs(spark, data_dir)
    feats = aggregate_map_features({"val": ["size", "sum", "mean"]}, [7, 30])
    feats = [TP.Feature(f.name.replace("_size", "_count"), f.column, f.reducer, f.window_days, f.condition, f.match_product) for f in feats]
    return TP.point_in_time_features(samples, events, feats, ROLES, closed=False)


def pit_entity_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity on the sample's own product over half-open windows of 7 and 30 days."""
    samples, events = _inputs(spark, data_dir)
    feats = aggregate_map_features({"val": ["sum", "mean"], "cnt": ["sum"]}, [7, 30], grains=["prod_id"])
    return TP.point_in_time_features(samples, events, feats, ROLES, closed=False)


def scoring_features(samples: DataFrame, events: DataFrame) -> DataFrame:
    """The features of ``event_window_features`` and ``pit_entity_product_features`` side by side."""
    over_windows = stat_config_features(EVENT_WINDOW_SPEC, EVENT_WINDOWS, event_columns=events.columns, dtype="double")
    own_product = aggregate_map_features({"val": ["sum", "mean"], "cnt": ["sum"]}, [7, 30], grains=["prod_id"])
    out = TP.point_in_time_features(samples, events, over_windows, ROLES, closed=True, floor_days=max(EVENT_WINDOWS))
    return TP.point_in_time_features(out, events, own_product, ROLES, closed=False)


def pit_entity_product_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """val sum and mean on the sample's own product, per kind 0-2, over half-open 7 and 30 days."""
    samples, events = _inputs(spark, data_dir)
    feats = aggregate_map_features(
        {"val": ["sum", "mean"]}, [7, 30], grains=[], categories={"kind": [0, 1, 2]}, category_grains=["prod_id"]
    )
    return TP.point_in_time_features(samples, events, feats, ROLES, closed=False)


def pit_entity_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """val sum per kind 0-2 and per item 0-3 over the half-open 30-day window."""
    samples, events = _inputs(spark, data_dir)
    feats = aggregate_map_features(
        {"val": ["sum"]}, [30], grains=[], categories={"kind": [0, 1, 2], "item": [0, 1, 2, 3]}, category_grains=["cust_id"]
    )
    return TP.point_in_time_features(samples, events, feats, ROLES, closed=False)


HISTORY_DAYS = (dt.date(2022, 8, 7), dt.date(2023, 8, 10))
HISTORY_STATS = {"events": (None, "count"), "val_sum": ("val", "sum"), "val_mean": ("val", "mean"), "val_max": ("val", "max")}


def feature_history(events: DataFrame, stats: dict[str, tuple[str | None, str]] | None = None) -> DataFrame:
    """Features of every customer for every day of HISTORY_DAYS, from the 30, 90 and 180 days before it."""
    return daily_window_features(events, "cust_id", "data_date", stats or HISTORY_STATS, EVENT_WINDOWS, *HISTORY_DAYS)


def daily_feature_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A training history of all customers and days; with ``output_dir`` it is written there as parquet."""
    out = feature_history(read_table(spark, data_dir, "cust_events"))
    if output_dir:
        out.write.parquet(output_dir)
    return out


def feature_history_repair(
    spark: SparkSession, data_dir: str, published_at: str = "2023-08-10 00:00:00", output_dir: str | None = None
) -> DataFrame:
    """The rows of the feature history that events which arrived after ``published_at`` add or change.

    Only customers with late events are computed anew. A customer none of whose events
    had arrived is missing from the published history, so all of its days are added.
    With ``output_dir`` the published history is written to ``published``, and to
    ``repaired`` with the returned rows in place of its own.
    """
    events = read_table(spark, data_dir, "cust_events")
    late = F.col("load_time") > F.lit(published_at).cast("timestamp_ntz")
    concerned = events.where(F.col("cust_id").isNotNull()).groupBy("cust_id").agg(
        F.count_if(late).alias("late"), F.count_if(~late).alias("in_time")
    ).where("late > 0")
    marked = events.join(concerned.select("cust_id"), "cust_id", "left_semi").withColumn("late", late.cast("int"))
    history = feature_history(marked, HISTORY_STATS | {"late": ("late", "sum")}).join(concerned.select("cust_id", "in_time"), "cust_id")
    touched = history.where(f"in_time = 0 OR f_{max(EVENT_WINDOWS)}D_late > 0")
    status = F.when(F.col("in_time") == 0, "added").otherwise("changed").alias("status")
    features = [c for c in history.columns if c.startswith("f_") and not c.endswith("_late")]
    repairs = touched.select("cust_id", "day", status, *features)
    if output_dir:
        feature_history(events.where(~late)).write.parquet(f"{output_dir}/published")
        published = spark.read.parquet(f"{output_dir}/published")
        unchanged = published.join(repairs, ["cust_id", "day"], "left_anti")
        unchanged.unionByName(repairs.drop("status")).write.parquet(f"{output_dir}/repaired")
    return repairs


ARRIVAL_WINDOWS = {f"{scope}_{w}D": (scope, w) for w in EVENT_WINDOWS for scope in ("known", "final")}


def arrival_aware_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts and val sums over 30, 90 and 180 days, once from events that had
    arrived by the sample time and once from all; ``changed`` tells samples with late events."""
    samples, events = _inputs(spark, data_dir)
    feats = []
    for name, (scope, w) in ARRIVAL_WINDOWS.items():
        arrival = "load_time" if scope == "known" else None
        feats.append(TP.Feature(f"{name}_events", None, A.SPEC_STATS["count"], w, arrival=arrival))
        feats.append(TP.Feature(f"{name}_val_sum", "val", A.SPEC_STATS["sum"], w, arrival=arrival))
    out = TP.point_in_time_features(samples, events, feats, ROLES, closed=True)
    differs = [F.col(f"known_{w}D_events") != F.col(f"final_{w}D_events") for w in EVENT_WINDOWS]
    return out.withColumn("changed", differs[0] | differs[1] | differs[2])


def single_table_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event is a sample: count and val sum of the customer's events in the
    closed 7 days up to and including it."""
    events = read_table(spark, data_dir, "cust_events")
    return TP.trailing_window_on_events(
        events, "cust_id", "data_date", 7, {"f_7D_val_count": (None, "count"), "f_7D_val_sum": ("val", "sum")}
    )


def history_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events on or after the earliest sample time minus 180 days."""
    samples, events = _inputs(spark, data_dir)
    return TP.history_floor(samples, events, "sample_date", "data_date", 180)


def tagged_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples (flag 1) and events (flag 0) in one timeline under role names."""
    samples, events = _inputs(spark, data_dir)
    return tagged_timeline(
        samples,
        events,
        {"cust_id": "key", "sample_date": "sort", "prd_id": "prod_id"},
        {"cust_id": "key", "data_date": "sort", "item_id": "prod_id"},
        ["key", "sort", "prod_id", "flag", "label", "kind", "item", "cnt", "val", "load_time"],
    )


def sort_by_entity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with ``pos`` 1..n by cust_id (nulls last) then data_date."""
    events = read_table(spark, data_dir, "cust_events")
    return sort_with_position(events, [F.asc_nulls_last("cust_id"), F.asc("data_date")])


def merge_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of per-customer event aggregates and sample counts."""
    samples, events = _inputs(spark, data_dir)
    left = events.where(F.col("cust_id").isNotNull()).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.coalesce(F.sum("val"), F.lit(0.0)).alias("val_sum")
    )
    right = samples.where(F.col("cust_id").isNotNull()).groupBy("cust_id").agg(F.count(F.lit(1)).alias("n_samples"))
    return left.join(right, "cust_id", "full").select("cust_id", "n_events", "val_sum", "n_samples")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the event category columns kind, item and item_id."""
    return S.category_vocabulary(read_table(spark, data_dir, "cust_events"), ["kind", "item", "item_id"])


def activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most events."""
    return S.activity_ranking(read_table(spark, data_dir, "cust_events"), "cust_id", 10)


def approx_event_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per customer, approximate quartiles and median of val (rank error about 1/accuracy)."""
    events = read_table(spark, data_dir, "cust_events").where(F.col("cust_id").isNotNull())
    q = F.percentile_approx("val", [0.25, 0.5, 0.75], accuracy)
    return events.groupBy("cust_id").agg(F.count("val").alias("n_values"), q.alias("__q")).select(
        "cust_id",
        "n_values",
        F.col("__q")[0].alias("val_p25"),
        F.col("__q")[1].alias("val_p50"),
        F.col("__q")[2].alias("val_p75"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each event time."""
    events = read_table(spark, data_dir, "cust_events")
    return events.select("cust_id", "data_date", *D.calendar_parts(F.col("data_date"), "data_date"))


def time_of_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day parts of each event time."""
    events = read_table(spark, data_dir, "cust_events")
    return events.select("cust_id", "data_date", *D.time_of_day_parts(F.col("data_date"), "data_date"))
