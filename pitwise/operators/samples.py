"""Sample building and table profiling operators.

Typed projections, composite keys, labels, daily samples, seeded splits,
behaviour roll-ups, category vocabularies and activity rankings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "nan"


def column_kinds(df: DataFrame, exclude: Sequence[str] = ()) -> list[tuple[str, str, int]]:
    """``(column, kind, 1-based position)``; kind is numeric, string or other."""
    out = []
    for i, f in enumerate(df.schema.fields, start=1):
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.NumericType):
            kind = "numeric"
        elif isinstance(f.dataType, T.StringType):
            kind = "string"
        else:
            kind = "other"
        out.append((f.name, kind, i))
    return out


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [c for c, k, _ in column_kinds(df, exclude) if k == "numeric"]


def as_text(c: Column, dtype: T.DataType | None = None) -> Column:
    """Text of a value as a key part; integers in plain decimal, null as ``nan``."""
    return F.coalesce(c.cast("string"), F.lit(NULL_TOKEN))


def composite_key(*cols: Column, sep: str = "_") -> Column:
    """``a_b`` from the parts' text, with an explicit null token (``concat_ws`` would skip nulls)."""
    return F.concat_ws(sep, *[as_text(c) for c in cols])


def coerce_numeric(c: Column, fill: float | None = 0.0) -> Column:
    """Trimmed text to double; blank text is missing, then filled with ``fill``.

    Any other text that is not a number fails the job, and the error names it.
    """
    text = F.nullif(F.trim(c), F.lit(""))
    bad = F.raise_error(F.concat(F.lit("not a number: '"), text, F.lit("'"))).cast("double")
    v = F.when(text.isNotNull(), F.coalesce(text.try_cast("double"), bad))
    return F.coalesce(v, F.lit(fill)) if fill is not None else v


def binary_label(c: Column, positives: Sequence[object]) -> Column:
    """1 where the value is one of ``positives``, else 0 (null gives 0)."""
    return F.when(c.isin(*positives), 1).otherwise(0).cast("int")


def seeded_unit(cols: Sequence[Column], seed: int) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the given columns.

    It depends on the values alone, so partitioning and row order cannot change it.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)


def holdout_split(df: DataFrame, id_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Seeded train/test split by a hash of the id columns; sizes are approximate."""
    u = seeded_unit([F.col(c) for c in id_cols], seed)
    return df.withColumn(name, F.when(u < test_fraction, "test").otherwise("train"))


def behaviour_rollup(log: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per group of ``keys``; rows with a null key are left out."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return log.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values of each column as text: ``(column_name, value)``.

    One unpivot and one distinct serve all columns.
    """
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = cast.unpivot([], list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def activity_ranking(df: DataFrame, key: str, n: int = 10, count_name: str = "n_events") -> DataFrame:
    """The ``n`` keys with the most rows, ranked from 1; ties by key ascending.

    Counting is a partial aggregate; the top-n is a per-partition top-n merge,
    so no task holds more than n rows of the ranking.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(key))).cast("int"))
    return ranked.select("rank", key, count_name)


def daily_samples(
    log: DataFrame,
    day: str,
    keys: Sequence[str],
    label: Column,
    time_col: str = "time",
    name: str = "sample_date",
) -> DataFrame:
    """Distinct ``(keys..., label)`` among actions on ``day``, stamped at that midnight.

    A pair with both labels on the day keeps two rows.
    """
    start = F.lit(day).cast("timestamp_ntz")
    end = F.timestamp_add("DAY", F.lit(1), start)
    rows = log.where((F.col(time_col) >= start) & (F.col(time_col) < end))
    return rows.select(*keys, label.alias("label")).distinct().withColumn(name, start)


def oversample(df: DataFrame, positive: Column, copies: int, name: str = "copy") -> DataFrame:
    """Each positive row appears ``copies + 1`` times (``copy`` 0..copies), others once."""
    n = F.when(positive, F.lit(int(copies))).otherwise(F.lit(0))
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), n))).withColumn(name, F.col(name).cast("int"))
