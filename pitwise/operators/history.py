"""Feature histories: trailing-window features of every entity for every day.

Events are first reduced to one partial result for each entity and day: counts, sums
and extremes, which can be merged. A window of whole days then merges partial results
and never meets an event again. All days of an entity are computed together: the days
are cut into blocks as long as the window, so every window is the end of one block and
the beginning of the next, and both are running results. The work is linear in events
and output rows whatever the window, and nothing is subtracted, so an empty window sums
to exactly 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.operators.temporal import as_timestamp

STATS = ("count", "sum", "mean", "min", "max")
#: Entities whose days are laid out in memory at once.
ENTITIES_AT_ONCE = 256


def sliding(days: np.ndarray, width: int, merge: np.ufunc, empty: float, first: int) -> np.ndarray:
    """``merge`` over the ``width`` days before each day from ``first`` to the end, the day after the last one included."""
    rows, n = days.shape
    blocks = np.full((rows, n // width + 1, width), empty, days.dtype)
    blocks.reshape(rows, -1)[:, :n] = days
    to_end = merge.accumulate(blocks[..., ::-1], axis=2)[..., ::-1].reshape(rows, -1)
    before = np.full_like(blocks, empty)
    before[..., 1:] = merge.accumulate(blocks, axis=2)[..., :-1]
    ends = np.arange(first, n + 1)
    return merge(to_end[:, ends - width], before.reshape(rows, -1)[:, ends])


def daily_window_features(
    events: DataFrame,
    key: str,
    time: str,
    stats: Mapping[str, tuple[str | None, str]],
    windows: Sequence[int],
    first_day: dt.date,
    last_day: dt.date,
    prefix: str = "f",
) -> DataFrame:
    """``key, day`` and ``{prefix}_{w}D_{name}`` for every entity and every day from ``first_day`` to ``last_day``.

    ``stats`` maps a name to ``(value column, stat)`` with stat one of count (rows,
    null values included), sum (0 if empty), mean, min or max (null if empty). A window
    of w days ends before the day begins. Every non-null key of ``events`` has all
    days, also those without events in reach. Counts are whole numbers, other results
    doubles.
    """
    for name, (column, stat) in stats.items():
        if stat not in STATS or (column is None and stat != "count"):
            raise ValueError(f"unsupported statistic {stat!r} of {column!r} for {name!r}")
    reach, n_days = max(windows), (last_day - first_day).days + 1
    start = first_day - dt.timedelta(days=reach)
    columns = sorted({c for c, _ in stats.values() if c})
    parts = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        value = F.col(f"`{c}`").cast("double")
        parts += [F.count(value).alias(f"n{i}"), F.sum(value).alias(f"sum{i}"), F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}")]
    place = F.date_diff(as_timestamp(F.col(f"`{time}`")).cast("date"), F.lit(start))
    in_reach = F.when((place >= 0) & (place < reach + n_days - 1), place)
    per_day = events.where(F.col(f"`{key}`").isNotNull()).groupBy(F.col(f"`{key}`").alias("key"), in_reach.alias("place")).agg(*parts)
    partial = F.struct("place", *[c for c in per_day.columns if c not in ("key", "place")])
    entities = per_day.groupBy("key").agg(F.collect_list(F.when(F.col("place").isNotNull(), partial)).alias("days"))
    key_type = entities.schema["key"].dataType.simpleString()
    outputs = [(f"{prefix}_{w}D_{name}", w, column, stat) for w in windows for name, (column, stat) in stats.items()]
    empties = {"rows": (np.add, 0), "n": (np.add, 0), "sum": (np.add, 0.0), "min": (np.minimum, np.inf), "max": (np.maximum, -np.inf)}

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ENTITIES_AT_ONCE):
                batch = whole.slice(at, ENTITIES_AT_ONCE)
                lists = batch.column(1)
                entity = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
                found = pa.RecordBatch.from_struct_array(lists.flatten())
                places, made = found["place"].to_numpy(), {}

                def part(name: str, column: str | None, width: int) -> np.ndarray:
                    field = name if column is None else f"{name}{columns.index(column)}"
                    if (field, width) not in made:
                        merge, empty = empties[name]
                        days = np.full((batch.num_rows, reach + n_days - 1), empty)
                        days[entity, places] = found[field].fill_null(empty).to_numpy()
                        made[field, width] = sliding(days, width, merge, empty, reach).ravel()
                    return made[field, width]

                def result(width: int, column: str | None, stat: str) -> pa.Array:
                    if stat == "count":
                        return pa.array(part("rows", None, width))
                    if stat == "sum":
                        return pa.array(part("sum", column, width))
                    n = part("n", column, width)
                    value = part("sum", column, width) / np.maximum(n, 1) if stat == "mean" else part(stat, column, width)
                    return pa.array(value, mask=n == 0)

                keys = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), n_days)))
                number = pa.array(np.tile(np.arange(n_days, dtype=np.int32), batch.num_rows))
                yield pa.RecordBatch.from_arrays([keys, number, *[result(*o[1:]) for o in outputs]], ["key", "number", *[o[0] for o in outputs]])

    types = ", ".join(f"`{o[0]}` {'long' if o[3] == 'count' else 'double'}" for o in outputs)
    out = entities.mapInArrow(slide, f"key {key_type}, number int, {types}")
    return out.select(F.col("key").alias(key), F.date_add(F.lit(first_day), F.col("number")).alias("day"), *[f"`{o[0]}`" for o in outputs])
