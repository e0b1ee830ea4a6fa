"""Calendar and elapsed-time expressions over whole columns.

All times are timestamps without zone, so no session time zone applies.
``days_between(a, b)`` counts exact 24-hour spans from a to b, rounded toward
minus infinity, which keeps the time of day (unlike ``datediff``, which counts
midnights).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Accepted text forms of a time: date and time to the second, or a date (midnight).
DEFAULT_TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


_FIELDS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "HH": "[0-9]{2}", "mm": "[0-9]{2}", "ss": "[0-9]{2}",
           "M": "[0-9]{1,2}", "d": "[0-9]{1,2}", "H": "[0-9]{1,2}"}


def parse_pattern(c: Column, pattern: str) -> Column:
    """The time a whole text stands for in the form ``pattern``, else null.

    The text is cast to a timestamp without zone, so hours that a session's time zone
    skips or repeats stay as written. Only if its fields are not in ISO order are its
    digits rearranged before.
    """
    parts = re.findall("yyyy|MM?|dd?|HH?|mm|ss|[^A-Za-z]+", pattern)
    if "".join(parts) != pattern:
        raise ValueError(f"unsupported time pattern: {pattern!r}")
    whole = "^" + "".join(f"({_FIELDS[p]})" if p in _FIELDS else re.escape(p) for p in parts) + r"\z"
    full = "".join(p * 2 if p in ("M", "d", "H") else p for p in parts)
    if len(full) >= len("yyyy-MM-dd") and DEFAULT_TIME_PATTERNS[0].startswith(full):
        rest = {"yyyy-MM-dd HH": ":00:00", "yyyy-MM-dd HH:mm": ":00"}.get(full)
        return F.when(c.rlike(whole), (F.concat(c, F.lit(rest)) if rest else c).try_cast("timestamp_ntz"))
    fields = [p[0] for p in parts if p in _FIELDS]

    def digits(field: str, default: str) -> Column:
        return F.lpad(F.regexp_extract(c, whole, fields.index(field) + 1), len(default), "0") if field in fields else F.lit(default)

    day = F.concat_ws("-", digits("y", "1970"), digits("M", "01"), digits("d", "01"))
    time = F.concat_ws(":", digits("H", "00"), digits("m", "00"), digits("s", "00"))
    return F.when(c.rlike(whole), F.concat_ws(" ", day, time).try_cast("timestamp_ntz"))


def parse_time(c: Column, patterns: Sequence[str] = DEFAULT_TIME_PATTERNS) -> Column:
    """First pattern that parses the whole text, else null (see ``parse_time_strict``)."""
    return F.coalesce(*[parse_pattern(c, p) for p in patterns])


def parse_time_strict(c: Column, patterns: Sequence[str] = DEFAULT_TIME_PATTERNS) -> Column:
    """Like ``parse_time`` but a non-null text in no accepted form fails the job.

    The error names the offending value.
    """
    parsed = parse_time(c, patterns)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable time: '"), c, F.lit("'"))).cast("timestamp_ntz")
    )


def days_between(a: Column, b: Column) -> Column:
    """floor((b - a) in days) from exact microseconds."""
    micros = F.timestamp_diff("MICROSECOND", a, b)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_start_keep_time(c: Column) -> Column:
    """First day of the month at the same time of day."""
    return F.timestamp_add("DAY", 1 - F.dayofmonth(c), c)


def quarter_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "quarter").cast("timestamp_ntz")


def year_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "year").cast("timestamp_ntz")


def shift(c: Column, unit: str, n: int) -> Column:
    """Add ``n`` units (DAY, MONTH, YEAR); months clamp to the month end and keep the time."""
    return F.timestamp_add(unit, F.lit(int(n)), c)


def calendar_parts(c: Column, name: str) -> list[Column]:
    """``{name}_year``, ``_quarter``, ``_month``, ``_day``, ISO ``_weekofyear``,
    ``_dayofweek`` (Monday = 1) and ``_weekend`` (Saturday or Sunday)."""
    dow = F.weekday(c) + 1
    return [
        F.year(c).alias(f"{name}_year"),
        F.quarter(c).alias(f"{name}_quarter"),
        F.month(c).alias(f"{name}_month"),
        F.dayofmonth(c).alias(f"{name}_day"),
        F.weekofyear(c).alias(f"{name}_weekofyear"),
        dow.cast("int").alias(f"{name}_dayofweek"),
        (dow >= 6).cast("int").alias(f"{name}_weekend"),
    ]


def time_of_day_parts(c: Column, name: str) -> list[Column]:
    """``_hour``, ``_minute``, ``_second``, six-hour block ``_hour_sec`` (0-3) and
    ``_day_or_night`` (0 before noon, 1 from noon)."""
    h = F.hour(c)
    return [
        h.alias(f"{name}_hour"),
        F.minute(c).alias(f"{name}_minute"),
        F.second(c).cast("int").alias(f"{name}_second"),
        F.floor(h / 6).cast("int").alias(f"{name}_hour_sec"),
        F.floor(h / 12).cast("int").alias(f"{name}_day_or_night"),
    ]


def anchor_distance_parts(c: Column, name: str, anchors: Mapping[str, object]) -> list[Column]:
    """For each named anchor: ``{name}_diff_days_{a}`` = days from the row time to
    the anchor, and ``{name}_diff_months_{a}`` = that count / 30."""
    out: list[Column] = []
    for a, when in anchors.items():
        anchor = F.lit(when).cast("timestamp_ntz") if not isinstance(when, Column) else when
        d = days_between(c, anchor)
        out += [d.alias(f"{name}_diff_days_{a}"), (d / F.lit(30.0)).alias(f"{name}_diff_months_{a}")]
    return out
