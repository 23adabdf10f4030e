"""Calendar parts of dates and timestamps, as JVM-side column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, indexed by the Monday = 0 weekday number.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def weekday(d: str | Column) -> Column:
    """Weekday number with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(d)).cast("int")


def day_name(dow: str | Column) -> Column:
    """English name of a Monday = 0 weekday number, by value."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), _col(dow) + 1)


def is_weekend(d: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(_col(d)) >= 5).cast("int")


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """The model's calendar features of a date column: dayofweek, month, is_weekend."""
    return {
        "dayofweek": weekday(d),
        "month": F.month(_col(d)).cast("int"),
        "is_weekend": is_weekend(d),
    }


def ntz(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | _dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(str(value)).cast("date")


def date_sequence(start: str | _dt.date, end: str | _dt.date) -> Column:
    """Inclusive daily calendar from ``start`` to ``end``; empty when start > end.

    ``sequence`` would count down for a reversed range, so it is guarded.
    """
    s, e = date_lit(start), date_lit(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )
