"""Reporting periods: cumulative fiscal quarters and calendar windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_of(c, bounds: tuple[dt.date, ...]) -> Column:
    """Quarter number q when the day of ``c`` falls in [bounds[q-1], bounds[q]); null otherwise.

    Bounds are midnight dates, so comparing the calendar day is the same as comparing the
    timestamp against the half-open interval.
    """
    day = F.to_date(F.col(c) if isinstance(c, str) else c)
    out = None
    for q in range(1, len(bounds)):
        cond = (day >= F.lit(bounds[q - 1])) & (day < F.lit(bounds[q]))
        out = F.when(cond, F.lit(q)) if out is None else out.when(cond, F.lit(q))
    return out


def _midnight(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def day_between(c, start: dt.date, end: dt.date) -> Column:
    """Calendar day of ``c`` lies in [start, end], both inclusive; null is outside (the predicate is
    null, which ``filter`` and ``count_if`` treat as false).

    Written as a timestamp range from midnight of ``start`` to before midnight after ``end``, so a
    filter on a stored timestamp reaches the Parquet scan as a pushed range.
    """
    ts = F.col(c) if isinstance(c, str) else c
    return (ts >= _midnight(start)) & (ts < _midnight(end + dt.timedelta(days=1)))


def in_month(c, month_start: dt.date, month_end: dt.date) -> Column:
    """``c`` lies in the half-open month [month_start, month_end); null is outside. A timestamp range,
    so the filter reaches the Parquet scan."""
    ts = F.col(c) if isinstance(c, str) else c
    return (ts >= _midnight(month_start)) & (ts < _midnight(month_end))
