"""Date expressions: validity intervals and day calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def valid_on(start: Column, end: Column, day: Column) -> Column:
    """A version is valid on a day when start <= day <= end; a null end is open."""
    return (start <= day) & (end.isNull() | (end >= day))


def overlaps(start: Column, end: Column, from_day: Column, to_day: Column) -> Column:
    """The version [start, end] (null end open) shares a day with [from_day, to_day]."""
    return (start <= to_day) & (end.isNull() | (end >= from_day))


def days_between(first: Column, last: Column) -> Column:
    """Array of the days first..last; empty when last < first."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def parse_date_any(text: Column) -> Column:
    """Parse yyyy-MM-dd or dd.MM.yyyy; null for other shapes or impossible dates."""
    t = F.trim(text)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(t, "dd.MM.yyyy"))
    )
