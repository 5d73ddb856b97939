"""Reporting periods and the calendar constants shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """An inclusive range of days."""

    start: dt.date
    end: dt.date

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} > {self.end}")

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "Period":
        return cls(_as_date(start), _as_date(end))

    @property
    def opening_date(self) -> dt.date:
        """The day whose closing balance opens the period."""
        return self.start - dt.timedelta(days=1)

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def months(self) -> list["Period"]:
        """Calendar months overlapping the period, each clipped to it."""
        out = []
        first = self.start.replace(day=1)
        while first <= self.end:
            nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            out.append(Period(max(first, self.start), min(nxt - dt.timedelta(days=1), self.end)))
            first = nxt
        return out


def _as_date(v: str | dt.date) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)


# The span the extracts cover and the marts are built for.
QUARTER = Period.of("2018-01-01", "2018-03-31")
JANUARY = Period.of("2018-01-01", "2018-01-31")
FEBRUARY = Period.of("2018-02-01", "2018-02-28")
MARCH = Period.of("2018-03-01", "2018-03-31")
