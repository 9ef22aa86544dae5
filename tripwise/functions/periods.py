"""Report periods: a pair of time-zone-free time stamps."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal. Built from text, so no session or system time zone
    can shift it (a plain ``F.lit(datetime)`` is a zoned time stamp)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    start: dt.datetime
    end: dt.datetime

    def label(self) -> str:
        return f"{self.start:%Y%m%d%H%M%S}-{self.end:%Y%m%d%H%M%S}"


def period(start: str, end: str) -> Period:
    """Period from two ``yyyy-MM-dd HH:mm:ss`` strings."""
    fmt = "%Y-%m-%d %H:%M:%S"
    return Period(dt.datetime.strptime(start, fmt), dt.datetime.strptime(end, fmt))


def month_period(year: int, month: int) -> Period:
    """A whole calendar month, first to last second included."""
    first = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return Period(first, nxt - dt.timedelta(seconds=1))
