"""Calendar helpers: UTC and local business dates, business-day deadlines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_date(ts, zone: str) -> Column:
    """Calendar date of an instant on the wall clock of ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, so taking the UTC date of the shifted value gives the local day.
    """
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def add_business_days(d, n) -> Column:
    """The n-th Monday-to-Friday date strictly after ``d``; ``d`` itself when n <= 0.

    With w = weekday (Monday 0) and m = min(w, 4), the offset is
    m - w + n + 2 * ((m + n) div 5): weekends before the start are skipped
    and every five business days add a weekend.
    """
    d = _col(d)
    n = n if isinstance(n, Column) else F.lit(int(n))
    w = F.weekday(d)
    m = F.least(w, F.lit(4))
    offset = (m - w + n + F.lit(2) * F.floor((m + n) / F.lit(5))).cast("int")
    return F.when(n <= 0, d).otherwise(F.date_add(d, offset))


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def lit_instant(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")
