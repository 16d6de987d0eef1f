"""The store's calendar: local timestamps, dates, Monday weeks and analysis windows.

Event times are UTC instants. Dates, weeks and hours are read on the store's wall clock
(``America/Los_Angeles`` by default), while ordering always uses the instant. An analysis
window of inclusive local dates is turned into a half-open UTC range computed in Python,
so that the predicate is a plain comparison on the raw timestamp column and reaches the
Parquet scan as a pushed filter (a predicate on a converted date would not).
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_TZ = "America/Los_Angeles"
# The analysis period of the store study: local dates 2020-11-01 to 2020-12-20, inclusive.
ANALYSIS_START = date(2020, 11, 1)
ANALYSIS_END = date(2020, 12, 20)


def as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def local_day_bounds(start, end, tz: str = STORE_TZ) -> tuple[datetime, datetime]:
    """UTC instants ``[lo, hi)`` covering local dates ``start`` to ``end`` inclusive."""
    zone = ZoneInfo(tz)
    lo = datetime.combine(as_date(start), time(0), zone).astimezone(timezone.utc)
    hi = datetime.combine(as_date(end) + timedelta(days=1), time(0), zone).astimezone(timezone.utc)
    return lo, hi


def in_local_days(ts: Column | str, start, end, tz: str = STORE_TZ) -> Column:
    """Predicate: the instant ``ts`` falls on a local date from ``start`` to ``end``."""
    lo, hi = local_day_bounds(start, end, tz)
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def local_ts(ts: Column | str, tz: str = STORE_TZ) -> Column:
    """Wall-clock time in ``tz`` as TIMESTAMP_NTZ.

    The two-argument ``convert_timezone`` reads the instant in the session time zone and
    converts it, so the result does not depend on ``spark.sql.session.timeZone``.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit(tz), c)


def local_date(ts: Column | str, tz: str = STORE_TZ) -> Column:
    return F.to_date(local_ts(ts, tz))


def monday_of(d: Column) -> Column:
    """The Monday on or before date ``d`` (``dayofweek`` is 1 on Sunday, 2 on Monday)."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def iso_weekday(d: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("long")


def export_date(s: Column | str) -> Column:
    """An export shard date ``YYYYMMDD`` as a DATE."""
    c = F.col(s) if isinstance(s, str) else s
    return F.to_date(c, "yyyyMMdd")
