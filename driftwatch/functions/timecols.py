"""Time arithmetic that does not depend on the session time zone.

Report dates are UTC calendar dates. Deriving them from epoch microseconds keeps
results identical whatever ``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def utc_ts(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a parameter to an aware UTC datetime (dates mean 00:00 UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(utc_ts(value)).cast("timestamp")


def as_of_date(value: dt.datetime | dt.date | str) -> dt.date:
    """The UTC date of an ``as_of`` instant."""
    return utc_ts(value).date()


def start_of_day(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
