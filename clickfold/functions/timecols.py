"""Time arithmetic that does not depend on the session time zone.

Event times are epoch microseconds (UTC); job times are instants. Day, hour
and weekday are computed with integer arithmetic on epoch values, so results
are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware (or UTC-naive) datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * MICROS_PER_SECOND))
    return F.timestamp_micros(F.lit(micros))


def micros_to_instant(micros: str | Column) -> Column:
    """Epoch microseconds as a ``timestamp``."""
    return F.timestamp_micros(_col(micros))


def floor_micros(micros: str | Column, width_seconds: int, offset_seconds: int = 0) -> Column:
    """Start (epoch micros) of the aligned bucket of ``width_seconds`` holding ``micros``.

    ``offset_seconds`` shifts the grid, e.g. -8 h for a UTC-8 reporting day.
    """
    width = width_seconds * MICROS_PER_SECOND
    shifted = _col(micros) + F.lit(offset_seconds * MICROS_PER_SECOND)
    return shifted - F.pmod(shifted, F.lit(width)) - F.lit(offset_seconds * MICROS_PER_SECOND)


def utc_date(instant: str | Column) -> Column:
    """UTC calendar date of a ``timestamp``."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_weekday_hour(micros: str | Column, utc_offset_hours: int) -> tuple[Column, Column]:
    """ISO weekday (1 = Monday) and hour of epoch ``micros`` at a fixed UTC offset."""
    local_seconds = F.floor(_col(micros) / F.lit(MICROS_PER_SECOND)) + F.lit(utc_offset_hours * 3600)
    day_number = F.floor(local_seconds / F.lit(86_400))
    # 1970-01-01 was a Thursday (ISO weekday 4).
    weekday = (F.pmod(day_number + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
    hour = F.floor(F.pmod(local_seconds, F.lit(86_400)) / F.lit(3600)).cast("int")
    return weekday, hour


def yyyymmdd_to_date(text: str | Column) -> Column:
    """``yyyyMMdd`` text as a date; null when it is not a real calendar date."""
    return F.try_to_date(_col(text), "yyyyMMdd")


def month_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """UTC start of ``as_of``'s calendar month and of the next one."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    start = dt.datetime(as_of.year, as_of.month, 1, tzinfo=dt.timezone.utc)
    nxt = dt.datetime(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, nxt
