"""Time helpers that do not depend on the session time zone.

All instants are UTC. Dates and hours are computed from epoch microseconds,
so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def to_utc_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Parse an instant; naive values and ISO strings without offset are UTC."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def to_date(value: dt.date | str) -> dt.date:
    """A calendar date from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def instant(value: dt.datetime | dt.date | str | None) -> Column:
    """A timestamp literal for ``value`` (UTC), or the query's current time when None."""
    if value is None:
        return F.current_timestamp()
    return F.lit(to_utc_datetime(value))


def iso_utc(value: dt.datetime | str) -> str:
    """ISO 8601 text of an instant, seconds precision, with a Z suffix."""
    return to_utc_datetime(value).strftime("%Y-%m-%dT%H:%M:%SZ")


def stamp(value: dt.datetime | str) -> str:
    """``yyyyMMdd-HHmmss`` of an instant in UTC, as used in snapshot folder names."""
    return to_utc_datetime(value).strftime("%Y%m%d-%H%M%S")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_timestamp(year: Column, month: Column, day: Column, hour: Column | None = None,
                  minute: Column | None = None, second: Column | None = None) -> Column:
    """Instant from UTC calendar fields; NULL when the fields do not form a valid time."""
    zero = F.lit(0)
    return F.try_make_timestamp(year, month, day, hour if hour is not None else zero,
                                minute if minute is not None else zero,
                                second if second is not None else zero, F.lit("UTC"))
