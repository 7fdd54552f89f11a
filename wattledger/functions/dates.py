"""Helpers for billing periods (``yyyy-MM``), timestamps and time slots.

Nothing here depends on the session time zone. A naive ``datetime`` is treated as UTC.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

_MONTH = "(0[1-9]|1[0-2])"
_PERIOD = rf"\A\d{{4}}-{_MONTH}\z"


def period_of(day: date) -> str:
    """Return the period that contains ``day``."""
    return f"{day.year:04d}-{day.month:02d}"


def _month_index(period: str) -> int:
    if not re.fullmatch(rf"[+-]?\d{{4,}}-{_MONTH}", period):
        raise ValueError(f"A period is written as yyyy-MM, not as {period!r}")
    year, month = period.rsplit("-", 1)
    return int(year) * 12 + int(month) - 1


def shift_period(period: str, months: int) -> str:
    """Shift a period forward by ``months``, or backward if negative."""
    year, month = divmod(_month_index(period) + months, 12)
    return f"{year:04d}-{month + 1:02d}"


def previous_period(day: date) -> str:
    """Return the last complete month as of ``day``."""
    return shift_period(period_of(day), -1)


def periods_between(start: str, end: str) -> list[str]:
    """Return all periods from ``start`` to ``end``, inclusive."""
    count = _month_index(end) - _month_index(start) + 1
    return [shift_period(start, offset) for offset in range(count)]


def periods_of_year(year: int) -> list[str]:
    """Return the twelve periods of a calendar year."""
    return periods_between(f"{year:04d}-01", f"{year:04d}-12")


def first_day(period: str) -> Column:
    """Return the first day of a period as a date literal."""
    return lit(f"{period}-01").cast("date")


def to_utc(dt: date) -> datetime:
    """Convert ``dt`` to a timezone-aware UTC datetime. A plain date is treated as midnight."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def instant(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp`` literal."""
    return lit(to_utc(dt).isoformat()).cast("timestamp")


def utc_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` in UTC as a ``timestamp_ntz`` literal."""
    return lit(to_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def is_period(text: Column) -> Column:
    """Return whether the text exactly matches the ``yyyy-MM`` format."""
    return text.rlike(_PERIOD)


def period_start(text: Column) -> Column:
    """Parse a period string into its first day, returning null if it is malformed."""
    return when(is_period(text), concat(text, lit("-01")).try_cast("date"))


def month_key(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``. Formatting is slow, so apply it after aggregating."""
    return date_format(day, "yyyy-MM")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for use in window range frames and month differences."""
    return F.year(day) * 12 + F.month(day)


def micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp, independent of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def slot_start(timestamp: Column | str, slot_duration: timedelta) -> Column:
    """Floor a timestamp to the start of its time slot. Slots are aligned to the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, micros(slot_duration)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
