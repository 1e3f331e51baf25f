"""Time expressions that do not depend on the session time zone.

Listing times are epoch milliseconds.  Wall-clock values at a fixed UTC offset
are built as ``TIMESTAMP_NTZ`` by adding milliseconds to the NTZ epoch, so the
result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelake.specs import MARKET_UTC_OFFSET_HOURS

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
_HOUR_MS = 3_600_000
_DAY_MS = 86_400_000


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock(ms: Column, offset_hours: float = MARKET_UTC_OFFSET_HOURS) -> Column:
    """Epoch milliseconds -> TIMESTAMP_NTZ wall-clock time at UTC+offset."""
    shifted = ms.cast("long") + F.lit(int(round(offset_hours * _HOUR_MS)))
    return F.timestamp_add("MILLISECOND", shifted, _ntz_epoch())


def wall_clock_text(ms: Column, offset_hours: float = MARKET_UTC_OFFSET_HOURS) -> Column:
    """Epoch milliseconds -> 'yyyy-MM-dd HH:mm:ss' at UTC+offset, truncated to the second."""
    return F.date_format(wall_clock(ms, offset_hours), TIMESTAMP_TEXT)


def wall_clock_day(ms: Column, offset_hours: float = MARKET_UTC_OFFSET_HOURS) -> Column:
    """Epoch milliseconds -> calendar date at UTC+offset."""
    return F.to_date(wall_clock(ms, offset_hours))


def instant_millis(ts: Column) -> Column:
    """A TIMESTAMP (instant) -> epoch milliseconds."""
    return F.unix_millis(ts.cast("timestamp"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return F.to_date(wall_clock(instant_millis(ts), 0))


def utc_hour_start(ms: Column) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a TIMESTAMP instant."""
    return F.timestamp_millis(F.floor(ms / _HOUR_MS).cast("long") * _HOUR_MS)


def day_of_text(text: Column) -> Column:
    """Date in the first ten characters of a stored date text; NULL if unreadable."""
    return F.substring(text, 1, 10).try_cast("date")


def parse_stored_date(text: Column) -> Column:
    """Clean-store date text -> TIMESTAMP_NTZ.

    Reads 'yyyy-MM-dd HH:mm:ss' or, failing that, 'yyyy-MM-dd' (midnight);
    anything else is NULL.
    """
    # Read without a zone: in one with daylight saving, an hour of each spring doesn't exist.
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"), text.try_cast("timestamp_ntz"))


def weekday_name(day: Column) -> Column:
    """English weekday name ('Monday') of a date or timestamp."""
    return F.date_format(day, "EEEE")


def date_key(day: Column) -> Column:
    """Date -> integer yyyyMMdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


DAY_MS = _DAY_MS
HOUR_MS = _HOUR_MS
