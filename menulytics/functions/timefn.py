"""Time functions that do not depend on the session time zone.

Spark's ``hour(ts)`` and ``to_date(ts)`` follow ``spark.sql.session.timeZone``.
The app reports in UTC (or in a named zone), so every calendar field here is
taken from the wall-clock time in an explicit zone via ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoneless wire text with unpadded fields, e.g. 2024-05-3 19:5:7. A 'Z' is
# appended before parsing so the text is read as UTC whatever the session zone.
PLAIN_TIME_PATTERN = "y-M-d H:m:sX"
PLAIN_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
# ISO-8601 text with an explicit offset, e.g. 2024-05-03T21:05:07+02:00,
# 2024-05-03T19:05:07.250Z or 2024-05-03T21:05+0200. Digits below a
# microsecond are cut off.
OFFSET_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]"
OFFSET_TIME_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([+-][0-9]{2}(:?[0-9]{2})?|Z)$"
)
# How the app writes event time on the wire: month and hour two digits;
# day, minute and second unpadded.
WIRE_TIME_PATTERN = "yyyy-MM-d HH:m:s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts: Column | str, zone: str = "UTC") -> Column:
    """The wall-clock time (timestamp_ntz) of instant ``ts`` in ``zone``."""
    return F.convert_timezone(None, F.lit(zone), _col(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of ``ts`` in UTC; null for a null time."""
    return F.hour(wall_clock(ts))


def zone_hour(ts: Column | str, zone: str) -> Column:
    """Hour of day 0-23 of ``ts`` as wall-clock time in IANA ``zone``, DST applied."""
    return F.hour(wall_clock(ts, zone))


def utc_month(ts: Column | str) -> Column:
    """Month number 1-12 of ``ts`` in UTC."""
    return F.month(wall_clock(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.to_date(wall_clock(ts))


def utc_day_of_week(ts: Column | str) -> Column:
    """ISO day of week of ``ts`` in UTC: 1 = Monday ... 7 = Sunday."""
    return F.pmod(F.dayofweek(wall_clock(ts)) + 5, F.lit(7)) + 1


def utc_week(ts: Column | str) -> Column:
    """Monday (a date) of the UTC week holding ``ts``."""
    return F.to_date(F.date_trunc("week", wall_clock(ts)))


def parse_event_time(text: Column) -> Column:
    """Parse wire event-time text to an instant.

    Zoneless ``y-M-d H:m:s`` text (fields may lack zero padding) is read as
    UTC; ISO text with an offset is that instant. Anything else, including a
    date past month end such as June 31, gives null.
    """
    return F.coalesce(_plain(text), _zoned(text))


def _plain(text: Column) -> Column:
    return F.when(
        text.rlike(PLAIN_TIME_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(PLAIN_TIME_PATTERN)),
    )


def _zoned(text: Column) -> Column:
    return F.when(
        text.rlike(OFFSET_TIME_SHAPE), F.try_to_timestamp(text, F.lit(OFFSET_TIME_PATTERN))
    )


def plain_time_ok(text: Column) -> Column:
    """True when ``text`` is a valid zoneless wire time."""
    return _plain(text).isNotNull()


def offset_time_ok(text: Column) -> Column:
    """True when ``text`` is a valid ISO time with an explicit offset."""
    return _zoned(text).isNotNull()


def wire_time_text(ts: Column | str) -> Column:
    """Format an instant the way the app writes event time, in UTC."""
    return F.date_format(wall_clock(ts), WIRE_TIME_PATTERN)
