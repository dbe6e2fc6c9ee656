"""Reading-time parsing.

A valid reading time is ``yyyy-MM-dd``, then ``T`` or one space, then ``HH:mm:ss``, an optional
fraction of 1 to 9 digits (cut to microseconds) and an optional ``Z`` or ``+HH:MM``/``-HH:MM``
offset; no zone means UTC. The whole text must match and name a real date and time. Bare clock
times, epoch digits, empty text and surrounding spaces are invalid.

The layout is checked by one regular expression and the text is then cast, which rejects month 13,
30 February, hour 24 and bad offsets, and takes a fraction of the time of a date-time formatter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_reading_time(text: Column) -> Column:
    """UTC timestamp of a reading-time text, or null when the text is not a valid time.

    One regular expression checks the layout, a missing zone becomes ``Z``, and the cast checks that
    the fields name a real instant. The result does not depend on the session zone.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(READING_TIME_PATTERN), zoned.try_cast("timestamp"))


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    moment = F.unix_micros((F.col(time) if isinstance(time, str) else time).cast("timestamp"))
    return F.date_from_unix_date(F.floor(moment / F.lit(86_400_000_000)).cast("int"))


def utc_start(time: Column | str, width_s: int) -> Column:
    """The start of the ``width_s``-second period, counted from UTC midnight, that holds a timestamp."""
    moment = F.unix_micros((F.col(time) if isinstance(time, str) else time).cast("timestamp"))
    return F.timestamp_micros(moment - F.pmod(moment, F.lit(width_s * 1_000_000)))


def utc_minute_text(time: str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm`` in UTC, whatever the session's time zone."""
    clock = F.pmod(F.unix_micros(time), F.lit(86_400_000_000))
    hour, minute = F.floor(clock / 3_600_000_000), F.floor(F.pmod(clock, F.lit(3_600_000_000)) / 60_000_000)
    return F.format_string("%s %02d:%02d", utc_day(time).cast("string"), hour, minute)
