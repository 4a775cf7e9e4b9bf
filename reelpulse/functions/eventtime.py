"""Parsing of event-time text and UTC calendar fields.

Event times arrive as ISO-8601 text, usually without a zone.  The accepted
form is ``YYYY-MM-DD``, then ``T`` or one space, then ``HH:MM:SS``, then an
optional fraction of 1 to 9 digits (kept to the microsecond) and an optional
``Z`` or ``+HH:MM`` / ``-HH:MM`` offset, after removing surrounding white
space.  Text without a zone is UTC.  Anything else, and dates or times that
do not exist, parse to null; no row ever fails.

Everything here is built from native expressions, so parsing stays inside
whole-stage code generation, and nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around the text before parsing.
_WHITE_SPACE = " \t\n\r\f\u000b"

# The whole accepted shape.  Any offset of hours and minutes counts; it is
# applied as a number of minutes, not looked up as a time zone.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:\.\d{1,9})?"
    r"(?:Z|[+-]\d{2}:[0-5]\d)?$"
)

_SECONDS_PER_DAY = 86400


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def parse_event_time(timestamp: Column | str) -> Column:
    """The instant an event-time text denotes, as a ``TIMESTAMP``; null if invalid.

    One regular-expression match validates the shape.  The wall-clock part
    is built with ``try_make_timestamp`` in UTC (null for dates that do not
    exist), then the fraction and the zone offset are applied as integer
    microseconds, so no per-row zone lookup or format parser runs.  Every
    step is null-safe and never throws, so it is evaluated unconditionally.
    """
    raw = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    text = F.btrim(raw, F.lit(_WHITE_SPACE))
    # Everything after the seconds: an optional '.digits', then '', 'Z' or '+HH:MM'.
    tail = F.substring(text, 20, 64)
    tail_len = F.length(tail)
    zone_len = F.when(tail.endswith("Z"), 1).when(F.substr(tail, F.lit(-6), F.lit(1)).isin("+", "-"), 6).otherwise(0)
    # Without a fraction the length below is not positive and the substring is empty.
    fraction = F.substr(tail, F.lit(2), tail_len - 1 - zone_len)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("bigint")
    offset_hours = F.substr(tail, tail_len - 4, F.lit(2)).try_cast("int")
    offset_minutes = F.substr(tail, tail_len - 1, F.lit(2)).try_cast("int")
    sign = F.when(F.substr(tail, tail_len - 5, F.lit(1)) == "-", -1).otherwise(1)
    offset = F.when(zone_len == 6, sign * (offset_hours * 60 + offset_minutes)).otherwise(0)
    wall_clock = F.try_make_timestamp(
        _part(text, 1, 4),
        _part(text, 6, 2),
        _part(text, 9, 2),
        _part(text, 12, 2),
        _part(text, 15, 2),
        _part(text, 18, 2).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    # Null unless the whole text has the accepted shape.  Kept outside any
    # conditional so Spark evaluates the shared sub-expressions once per row.
    shape_ok = F.when(text.rlike(EVENT_TIME_PATTERN), F.lit(0).cast("bigint"))
    return F.timestamp_micros(F.unix_micros(wall_clock) + micros - offset.cast("bigint") * 60_000_000 + shape_ok)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_seconds(col), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / _SECONDS_PER_DAY).cast("int"))


# Wire format of event times: ISO-8601 local time with microseconds, no zone.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def format_event_time(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC with all six fraction digits.

    The text is formatted in the session time zone, which jobs pin to UTC
    (see ``reelpulse.session.use_utc``); ``parse_event_time`` reads it back
    exactly.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, EVENT_TIME_FORMAT)
