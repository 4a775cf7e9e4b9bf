"""Column expressions shared by batch and streaming plans (all JVM-side)."""

from reelpulse.functions.eventtime import format_event_time, parse_event_time, utc_date, utc_hour
from reelpulse.functions.wire import decode_event_json, encode_event_json, is_view, message_key

__all__ = [
    "decode_event_json",
    "encode_event_json",
    "format_event_time",
    "is_view",
    "message_key",
    "parse_event_time",
    "utc_date",
    "utc_hour",
]
