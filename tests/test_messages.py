"""Message decoding of made-up payloads, one per kind of damage."""

from __future__ import annotations

import datetime as dt

from reelpulse.schema import MESSAGE_SCHEMA
from reelpulse.sources.messages import decode_messages

GOOD = b'{"event_id":"e1","user_id":7,"movie_id":101,"event_type":"view","timestamp":"2026-03-02T10:00:00","duration":30,"rating":null}'
# Made-up payloads for the test: valid, extra fields, mistyped fields and broken text.
PAYLOADS = {
    0: GOOD,
    1: GOOD[:-1] + b',"device":"tv","nested":{"a":[1,2]},"region":"\xc3\xa9u"}',
    2: b'{"event_id":"e2","user_id":"7","movie_id":4.5,"event_type":" VIEW\\t","timestamp":"x","duration":3000000000,"rating":4}',
    3: b"",
    4: b"null",
    5: b"[" + GOOD + b"," + GOOD + b"]",
    6: b'{"event_id": "e3", "user_id": 1',
    7: b"{oops",
    8: b"\xef\xbb\xbf" + GOOD,
    9: GOOD[:-1] + b',"note":"\xff\xfe"}',
    11: GOOD + b" trailing",
    12: GOOD + GOOD,
    13: GOOD + b"," + GOOD,
    14: GOOD + b"]",
    15: b"7",
    16: b" " + GOOD + b"\r\n",
    17: b'{"event_id":7,"event_type":true,"timestamp":{"a":1},"rating":4}',
    18: b'{"event_id":"7","event_type":"true","timestamp":"{}","rating":4}',
    19: b'{"event_id":"a"},null]',
    20: b'{"event_id":"a"},null]}',
    21: b'{"event_id":"a"},{"event_id":"b"}]',
    10: '{"event_id":"ｖｉｅｗ","event_type":"view "}'.encode(),
}


def test_each_message_gives_one_row_and_broken_ones_are_null(spark):
    broker = dt.datetime(2026, 3, 2, 10, 0, 1)
    rows = [(b"7", v, "playback-events", 0, offset, broker, 0) for offset, v in PAYLOADS.items()]
    got = {r.offset: r for r in decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert sorted(got) == sorted(PAYLOADS)
    fields = ("event_id", "user_id", "movie_id", "event_type", "timestamp", "duration", "rating")
    values = {o: tuple(getattr(got[o], f) for f in fields) for o in got}
    full = ("e1", 7, 101, "view", "2026-03-02T10:00:00", 30, None)
    assert values[0] == full
    assert values[1] == full
    assert values[2] == ("e2", None, None, " VIEW\t", "x", None, 4)
    for broken in (3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 15, 19, 20, 21):
        assert values[broken] == (None,) * 7, broken
    assert values[16] == full
    assert values[17] == (None,) * 6 + (4,)
    assert values[18] == ("7", None, None, "true", "{}", None, 4)
    assert values[10] == ("ｖｉｅｗ", None, None, "view ", None, None, None)
    assert all(r.broker_timestamp == broker for r in got.values())
