"""Event-time parsing agrees with a plain-Python reading of the accepted form."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from reelpulse.functions import parse_event_time, utc_date, utc_hour
from reelpulse.sources.tables import read_table

_SHAPE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?"
)


def brute_force(text):
    if text is None:
        return None
    m = _SHAPE.fullmatch(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if minutes > 59:
            return None
        offset = sign * dt.timedelta(hours=hours, minutes=minutes)
    return local - offset


# Made-up time texts for the test, valid and invalid.
SAMPLES = [
    "2026-03-02T23:02:38.387707",
    "2026-03-02 10:57:18",
    "2026-03-02T21:52:01Z",
    "2026-03-12T21:12:11.785252+01:00",
    "2026-03-12T01:12:11-05:30",
    "2026-03-14T10:00:00.1234567",
    "2026-03-14T10:00:00.123456789",
    "  2026-03-14T10:00:00  ",
    "\t2026-03-14T10:00:00\n",
    "2026-03-25t20:51:05.263474",
    "03/14/2026 10:00",
    "1772841600",
    "not a time",
    "",
    None,
    "2026-02-30T10:00:00",
    "2026-03-02T24:00:00",
    "2026-03-02T23:60:00",
    "2026-03-02T23:59:60",
    "2026-03-02T10:00:00.",
    "2026-03-02T10:00:00.1234567890",
    "2026-03-02T10:00:00+19:00",
    "2026-03-02T10:00:00-23:59",
    "2026-03-02T10:00:00+01:60",
    "2026-03-02T10:00",
    "2026-03-02",
    "2024-02-29T00:00:00",
    "2026-03-02T10:00:00ZZ",
]


def test_parse_matches_brute_force_on_samples(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "timestamp string")
    got = df.select("timestamp", parse_event_time("timestamp").alias("ts")).collect()
    for row in got:
        assert row.ts == brute_force(row.timestamp), row.timestamp


def test_parse_matches_brute_force_on_history(spark, odd_dir):
    events = read_table(spark, odd_dir, "view_events").select("timestamp")
    parsed = events.select("timestamp", parse_event_time("timestamp").alias("ts")).collect()
    mismatches = [r for r in parsed if r.ts != brute_force(r.timestamp)]
    assert not mismatches[:5]


def test_hour_and_date_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2026-03-02T23:30:00+01:00",), ("2026-03-02T23:30:00",)], "timestamp string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(
            utc_hour(parse_event_time("timestamp")).alias("h"), utc_date(parse_event_time("timestamp")).alias("d")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.h, r.d) for r in got] == [(22, dt.date(2026, 3, 2)), (23, dt.date(2026, 3, 2))]


def test_parsing_never_fails_a_row(spark):
    junk = spark.createDataFrame([("9999-99-99T99:99:99",), ("0000-00-00 00:00:00",), ("２０２６",)], "timestamp string")
    assert junk.select(parse_event_time("timestamp").alias("ts")).where(F.col("ts").isNotNull()).count() == 0
