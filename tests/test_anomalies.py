"""Anomaly scores equal a brute-force trailing-baseline computation."""

from __future__ import annotations

import datetime as dt
import math

from reelpulse.operators.anomalies import activity_anomalies


def test_spike_minute_is_flagged_with_brute_force_baseline(spark):
    base = dt.datetime(2026, 3, 2, 0, 0)
    # Made-up feed: one event every minute for two hours, a burst of 30 in
    # minute 90, and one title-free minute stream (movie ids null).
    rows = [(base + dt.timedelta(minutes=m, seconds=5), "pause", None) for m in range(120)]
    rows += [(base + dt.timedelta(minutes=90, seconds=s), "pause", None) for s in range(30)]
    events = spark.createDataFrame(rows, "ts timestamp, event_type string, movie_id int")
    got = activity_anomalies(events).where("scope = 'minute'").collect()
    assert [r.window_start for r in got] == [base + dt.timedelta(minutes=90)]
    counts = {m: 1 for m in range(120)}
    counts[90] += 30
    window = [counts.get(m, 0) for m in range(30, 90)]
    mean = sum(window) / 60
    variance = sum(c * c for c in window) / 60 - mean * mean
    row = got[0]
    assert row["count"] == 31
    assert math.isclose(row.baseline_mean, mean)
    assert math.isclose(row.score, (31 - mean) / math.sqrt(variance + 1))


def test_drop_to_zero_is_flagged(spark):
    base = dt.datetime(2026, 3, 2, 0, 0)
    # Made-up feed: ten events every minute, then a silent minute 80.
    rows = [
        (base + dt.timedelta(minutes=m, seconds=s), "pause", None) for m in range(100) if m != 80 for s in range(10)
    ]
    events = spark.createDataFrame(rows, "ts timestamp, event_type string, movie_id int")
    got = activity_anomalies(events).where("scope = 'minute'").collect()
    assert [(r.window_start, r["count"]) for r in got] == [(base + dt.timedelta(minutes=80), 0)]
