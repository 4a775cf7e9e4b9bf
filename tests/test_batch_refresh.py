"""The batch refresh replaces the four views and leaves them alone on empty input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelpulse.functions import format_event_time, parse_event_time


def test_formatted_event_time_parses_back_exactly(spark):
    instants = [dt.datetime(2026, 3, 2, 23, 59, 59, 999999), dt.datetime(2026, 3, 2, 0, 0)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    text = df.select(format_event_time("ts").alias("t"), "ts")
    back = text.select("t", "ts", parse_event_time(F.col("t")).alias("again")).collect()
    assert [r.t for r in back] == ["2026-03-02T23:59:59.999999", "2026-03-02T00:00:00.000000"]
    assert all(r.again == r.ts for r in back)
