"""Unfinished titles do not depend on how the event stream arrives."""

from __future__ import annotations

import datetime as dt

from reelpulse.schema import EVENT_SCHEMA
from reelpulse.session import scratch_path
from reelpulse.streaming.progress import start_progress, unfinished_titles
from reelpulse.streaming.speed_layer import BOUNDED_TRIGGER

# Events made up for this test: (user, title, type, minute).
EVENTS = [
    (1, 10, "complete", 30),  # arrives before the play that it ends
    (1, 10, "view", 5),
    (2, 10, "view", 5),
    (2, 10, "complete", 30),
    (2, 10, "resume", 40),  # started again
    (3, 10, "pause", 7),
    (3, 10, "complete", 7),  # at the same time: finished
    (4, 10, "VIEW", 1),
    (4, 11, "seek", 1),
    (5, 10, "view", 3),
    (5, 10, "view", 3),
    (None, 10, "view", 3),
]


def test_batches_and_restarts_do_not_change_unfinished_titles(spark):
    rows = [("e", user, movie, kind, f"2026-03-02T10:{m:02d}:00", None, None) for user, movie, kind, m in EVENTS]
    expected = {(2, 10, dt.datetime(2026, 3, 2, 10, 40)), (5, 10, dt.datetime(2026, 3, 2, 10, 3))}
    for parts in ([rows], [rows[:2], rows[2:4], rows[4:]], [rows[6:], rows[:6]]):
        feed, log, checkpoint = (scratch_path(spark, name) for name in ("feed", "progress", "checkpoints"))
        for part in parts:  # the query ends after each part and starts again from its checkpoint
            spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
            events = spark.readStream.schema(EVENT_SCHEMA).parquet(feed)
            start_progress(events, log, checkpoint, BOUNDED_TRIGGER).awaitTermination()
        assert {tuple(r) for r in unfinished_titles(spark, log).collect()} == expected
