"""Streams that remember: redeliveries and starts are recognised across batches and restarts."""

from __future__ import annotations

import datetime as dt
import json

from reelpulse.plans.stream_jobs import run_redelivery_free_views, run_time_to_finish
from reelpulse.schema import EVENT_SCHEMA, MESSAGE_SCHEMA
from reelpulse.session import scratch_path
from reelpulse.sources.messages import Topic
from reelpulse.streaming import completion, redelivery

START = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def message(offset, minute, n, key=b"1", movie=5, partition=0, kind="view", time="2026-03-01T09:00:30"):
    """A broker message received ``minute`` minutes after the start; its event is made up for the test."""
    event = dict(event_id=f"e{n}", user_id=1, movie_id=movie, event_type=kind, timestamp=time, duration=None, rating=None)
    return (key, json.dumps(event).encode(), "t", partition, offset, START + dt.timedelta(minutes=minute), 0)


def test_redeliveries_count_once_across_restarts(spark):
    parts = [
        [message(0, 0, 1), message(1, 1, 1), message(2, 2, 2), message(3, 3, 3, key=None), message(4, 4, 3, key=None)],
        # Redelivered after the restart; the same event under another key or partition is another message.
        [message(5, 30, 2), message(6, 31, 2, key=b"2"), message(0, 32, 2, partition=1), message(7, 33, 9, kind="pause")],
        [message(8, 58, 1), message(9, 59, 4, movie=None), message(10, 59, 5, time="never")],
    ]
    topic = Topic(path=scratch_path(spark, "topic"))
    path, checkpoint = scratch_path(spark, "views"), scratch_path(spark, "checkpoints")
    for part in parts:  # the query ends after each part and starts again from its checkpoint
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic.path)
        found = run_redelivery_free_views(spark, topic, path, checkpoint)
    counts = {(r["movie_id"], r["view_count"]) for r in found.collect()}
    assert counts == {(5, 5), (None, 1)}
    assert redelivery.view_log(spark, path).compact(keep=1)
    assert {(r["movie_id"], r["view_count"]) for r in redelivery.view_counts(spark, path).collect()} == counts


def test_starts_meet_their_earliest_finish_across_restarts(spark):
    def event(user, kind, seconds, movie=5):
        time = (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%f")
        return ("e", user, movie, kind, time, None, None)

    hour = 3600
    parts = [
        [event(1, "view", 0), event(1, "view", 0), event(2, "view", 0), event(3, "view", 0), event(4, "complete", 0), event(5, "View", 0)],
        # Exactly four hours later counts, a moment more does not.
        [event(1, "view", 60), event(1, "complete", 90.7), event(5, "complete", 90), event(2, "complete", 4 * hour)],
        [event(1, "complete", 4 * hour), event(3, "complete", 4 * hour + 0.001), event(4, "view", 4 * hour + 1)],
    ]
    feed, path, checkpoint = (scratch_path(spark, name) for name in ("feed", "matches", "checkpoints"))
    for part in parts:
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        found = run_time_to_finish(spark, spark.readStream.schema(EVENT_SCHEMA).parquet(feed), path, checkpoint)
    expected = {(1, 0, 90), (1, 60, 30), (2, 0, 4 * hour)}
    seen = lambda rows: {(r["user_id"], int((r["started"].replace(tzinfo=None) - START.replace(tzinfo=None)).total_seconds()), r["seconds"]) for r in rows.collect()}
    assert seen(found) == expected
    completion.completion_log(spark, path).compact(keep=0)
    assert seen(completion.completion_times(spark, path)) == expected
