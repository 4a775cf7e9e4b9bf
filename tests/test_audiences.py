"""Similar titles and concurrent plays on small rows, against brute-force versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelpulse.operators.concurrency import peak_concurrent_plays
from reelpulse.operators.similarity import similar_titles
from reelpulse.schema import EVENT_SCHEMA


def _views(spark, pairs):
    rows = [(None, user, movie, "view", None, None, None) for user, movie in pairs]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _expected(pairs, length, min_viewers):
    viewers = defaultdict(set)
    for user, movie in pairs:
        if user is not None and movie is not None:
            viewers[movie].add(user)
    viewers = {m: v for m, v in viewers.items() if len(v) >= min_viewers}
    result = set()
    for movie, own in viewers.items():
        near = [(-len(own & v) / len(own | v), m, len(own & v)) for m, v in viewers.items() if m != movie and own & v]
        result |= {(movie, rank, m, shared, -s) for rank, (s, m, shared) in enumerate(sorted(near)[:length], 1)}
    return result


@pytest.mark.parametrize("active_viewers", [1, 5, 70])
def test_similar_titles_equal_all_pairs(spark, active_viewers):
    rng = random.Random(active_viewers)
    pairs = [(rng.randrange(60), int(rng.paretovariate(0.7)) % 40) for _ in range(500)]
    # Made-up devices that watched everything, titles that only they watched, and odd rows.
    pairs += [(user, movie) for user in (100, 101, 102) for movie in range(50)]
    pairs += [(None, 1), (3, None), *pairs[:20]]
    found = similar_titles(_views(spark, pairs), length=4, min_viewers=2, active_viewers=active_viewers).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _expected(pairs, 4, 2)


def test_similar_titles_without_rows(spark):
    assert similar_titles(_views(spark, [])).collect() == []
    assert similar_titles(_views(spark, [(u, 1) for u in range(20)])).collect() == []


def _plays(spark, plays):
    rows = [(str(i), 1, 1, "view", time, duration, None) for i, (time, duration) in enumerate(plays)]
    return spark.createDataFrame(rows, EVENT_SCHEMA).withColumn("ts", F.col("timestamp").cast("timestamp"))


def _peaks(events):
    return {r["hour_start"].hour: (r["peak"], r["peak_at"]) for r in peak_concurrent_plays(events).collect()}


def test_plays_run_up_to_their_end(spark):
    day = "2026-03-01 "
    plays = [
        (day + "10:00:00", 3600),  # ends with the hour: not in the next
        (day + "10:30:00", 60),
        (day + "10:31:00", 60),  # starts as the one before ends
        (day + "12:59:59.5", 7200),  # runs in three hours
        (day + "13:00:00", 30),
        (day + "16:00:00", 29),  # too short
        (day + "17:00:00", 7201),  # too long
        (day + "18:00:00", None),
        (None, 60),
    ]
    at = lambda *clock: datetime(2026, 3, 1, *clock)
    assert _peaks(_plays(spark, plays)) == {
        10: (2, at(10, 30)),
        12: (1, at(12, 59, 59, 500000)),
        13: (2, at(13)),
        14: (1, at(14)),
    }


def test_equal_events_are_one_play(spark):
    events = _plays(spark, [("2026-03-01 10:00:05", 60), ("2026-03-01 10:00:05", 60)])
    assert _peaks(events.union(events))[10][0] == 2
    assert _peaks(events.limit(0)) == {}
