"""Ranges of days answered from stored summaries, against the events themselves."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from reelpulse.functions import parse_event_time
from reelpulse.operators import dailysummaries as D
from reelpulse.operators.sketches import store_daily_sketches
from reelpulse.plans import history_jobs
from reelpulse.session import scratch_path
from reelpulse.sources.tables import read_table
from tests.helpers import as_multiset, duckdb_over

EVENTS = "user_id int, movie_id int, duration int, event_date date"
LAST = date(2026, 3, 29)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_viewers_equal_expected_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = history_jobs.run_exact_daily_viewers(spark, tables).collect()
    assert as_multiset(found) == as_multiset(duckdb_over(tables).execute(history_jobs.EXACT_DAILY_VIEWERS_SQL).fetchall())


def test_late_events_replace_only_their_date(spark):
    """Viewers far apart, so that they fall into different blocks, and gaps between days."""
    day = lambda n: date(2026, 3, 1) + timedelta(days=n)
    rows = [(5, 1, 1, day(0)), (5, 1, 1, day(0)), (90_000_000, 1, 1, day(3)), (5, 1, 1, day(9)), (7, 1, 1, day(40)), (None, 1, 1, day(2))]
    path = scratch_path(spark, "sets")
    store_daily_sketches(D.daily_viewer_sets(spark.createDataFrame(rows, EVENTS)), path)
    stored = lambda: {r["day"]: tuple(r)[1:] for r in D.active_viewers(D.read_summaries(spark, path, D.VIEWER_SETS)).collect()}
    assert stored() == {day(0): (1, 1, 1, 1, 0), day(3): (1, 2, 2, 1, 0), day(9): (1, 2, 2, 0, 1), day(40): (1, 1, 1, 1, 0)}
    late = spark.createDataFrame([(90_000_000, 1, 1, day(3)), (7, 1, 1, day(3))], EVENTS)
    store_daily_sketches(D.daily_viewer_sets(late), path)
    assert stored()[day(3)] == (2, 3, 3, 2, 0) and stored()[day(40)] == (1, 1, 1, 0, 0)


def test_no_events(spark):
    path = scratch_path(spark, "sets")
    nothing = spark.createDataFrame([], EVENTS)
    spark.createDataFrame([], D.VIEWER_SETS).write.parquet(path)
    store_daily_sketches(D.daily_viewer_sets(nothing), path)
    assert D.active_viewers(D.read_summaries(spark, path, D.VIEWER_SETS)).isEmpty()


def test_quantiles_hold_places_near_the_wanted_ones(spark, sf_small):
    events = read_table(spark, sf_small, "view_events").where("duration is not null")
    values = defaultdict(list)
    for r in events.select("movie_id", "duration", parse_event_time("timestamp").cast("date").alias("day")).collect():
        for days in (7, 28):
            if r["day"] and LAST - timedelta(days=days) < r["day"] <= LAST:
                values[days, r["movie_id"]].append(r["duration"])
    found = history_jobs.run_duration_quantiles(spark, sf_small).collect()
    assert {(r["days"], r["movie_id"]): r["durations"] for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        held = sorted(values[r["days"], r["movie_id"]])
        for value, rank in ((r["median"], 0.5), (r["p95"], 0.95)):
            places = [i for i, v in enumerate(held, 1) if v == value]
            assert places and min(abs(p - rank * len(held)) for p in places) <= max(1, math.floor(0.02 * len(held)))
