"""Hand-checked results on a few made-up events with nulls, copies and bad input."""

from __future__ import annotations

import datetime as dt

import pytest

from reelpulse.operators import leaderboards

# Made-up events for the test: a repeated row, a wrong-case type, an
# unparseable time, a null title and a broken line.
LINES = [
    '{"event_id":"e1","user_id":1,"movie_id":10,"event_type":"view","timestamp":"2024-01-01T10:00:05","duration":100,"rating":null}',
    '{"event_id":"e2","user_id":1,"movie_id":10,"event_type":"view","timestamp":"2024-01-01T10:00:59.999999","duration":null,"rating":5}',
    '{"event_id":"e3","user_id":1,"movie_id":20,"event_type":"pause","timestamp":"2024-01-01T10:01:00","duration":400,"rating":2}',
    '{"event_id":"e4","user_id":2,"movie_id":10,"event_type":"rating","timestamp":"2024-01-02T10:04:59","duration":null,"rating":null}',
    '{"event_id":"e5","user_id":2,"movie_id":null,"event_type":"view","timestamp":"2024-01-01T23:59:59","duration":null,"rating":null}',
    '{"event_id":"e6","user_id":3,"movie_id":10,"event_type":"VIEW","timestamp":"not a time","duration":30,"rating":4}',
    '{"event_id":"e1","user_id":1,"movie_id":10,"event_type":"view","timestamp":"2024-01-01T10:00:05","duration":100,"rating":null}',
    "{oops",
]


def t(day, hh, mm):
    return dt.datetime(2024, 1, day, hh, mm)


def test_top_rated_threshold_is_strict(spark):
    stats = spark.createDataFrame([(1, 4.0, 10), (2, 3.0, 11)], "movie_id int, avg_rating double, rating_count bigint")
    assert [r.movie_id for r in leaderboards.top_rated_movies(stats).collect()] == [2]


def test_leaderboard_ties_break_by_lowest_id_nulls_last(spark):
    data = [(None, 5)] + [(m, 5) for m in range(21, 0, -1)]
    pop = spark.createDataFrame(data, "movie_id int, view_count bigint")
    got = [r.movie_id for r in leaderboards.top_movies(pop).collect()]
    assert got == list(range(1, 21))


def test_hourly_profile_orders_null_last(spark):
    hourly = spark.createDataFrame([(None, 2), (23, 1), (0, 5)], "hour int, event_count bigint")
    assert [r.hour for r in leaderboards.hourly_profile(hourly).collect()] == [0, 23, None]
