"""Estimates stay within their stated error of exact brute-force answers."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from reelpulse.operators import batch_views, sketches
from reelpulse.session import scratch_path
from reelpulse.sources.tables import read_table


def test_approx_overview_totals_within_five_percent(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        events = read_table(spark, folder, "view_events")
        exact = batch_views.overview_totals(events).collect()[0]
        est = sketches.approx_overview_totals(events).collect()[0]
        assert abs(est.est_users - exact.total_users) <= 0.05 * exact.total_users
        assert abs(est.est_movies - exact.total_movies) <= 0.05 * exact.total_movies


def test_approx_overview_totals_zero_when_empty(spark, sf_tiny):
    events = read_table(spark, sf_tiny, "view_events").limit(0)
    assert tuple(sketches.approx_overview_totals(events).collect()[0]) == (0, 0)


def test_approx_viewers_per_movie_within_ten_percent(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        events = read_table(spark, folder, "view_events")
        views = events.where(
            (F.col("event_type") == "view") & F.col("movie_id").isNotNull() & F.col("user_id").isNotNull()
        )
        exact = {r.movie_id: r.n for r in views.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
        est = {r.movie_id: r.est_viewers for r in sketches.approx_viewers_per_movie(events).collect()}
        assert set(est) == set(exact)
        for movie, n in exact.items():
            assert est[movie] >= 1
            assert abs(est[movie] - n) <= 0.1 * n, movie


def _check_heavy_hitters(found: dict, counts: Counter, share=0.01, error=0.005):
    total = sum(counts.values())
    for key, c in counts.items():
        if c >= share * total:
            assert key in found, key
        if c < (share - error) * total:
            assert key not in found, key
    for key, est in found.items():
        assert abs(est - counts[key]) <= error * total


def test_heavy_hitter_movies_against_exact_counts(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        events = read_table(spark, folder, "view_events")
        views = events.where((F.col("event_type") == "view") & F.col("movie_id").isNotNull())
        counts = Counter({r.movie_id: r.c for r in views.groupBy("movie_id").agg(F.count("*").alias("c")).collect()})
        found = {r.movie_id: r.est_views for r in sketches.heavy_hitter_movies(events).collect()}
        _check_heavy_hitters(found, counts)


def test_heavy_hitters_with_many_partitions_and_a_flat_tail(spark):
    # Made-up keys: three hot keys over a long flat tail, spread over many partitions.
    keys = spark.range(0, 200_000, numPartitions=16).select(
        F.when(F.col("id") % 10 == 0, F.lit(1))
        .when(F.col("id") % 50 == 1, F.lit(2))
        .when(F.col("id") % 97 == 2, F.lit(3))
        .otherwise(F.col("id") % 5000 + 100)
        .alias("key")
    )
    counts = Counter({r.key: r.c for r in keys.groupBy("key").agg(F.count("*").alias("c")).collect()})
    found = {r.key: r.est for r in sketches.heavy_hitters(keys).collect()}
    _check_heavy_hitters(found, counts)
    assert {1, 2, 3} <= set(found)


def test_late_events_replace_only_their_day(spark):
    path = scratch_path(spark, "daily-sketches")
    columns = "event_date date, user_id int, movie_id int, event_type string"
    monday, sunday = datetime.date(2026, 3, 2), datetime.date(2026, 3, 1)
    first = [(sunday, 1, 5, "view"), (monday, 1, 5, "pause")]
    late = [(monday, 1, 5, "pause"), (monday, 2, 6, "view"), (monday, None, None, None)]
    for rows in (first, late):
        sketches.store_daily_sketches(sketches.daily_sketches(spark.createDataFrame(rows, columns)), path)
    found = sketches.distinct_over_ranges(sketches.read_daily_sketches(spark, path), (1, 2)).collect()
    counts = {(r.range_end, r.days): (r.est_viewers, r.est_titles) for r in found}
    assert counts == {(sunday, 1): (1, 1), (sunday, 2): (1, 1), (monday, 1): (2, 1), (monday, 2): (2, 2)}
