"""Boundary cases of the trailing reports and the merge cut-off, on made-up rows."""

from __future__ import annotations

import datetime as dt

from reelpulse.operators import merge, trailing, versions
from reelpulse.operators.batch_views import with_event_time
from tests.helpers import as_multiset

AS_OF = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def t(h, m):
    return dt.datetime(2026, 3, 2, h, m)


def views_log(spark, rows):
    return spark.createDataFrame(
        rows, "window_start timestamp, window_end timestamp, movie_id int, view_count bigint, batch_id bigint"
    )


def test_window_starting_exactly_at_the_bound_is_dropped(spark):
    log = views_log(spark, [(t(11, 0), t(11, 1), 1, 5, 1), (t(11, 1), t(11, 2), 2, 3, 1), (t(12, 30), t(12, 31), 3, 1, 2)])
    got = trailing.trailing_movie_views(log, AS_OF).collect()
    assert as_multiset(got) == as_multiset([(2, 3), (3, 1)])


def test_trending_sums_current_versions_not_the_whole_log(spark):
    log = views_log(
        spark,
        [(t(11, 30), t(11, 31), 1, 2, 1), (t(11, 30), t(11, 31), 1, 3, 2), (t(11, 30), t(11, 31), 1, 4, 3),
         (t(11, 31), t(11, 32), 1, 1, 3), (t(11, 30), t(11, 31), None, 9, 1), (t(11, 30), t(11, 31), 2, 5, 2),
         (t(11, 30), t(11, 31), 2, 5, 2)],
    )
    got = trailing.trending_movies(versions.latest_versions(log), AS_OF).collect()
    assert [tuple(r) for r in got] == [(None, 9), (1, 5), (2, 5)]


def test_recent_ratings_keep_one_row_per_window_newest_first(spark):
    log = spark.createDataFrame(
        [(t(11, 5), t(11, 10), 7, 4.0, 1, 4, 1), (t(11, 50), t(11, 55), 7, 3.0, 2, 6, 2), (t(11, 50), t(11, 55), 7, 2.5, 4, 10, 3),
         (t(11, 50), t(11, 55), None, 5.0, 1, 5, 3), (t(10, 55), t(11, 0), 8, 1.0, 1, 1, 1)],
        "window_start timestamp, window_end timestamp, movie_id int, avg_rating double, rating_count bigint, rating_sum bigint, batch_id bigint",
    )
    got = trailing.recent_ratings(versions.latest_versions(log), AS_OF).collect()
    assert [tuple(r) for r in got] == [(7, 2.5, 4), (None, 5.0, 1), (7, 4.0, 1)]


def test_event_share_sums_to_one_and_is_empty_without_rows(spark):
    mix = spark.createDataFrame([("view", 3), ("pause", 1), (None, 4)], "event_type string, total_events bigint")
    shares = {r.event_type: r.share for r in trailing.event_share(mix).collect()}
    assert shares == {"view": 0.375, "pause": 0.125, None: 0.5}
    assert trailing.event_share(mix.limit(0)).count() == 0


def test_merge_counts_each_side_of_the_cutoff_once(spark):
    events = with_event_time(
        spark.createDataFrame(
            [("a", 1, 1, "view", "2026-03-22T23:59:59.999999", None, None),
             ("b", 1, 1, "view", "2026-03-23T00:00:00", None, None),
             ("c", 1, 2, "view", "not a time", None, None),
             ("d", 1, None, "view", "2026-03-01T10:00:00", None, 5)],
            "event_id string, user_id int, movie_id int, event_type string, timestamp string, duration int, rating int",
        )
    )
    log = views_log(
        spark,
        [(dt.datetime(2026, 3, 22, 23, 59), dt.datetime(2026, 3, 23, 0, 0), 1, 7, 1),
         (dt.datetime(2026, 3, 23, 0, 0), dt.datetime(2026, 3, 23, 0, 1), 1, 2, 1),
         (dt.datetime(2026, 3, 23, 0, 0), dt.datetime(2026, 3, 23, 0, 1), 1, 3, 2),
         (dt.datetime(2026, 3, 23, 0, 5), dt.datetime(2026, 3, 23, 0, 6), 3, 1, 2)],
    )
    got = merge.merged_movie_views(events, versions.latest_versions(log)).collect()
    assert as_multiset(got) == as_multiset([(1, 4), (None, 1), (3, 1)])
