"""Reports over the speed layer's update logs and the serving-layer merge.

``view_count_log`` and ``rating_log`` are update-mode logs of running
totals; every report reads them through ``latest_versions``.  In live runs
``as_of`` is the current time; over stored logs it defaults to the newest
window end in the log, computed as a scalar subquery.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import batch_views, merge, trailing, versions
from reelpulse.plans.history_reports import timed_events_sql
from reelpulse.operators.leaderboards import DEFAULT_K
from reelpulse.session import use_utc
from reelpulse.sources.tables import read_table

VIEW_LOG = "view_count_log"
RATING_LOG = "rating_log"


def _log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, name)


def newest_window_end(log: DataFrame) -> Column:
    return log.agg(F.max("window_end")).scalar()


def run_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_versions(_log(spark, tables_dir, VIEW_LOG))


def run_latest_rating_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_versions(_log(spark, tables_dir, RATING_LOG))


def run_trailing_movie_views(
    spark: SparkSession, tables_dir: str, lookback: timedelta = trailing.DEFAULT_LOOKBACK, as_of=None
) -> DataFrame:
    log = _log(spark, tables_dir, VIEW_LOG)
    as_of = newest_window_end(log) if as_of is None else as_of
    return trailing.trailing_movie_views(versions.latest_versions(log), as_of, lookback)


def run_trending_movies(
    spark: SparkSession,
    tables_dir: str,
    lookback: timedelta = trailing.DEFAULT_LOOKBACK,
    k: int = DEFAULT_K,
    as_of=None,
) -> DataFrame:
    log = _log(spark, tables_dir, VIEW_LOG)
    as_of = newest_window_end(log) if as_of is None else as_of
    return trailing.trending_movies(versions.latest_versions(log), as_of, lookback, k)


def run_recent_ratings(
    spark: SparkSession,
    tables_dir: str,
    lookback: timedelta = trailing.DEFAULT_LOOKBACK,
    k: int = DEFAULT_K,
    as_of=None,
) -> DataFrame:
    log = _log(spark, tables_dir, RATING_LOG)
    as_of = newest_window_end(log) if as_of is None else as_of
    return trailing.recent_ratings(versions.latest_versions(log), as_of, lookback, k)


def run_merged_movie_views(spark: SparkSession, tables_dir: str, cutoff=merge.DEFAULT_CUTOFF) -> DataFrame:
    events = batch_views.with_event_time(read_table(use_utc(spark), tables_dir, "view_events"))
    current = versions.latest_versions(_log(spark, tables_dir, VIEW_LOG))
    return merge.merged_movie_views(events, current, cutoff)


def run_merged_ratings(spark: SparkSession, tables_dir: str, cutoff=merge.DEFAULT_CUTOFF) -> DataFrame:
    events = batch_views.with_event_time(read_table(use_utc(spark), tables_dir, "view_events"))
    current = versions.latest_versions(_log(spark, tables_dir, RATING_LOG))
    return merge.merged_ratings(events, current, cutoff)


# Expected-result SQL (DuckDB, over the tables registered as views) stating what
# each report returns; tests compare the jobs with it.  Timestamps are
# returned as TIMESTAMPTZ, the type of Spark's TIMESTAMP.


def latest_log_sql(log: str, measures: str) -> str:
    """The current row of each (window, title) group of an update log."""
    return f"""
SELECT window_start, window_end, movie_id, {measures}
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, movie_id ORDER BY batch_id DESC) AS version_rank
      FROM {log})
WHERE version_rank = 1
"""


LATEST_VERSIONS_SQL = latest_log_sql("view_count_log", "view_count, batch_id")

LATEST_RATING_VERSIONS_SQL = latest_log_sql("rating_log", "avg_rating, rating_count, rating_sum, batch_id")

TRAILING_MOVIE_VIEWS_SQL = f"""
WITH current_views AS ({LATEST_VERSIONS_SQL}),
     bound AS (SELECT max(window_end) - INTERVAL 1 HOUR AS t FROM view_count_log)
SELECT movie_id, CAST(sum(view_count) AS BIGINT) AS total_views
FROM current_views, bound WHERE window_start > bound.t GROUP BY movie_id
"""

TRENDING_MOVIES_SQL = TRAILING_MOVIE_VIEWS_SQL + " ORDER BY total_views DESC, movie_id ASC NULLS LAST LIMIT 20"

RECENT_RATINGS_SQL = f"""
WITH current_ratings AS ({LATEST_RATING_VERSIONS_SQL}),
     bound AS (SELECT max(window_end) - INTERVAL 1 HOUR AS t FROM rating_log)
SELECT movie_id, avg_rating, rating_count
FROM current_ratings, bound WHERE window_start > bound.t
ORDER BY window_start DESC, movie_id ASC NULLS LAST LIMIT 20
"""

MERGED_MOVIE_VIEWS_SQL = f"""
WITH {timed_events_sql("view_events")},
     current_views AS ({LATEST_VERSIONS_SQL}),
     both_layers AS (
       SELECT movie_id, count(*) AS view_count FROM timed_events
       WHERE event_type = 'view' AND ts < TIMESTAMP '2026-03-23 00:00:00' GROUP BY movie_id
       UNION ALL
       SELECT movie_id, sum(view_count) FROM current_views
       WHERE window_start >= TIMESTAMPTZ '2026-03-23 00:00:00+00' GROUP BY movie_id)
SELECT movie_id, CAST(sum(view_count) AS BIGINT) AS view_count FROM both_layers GROUP BY movie_id
"""

MERGED_RATINGS_SQL = f"""
WITH {timed_events_sql("view_events")},
     current_ratings AS ({LATEST_RATING_VERSIONS_SQL}),
     both_layers AS (
       SELECT movie_id, count(*) AS rating_count, sum(rating) AS rating_sum FROM timed_events
       WHERE rating IS NOT NULL AND ts < TIMESTAMP '2026-03-23 00:00:00' GROUP BY movie_id
       UNION ALL
       SELECT movie_id, sum(rating_count), sum(rating_sum) FROM current_ratings
       WHERE window_start >= TIMESTAMPTZ '2026-03-23 00:00:00+00' GROUP BY movie_id)
SELECT movie_id, sum(rating_sum) / sum(rating_count) AS avg_rating,
       CAST(sum(rating_count) AS BIGINT) AS rating_count, CAST(sum(rating_sum) AS BIGINT) AS rating_sum
FROM both_layers GROUP BY movie_id
"""
