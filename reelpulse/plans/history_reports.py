"""Batch views and dashboard reports over the typed event history (``view_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import batch_views, leaderboards, sketches, windows
from reelpulse.session import use_utc
from reelpulse.sources.tables import read_table

EVENTS = "view_events"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, EVENTS)


def run_event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its parsed UTC instant ``ts`` and UTC ``hour``."""
    return batch_views.with_event_time(_events(spark, tables_dir), filtered_later=False)


def run_user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_views.user_stats(_events(spark, tables_dir))


def run_movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_views.movie_popularity(_events(spark, tables_dir))


def run_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_views.rating_stats(_events(spark, tables_dir))


def run_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_views.hourly_activity(_events(spark, tables_dir))


def run_event_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_views.event_total(_events(spark, tables_dir))


def run_overview_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_views.overview_totals(_events(spark, tables_dir))


def run_top_users(spark: SparkSession, tables_dir: str, k: int = leaderboards.DEFAULT_K) -> DataFrame:
    return leaderboards.top_users(batch_views.user_stats(_events(spark, tables_dir)), k)


def run_top_movies(spark: SparkSession, tables_dir: str, k: int = leaderboards.DEFAULT_K) -> DataFrame:
    return leaderboards.top_movies(batch_views.movie_popularity(_events(spark, tables_dir)), k)


def run_top_rated_movies(
    spark: SparkSession,
    tables_dir: str,
    min_count: int = leaderboards.DEFAULT_MIN_RATINGS,
    k: int = leaderboards.DEFAULT_K,
) -> DataFrame:
    return leaderboards.top_rated_movies(batch_views.rating_stats(_events(spark, tables_dir)), min_count, k)


def run_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboards.hourly_profile(batch_views.hourly_activity(_events(spark, tables_dir)))


def _timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_views.with_event_time(_events(spark, tables_dir))


def run_window_movie_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.movie_views(_timed_events(spark, tables_dir))


def run_window_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.user_activity(_timed_events(spark, tables_dir))


def run_window_event_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.event_mix(_timed_events(spark, tables_dir))


def run_window_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.ratings(_timed_events(spark, tables_dir))


def run_approx_overview_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_overview_totals(_events(spark, tables_dir))


def run_approx_viewers_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_viewers_per_movie(_events(spark, tables_dir))


def run_heavy_hitter_movies(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_movies(_events(spark, tables_dir), share)


# Expected-result SQL (DuckDB, over the tables registered as views) stating what
# each report returns; tests compare the jobs with it.

def timed_events_sql(source: str, name: str = "timed_events") -> str:
    """A CTE adding ``ts``, the parsed instant as a naive UTC timestamp, to ``source``.

    Statements return instants as ``TIMESTAMPTZ`` (``timezone('UTC', ts)``),
    the type of Spark's ``TIMESTAMP``.
    """
    return rf"""
{name} AS (
  SELECT * EXCLUDE (t, tail, frac, zone, base),
         base + to_microseconds(CAST(rpad(substr(frac, 1, 6), 6, '0') AS BIGINT))
              - to_minutes(CASE WHEN zone IN ('', 'Z') THEN 0
                                ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(zone, 2, 2) AS INT) * 60 + CAST(substr(zone, 5, 2) AS INT))
                           END) AS ts
  FROM (
    SELECT *, CASE WHEN regexp_matches(t, '^\d{{4}}-\d{{2}}-\d{{2}}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,9}})?(?:Z|[+-]\d{{2}}:[0-5]\d)?$')
                   THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S') END AS base,
           regexp_extract(tail, '^\.(\d+)', 1) AS frac,
           regexp_extract(tail, '(Z|[+-]\d{{2}}:\d{{2}})$', 1) AS zone
    FROM (SELECT *, substr(t, 20) AS tail
          FROM (SELECT *, trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
                FROM {source}))
  )
)
"""


TIMED_EVENTS_SQL = timed_events_sql("view_events")

USER_STATS_SQL = """
SELECT user_id, count(*) AS total_events, count(movie_id) AS movies_watched, avg(duration) AS avg_duration
FROM view_events GROUP BY user_id
"""

MOVIE_POPULARITY_SQL = """
SELECT movie_id, count(*) AS view_count FROM view_events WHERE event_type = 'view' GROUP BY movie_id
"""

RATING_STATS_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
FROM view_events WHERE rating IS NOT NULL GROUP BY movie_id
"""

HOURLY_ACTIVITY_SQL = (
    "WITH "
    + TIMED_EVENTS_SQL
    + """
SELECT CAST(hour(ts) AS INT) AS hour, count(*) AS event_count FROM timed_events GROUP BY 1
"""
)

EVENT_TIME_PARSE_SQL = (
    "WITH "
    + TIMED_EVENTS_SQL
    + """
SELECT event_id, user_id, movie_id, event_type, timestamp, duration, rating, timezone('UTC', ts) AS ts,
       CAST(hour(ts) AS INT) AS hour
FROM timed_events
"""
)

EVENT_TOTAL_SQL = """
SELECT count(*) AS total_events, count(*) = 0 AS is_empty FROM view_events
"""

OVERVIEW_TOTALS_SQL = """
SELECT count(DISTINCT user_id) AS total_users,
       count(DISTINCT CASE WHEN event_type = 'view' THEN movie_id END) AS total_movies
FROM view_events
"""

TOP_USERS_SQL = USER_STATS_SQL + " ORDER BY total_events DESC, user_id ASC NULLS LAST LIMIT 20"

TOP_MOVIES_SQL = MOVIE_POPULARITY_SQL + " ORDER BY view_count DESC, movie_id ASC NULLS LAST LIMIT 20"

TOP_RATED_MOVIES_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
FROM view_events WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) > 10
ORDER BY avg_rating DESC, movie_id ASC NULLS LAST LIMIT 20
"""

HOURLY_PROFILE_SQL = HOURLY_ACTIVITY_SQL + " ORDER BY hour ASC NULLS LAST"

WINDOW_MOVIE_VIEWS_SQL = (
    "WITH "
    + TIMED_EVENTS_SQL
    + """
SELECT timezone('UTC', time_bucket(INTERVAL 1 MINUTE, ts)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE) AS window_end,
       movie_id, count(*) AS view_count
FROM timed_events WHERE event_type = 'view' AND ts IS NOT NULL GROUP BY 1, 2, 3
"""
)

WINDOW_USER_ACTIVITY_SQL = (
    "WITH "
    + TIMED_EVENTS_SQL
    + """
SELECT timezone('UTC', time_bucket(INTERVAL 1 MINUTE, ts)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE) AS window_end,
       user_id, count(*) AS activity_count
FROM timed_events WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""
)

WINDOW_EVENT_MIX_SQL = (
    "WITH "
    + TIMED_EVENTS_SQL
    + """
SELECT timezone('UTC', time_bucket(INTERVAL 1 MINUTE, ts)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE) AS window_end,
       event_type, count(*) AS event_count
FROM timed_events WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""
)

WINDOW_RATINGS_SQL = (
    "WITH "
    + TIMED_EVENTS_SQL
    + """
SELECT timezone('UTC', time_bucket(INTERVAL 5 MINUTE, ts)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE) AS window_end,
       movie_id, avg(rating) AS avg_rating, count(*) AS rating_count, CAST(sum(rating) AS BIGINT) AS rating_sum
FROM timed_events WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""
)
