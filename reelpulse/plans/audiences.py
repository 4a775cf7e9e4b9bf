"""Reports on who watches the same titles, and how many watch at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import concurrency, similarity
from reelpulse.operators.batch_views import with_event_time
from reelpulse.plans.history_reports import EVENTS, timed_events_sql
from reelpulse.session import use_utc
from reelpulse.sources.tables import read_table


def run_similar_titles(spark: SparkSession, tables_dir: str, length: int = similarity.LIST_LENGTH) -> DataFrame:
    """For every title the ten titles whose audience is most like its own."""
    return similarity.similar_titles(read_table(use_utc(spark), tables_dir, EVENTS), length)


def run_peak_concurrent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of plays running at the same moment in every hour."""
    return concurrency.peak_concurrent_plays(with_event_time(read_table(use_utc(spark), tables_dir, EVENTS)))


# Expected-result SQL (DuckDB) stating what each report returns.

SIMILAR_TITLES_SQL = f"""
WITH watched AS (SELECT DISTINCT movie_id, user_id FROM {EVENTS}
                 WHERE event_type = 'view' AND movie_id IS NOT NULL AND user_id IS NOT NULL),
     sizes AS (SELECT movie_id, count(*) AS viewers FROM watched GROUP BY movie_id HAVING count(*) > 10),
     members AS (SELECT movie_id, user_id, viewers FROM watched JOIN sizes USING (movie_id)),
     pairs AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_viewers,
                      count(*) / (any_value(a.viewers) + any_value(b.viewers) - count(*)) AS similarity
               FROM members a JOIN members b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS rank FROM pairs)
SELECT movie_id, rank, similar_movie_id, shared_viewers, similarity FROM ranked WHERE rank <= 10
"""

PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH {timed_events_sql(EVENTS)},
     plays AS (SELECT ts AS started, ts + to_seconds(duration) AS ended
               FROM (SELECT DISTINCT event_id, user_id, movie_id, event_type, timestamp, duration, rating, ts FROM timed_events
                     WHERE event_type = 'view' AND ts IS NOT NULL AND duration BETWEEN 30 AND 7200)),
     hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', started),
                                                      ended - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM plays),
     -- The number only rises when a play starts, so the peak is there or at the start of the hour.
     moments AS (SELECT hour, hour AS moment FROM hours UNION SELECT date_trunc('hour', started), started FROM plays),
     begun AS (SELECT started AS t, count(*) AS n FROM plays GROUP BY 1),
     over AS (SELECT ended AS t, count(*) AS n FROM plays GROUP BY 1),
     begun_by AS (SELECT t, sum(n) OVER (ORDER BY t) AS n FROM begun),
     over_by AS (SELECT t, sum(n) OVER (ORDER BY t) AS n FROM over),
     levels AS (SELECT hour, moment, coalesce(b.n, 0) - coalesce(o.n, 0) AS running
                FROM moments ASOF LEFT JOIN begun_by b ON moment >= b.t ASOF LEFT JOIN over_by o ON moment >= o.t),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY running DESC, moment) AS place FROM levels)
SELECT timezone('UTC', hour) AS hour_start, CAST(running AS BIGINT) AS peak, timezone('UTC', moment) AS peak_at
FROM ranked WHERE place = 1
"""
