"""Reports on how viewers move through titles and sittings, over whole plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import parse_event_time
from reelpulse.operators import journeys
from reelpulse.operators.computed import with_computed
from reelpulse.plans.history_reports import timed_events_sql
from reelpulse.session import scratch_path, use_utc
from reelpulse.sources.tables import read_table, table_path
from reelpulse.streaming import progress
from reelpulse.streaming.speed_layer import BOUNDED_TRIGGER

PLAYS = "playback_events"


def _timed_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_computed(read_table(use_utc(spark), tables_dir, PLAYS), ts=parse_event_time(F.col("timestamp")))


def run_title_completion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, how many viewers started, paused, resumed and completed it, in that order."""
    return journeys.completion_funnel(_timed_plays(spark, tables_dir))


def run_viewing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's sittings, separated by more than 30 minutes of silence."""
    return journeys.viewing_sessions(_timed_plays(spark, tables_dir))


def run_continue_watching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewer's started but unfinished titles, from the plays read as a stream."""
    schema = read_table(use_utc(spark), tables_dir, PLAYS).schema
    # A stream reads folders or patterns; as a pattern, the table can also be a single file.
    events = spark.readStream.schema(schema).parquet(table_path(tables_dir, PLAYS) + "*")
    log = scratch_path(spark, "progress")
    progress.start_progress(events, log, scratch_path(spark, "checkpoints"), BOUNDED_TRIGGER).awaitTermination()
    return progress.unfinished_titles(spark, log)


# Expected-result SQL (DuckDB) stating what each report returns.

TITLE_COMPLETION_FUNNEL_SQL = f"""
WITH {timed_events_sql(PLAYS, "timed_plays")},
     plays AS (SELECT DISTINCT movie_id, user_id, event_type, ts FROM timed_plays
               WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL),
     views AS (SELECT * FROM plays WHERE event_type = 'view'),
     pauses AS (SELECT p.* FROM plays p SEMI JOIN views v
                ON p.movie_id = v.movie_id AND p.user_id = v.user_id AND p.ts > v.ts AND p.event_type = 'pause'),
     resumes AS (SELECT p.* FROM plays p SEMI JOIN pauses v
                 ON p.movie_id = v.movie_id AND p.user_id = v.user_id AND p.ts > v.ts AND p.event_type = 'resume'),
     completes AS (SELECT p.* FROM plays p SEMI JOIN resumes v
                   ON p.movie_id = v.movie_id AND p.user_id = v.user_id AND p.ts > v.ts AND p.event_type = 'complete'),
     finishes AS (SELECT p.* FROM plays p SEMI JOIN views v
                  ON p.movie_id = v.movie_id AND p.user_id = v.user_id AND p.ts > v.ts AND p.event_type = 'complete'),
     steps AS (SELECT 1 AS step, * FROM views UNION ALL SELECT 2, * FROM pauses UNION ALL SELECT 3, * FROM resumes
               UNION ALL SELECT 4, * FROM completes UNION ALL SELECT 5, * FROM finishes)
SELECT movie_id,
       count(DISTINCT user_id) FILTER (step = 1) AS started, count(DISTINCT user_id) FILTER (step = 2) AS paused,
       count(DISTINCT user_id) FILTER (step = 3) AS resumed, count(DISTINCT user_id) FILTER (step = 4) AS completed,
       count(DISTINCT user_id) FILTER (step = 5) AS finished
FROM steps GROUP BY movie_id
"""

VIEWING_SESSIONS_SQL = f"""
WITH {timed_events_sql(PLAYS, "timed_plays")},
     gaps AS (SELECT user_id, movie_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS silence
              FROM timed_plays WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     numbered AS (SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTE)
                              OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, timezone('UTC', min(ts)) AS session_start, timezone('UTC', max(ts)) AS session_end,
       count(*) AS events, count(DISTINCT movie_id) AS titles
FROM numbered GROUP BY user_id, session
"""

CONTINUE_WATCHING_SQL = f"""
WITH {timed_events_sql(PLAYS, "timed_plays")},
     plays AS (SELECT user_id, movie_id, max(ts) AS last_played FROM timed_plays
               WHERE event_type IN ('view', 'pause', 'resume') AND user_id IS NOT NULL AND movie_id IS NOT NULL
                 AND ts IS NOT NULL GROUP BY user_id, movie_id)
SELECT user_id, movie_id, timezone('UTC', last_played) AS last_played FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM timed_plays t WHERE t.event_type = 'complete' AND t.user_id = p.user_id
                    AND t.movie_id = p.movie_id AND t.ts >= p.last_played)
"""
