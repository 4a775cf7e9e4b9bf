"""Jobs that move event history and batch views between formats and stores.

Each job writes its output under the shared checkpoint folder (or a store
given by the caller) and returns the written data read back, so the result
reflects what a later reader sees.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import batch_views, dailysummaries, sketches
from reelpulse.operators.versions import latest_versions
from reelpulse.plans.batch_refresh import refresh_batch_views, table_summary
from reelpulse.plans.history_reports import HOURLY_ACTIVITY_SQL, MOVIE_POPULARITY_SQL, RATING_STATS_SQL, USER_STATS_SQL
from reelpulse.plans.history_reports import timed_events_sql
from reelpulse.session import scratch_path, use_utc
from reelpulse.sources import history
from reelpulse.sources.catalog import ServingCatalog
from reelpulse.sources.messages import Topic, encode_messages, publish, read_topic
from reelpulse.sources.serving import ServingStore
from reelpulse.sources.tables import read_table
from reelpulse.streaming.speed_layer import SPEED_VIEWS, speed_view, timed_events

EVENTS = "view_events"


def run_history_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the typed events as JSON Lines under a history prefix and scan them back."""
    use_utc(spark)
    prefix = f"{scratch_path(spark, 'history')}/{history.HISTORY_PREFIX}"
    history.land_history(read_table(spark, tables_dir, EVENTS), prefix)
    return history.read_history(spark, prefix)


def history_scan(spark: SparkSession, history_path: str) -> DataFrame:
    """The landed history files scanned with the fixed event schema."""
    return history.read_history(use_utc(spark), history_path)


def history_to_parquet(spark: SparkSession, history_path: str, table_path: str | None = None) -> DataFrame:
    """Parse the JSON history once into a date-partitioned Parquet table; return it."""
    use_utc(spark)
    target = table_path or scratch_path(spark, "events-parquet")
    history.history_to_parquet(history.read_history(spark, history_path), target)
    return history.read_event_table(spark, target)


def run_daily_sketch_rollup(
    spark: SparkSession, tables_dir: str, spans: tuple[int, ...] = sketches.ROLLUP_DAYS, table_path: str | None = None
) -> DataFrame:
    """Store a sketch of viewers and of viewed titles per day; estimate distinct counts of day ranges from them."""
    target = table_path or scratch_path(spark, "daily-sketches")
    events = history.with_event_date(read_table(use_utc(spark), tables_dir, EVENTS))
    sketches.store_daily_sketches(sketches.daily_sketches(events), target)
    return sketches.distinct_over_ranges(sketches.read_daily_sketches(spark, target), spans)


def run_exact_daily_viewers(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Store each day's set of viewers; exact daily, weekly and monthly viewers from the stored sets."""
    target = table_path or scratch_path(spark, "viewer-sets")
    events = history.with_event_date(read_table(use_utc(spark), tables_dir, EVENTS))
    sketches.store_daily_sketches(dailysummaries.daily_viewer_sets(events), target)
    return dailysummaries.active_viewers(dailysummaries.read_summaries(spark, target, dailysummaries.VIEWER_SETS))


def run_duration_quantiles(
    spark: SparkSession,
    tables_dir: str,
    last: date = date(2026, 3, 29),
    spans: tuple[int, ...] = (dailysummaries.WEEK, dailysummaries.MONTH),
    table_path: str | None = None,
) -> DataFrame:
    """Store each day's play durations per title as sketches; median and 95th percentile of day ranges from them."""
    target = table_path or scratch_path(spark, "daily-durations")
    events = history.with_event_date(read_table(use_utc(spark), tables_dir, EVENTS))
    sketches.store_daily_sketches(dailysummaries.daily_durations(events), target)
    stored = dailysummaries.read_summaries(spark, target, dailysummaries.DURATIONS)
    return dailysummaries.duration_quantiles(stored, last, spans)


def batch_refresh(spark: SparkSession, history_path: str, store: ServingStore | None = None) -> DataFrame:
    """Replace the four batch views from the history; one summary row per written table."""
    use_utc(spark)
    store = store or ServingStore(spark, root=scratch_path(spark, "serving"))
    written = refresh_batch_views(spark, history_path, store)
    if not written:
        return spark.createDataFrame([], "table_name string, rows bigint, total bigint")
    return table_summary(store, written)


def run_event_publish(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish every typed event as a keyed JSON message; return the messages as written."""
    use_utc(spark)
    topic = topic or Topic(path=scratch_path(spark, "topic"))
    publish(encode_messages(read_table(spark, tables_dir, EVENTS)), topic)
    return read_topic(spark, topic).select("key", "value")


def run_serving_overwrite(spark: SparkSession, tables_dir: str, store: ServingStore | None = None) -> DataFrame:
    """Replace ``batch_popular_movies`` with a fresh popularity view and read it back.

    The table is declared first, so its definition is the store's own.
    """
    use_utc(spark)
    store = store or ServingStore(spark, root=scratch_path(spark, "serving"))
    store.declare(["batch_popular_movies"])
    view = batch_views.movie_popularity(read_table(spark, tables_dir, EVENTS))
    store.overwrite("batch_popular_movies", view)
    return store.read("batch_popular_movies")


# A typical analyst question over the serving tables: the most viewed titles
# with their rating statistics, and whether each is trending in the newest
# hour of the speed layer.
ADHOC_SQL = """
WITH recent AS (
  SELECT movie_id, sum(view_count) AS recent_views
  FROM serving.stream_movie_views
  WHERE window_start > (SELECT max(window_start) FROM serving.stream_movie_views) - INTERVAL 1 HOUR
  GROUP BY movie_id
)
SELECT p.movie_id, p.view_count, r.avg_rating, r.rating_count, coalesce(t.recent_views, 0) AS recent_views
FROM serving.batch_popular_movies p
LEFT JOIN serving.batch_ratings_stats r ON p.movie_id <=> r.movie_id
LEFT JOIN recent t ON p.movie_id <=> t.movie_id
ORDER BY p.view_count DESC, p.movie_id ASC NULLS LAST
LIMIT :k
"""

# Speed tables served from stored update logs of the same layout.
SPEED_LOGS = {"stream_movie_views": "view_count_log", "stream_ratings": "rating_log"}


def batch_rows(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The rows of each batch table over the typed history."""
    events = read_table(spark, tables_dir, EVENTS)
    return {
        "batch_user_stats": batch_views.user_stats(events),
        "batch_popular_movies": batch_views.movie_popularity(events),
        "batch_ratings_stats": batch_views.rating_stats(events),
        "batch_hourly_stats": batch_views.hourly_activity(events),
    }


def run_serving_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Declare the serving database, fill its eight tables from history and topic, and describe every column."""
    catalog = ServingCatalog(use_utc(spark), root)
    catalog.declare()
    live = timed_events(read_table(spark, tables_dir, "event_messages"))
    speed = {table: speed_view(live, table) for table in SPEED_VIEWS}
    for table, rows in (batch_rows(spark, tables_dir) | speed).items():
        catalog.fill(table, rows)
    return catalog.describe()


def run_adhoc_serving_sql(
    spark: SparkSession, tables_dir: str, sql: str = ADHOC_SQL, args: dict | None = None
) -> DataFrame:
    """Run analyst SQL against the tables of the serving database.

    The batch tables are made from the typed history, and two speed tables
    from their stored logs; the other speed tables need not exist.
    """
    catalog = ServingCatalog(use_utc(spark))
    current = {table: latest_versions(read_table(spark, tables_dir, log)) for table, log in SPEED_LOGS.items()}
    for table, rows in (batch_rows(spark, tables_dir) | current).items():
        catalog.declare([table])
        catalog.fill(table, rows)
    return spark.sql(sql, args=args if args is not None else {"k": 20})


# Expected-result SQL (DuckDB, over the tables registered as views) stating what
# the jobs return; tests compare the jobs with it.

# Landing then scanning gives back every typed event unchanged.
HISTORY_LANDING_SQL = "SELECT * FROM view_events"

# The overwritten table holds the popularity view.
SERVING_OVERWRITE_SQL = """
SELECT movie_id, count(*) AS view_count FROM view_events WHERE event_type = 'view' GROUP BY movie_id
"""

_CATALOG_TABLES = [
    # Table, its rows, sorted columns, and name and type of each column.
    ("batch_user_stats", USER_STATS_SQL, ["user_id"], "user_id int, total_events bigint, movies_watched bigint, avg_duration double"),
    ("batch_popular_movies", MOVIE_POPULARITY_SQL, ["movie_id"], "movie_id int, view_count bigint"),
    ("batch_ratings_stats", RATING_STATS_SQL, ["movie_id"], "movie_id int, avg_rating double, rating_count bigint"),
    ("batch_hourly_stats", HOURLY_ACTIVITY_SQL, ["hour"], "hour int, event_count bigint"),
]


def described_sql(table: str, rows: str, key: list[str], columns: str) -> str:
    """What the catalog says of each column of ``table``, given the SQL of its rows."""
    named = [column.split() for column in columns.split(", ")]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, {i} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
        f"{key.index(name) + 1 if name in key else 'CAST(NULL AS INT)'} AS sort_position, count({name}) AS non_null FROM ({rows})"
        for i, (name, kind) in enumerate(named, 1)
    )


BATCH_CATALOG_SQL = "\nUNION ALL\n".join(described_sql(*table) for table in _CATALOG_TABLES)

EXACT_DAILY_VIEWERS_SQL = f"""
WITH {timed_events_sql("view_events")},
     seen AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM timed_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     firsts AS (SELECT user_id, min(day) AS first_day FROM seen GROUP BY user_id),
     days AS (SELECT DISTINCT day FROM seen)
SELECT d.day, count(DISTINCT s.user_id) FILTER (s.day = d.day) AS viewers_1,
       count(DISTINCT s.user_id) FILTER (s.day > d.day - 7) AS viewers_7, count(DISTINCT s.user_id) AS viewers_28,
       count(DISTINCT s.user_id) FILTER (f.first_day = d.day) AS new_viewers,
       count(DISTINCT s.user_id) FILTER (s.day > d.day - 7 AND EXISTS (
         SELECT 1 FROM seen e WHERE e.user_id = s.user_id AND e.day <= d.day - 7 AND e.day > d.day - 14)) AS kept_viewers
FROM days d JOIN seen s ON s.day <= d.day AND s.day > d.day - 28 JOIN firsts f ON f.user_id = s.user_id
GROUP BY d.day
"""
