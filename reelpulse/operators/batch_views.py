"""The four full-history batch views, the event total and the overview totals.

Each view is a single hash aggregation: Spark computes partial aggregates
before the shuffle, so a hot viewer or title costs one partial row per task
rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import is_view, parse_event_time, utc_hour
from reelpulse.operators.computed import with_computed


def with_event_time(events: DataFrame, filtered_later: bool = True) -> DataFrame:
    """Add ``ts`` (the parsed instant) and ``hour`` (its UTC hour).

    When filters or windows on ``ts`` follow (the default), ``ts`` is
    produced once per row through ``with_computed``, since Catalyst would
    otherwise repeat the parse in each of them.  A plain projection
    (``filtered_later=False``) is cheaper when the columns are only output.
    """
    ts = parse_event_time(F.col("timestamp"))
    timed = with_computed(events, ts=ts) if filtered_later else events.withColumn("ts", ts)
    return timed.withColumn("hour", utc_hour(F.col("ts")))


def user_stats(events: DataFrame) -> DataFrame:
    """Per viewer: events, events with a title (not distinct) and mean duration.

    A null viewer id forms its own group; the mean skips null durations.
    """
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count("movie_id").alias("movies_watched"),
        F.avg("duration").alias("avg_duration"),
    )


def movie_popularity(events: DataFrame) -> DataFrame:
    """View events per title; repeat views count and unviewed titles are absent."""
    return events.where(is_view()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("view_count"))


def rating_stats(events: DataFrame) -> DataFrame:
    """Mean and number of ratings per title, counting ratings on any event type."""
    return (
        events.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count"))
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Events per UTC hour of day, all days pooled; unparseable times give a null hour."""
    hour = utc_hour(parse_event_time(F.col("timestamp")))
    return events.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("event_count"))


def event_total(events: DataFrame) -> DataFrame:
    """The number of events and whether there are none (the refresh guard)."""
    return events.agg(F.count(F.lit(1)).alias("total_events")).withColumn(
        "is_empty", F.col("total_events") == 0
    )


def overview_totals(events: DataFrame) -> DataFrame:
    """Distinct viewers over all events and distinct titles with a view, exactly.

    Both counts ignore nulls and are 0 when nothing qualifies.
    """
    return events.agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct(F.when(is_view(), F.col("movie_id"))).alias("total_movies"),
    )


def overview_totals_from_views(user_stats_view: DataFrame, popular_view: DataFrame) -> DataFrame:
    """Overview totals read from stored batch views instead of raw events.

    Each view holds one row per key, so counting non-null keys is exact.
    """
    users = user_stats_view.agg(F.count("user_id").alias("n")).scalar()
    movies = popular_view.agg(F.count("movie_id").alias("n")).scalar()
    spark = user_stats_view.sparkSession
    return spark.range(1).select(
        F.coalesce(users, F.lit(0)).cast("bigint").alias("total_users"),
        F.coalesce(movies, F.lit(0)).cast("bigint").alias("total_movies"),
    )
