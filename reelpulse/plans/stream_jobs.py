"""Streaming jobs over a message topic, run until caught up, with their results.

Each job takes a ``Topic`` (Kafka, or a folder of message files) and runs
its streaming queries with an ``availableNow`` trigger: everything in the
topic is consumed in as many micro-batches as the source yields, then the
queries stop.  Live deployments start the same queries with the default
10-second trigger instead.  Checkpoints and tables go under the shared
checkpoint folder unless the caller names them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import parse_event_time
from reelpulse.operators import trailing
from reelpulse.operators.leaderboards import DEFAULT_K
from reelpulse.session import scratch_path, use_utc
from reelpulse.sources.messages import Topic, decode_messages, read_topic, read_topic_stream
from reelpulse.sources.serving import ServingStore
from reelpulse.streaming import archive, completion, redelivery, speed_layer, upsert
from reelpulse.streaming.speed_layer import BOUNDED_TRIGGER


def _store(spark: SparkSession, store: ServingStore | None) -> ServingStore:
    return store or ServingStore(spark, root=scratch_path(spark, "serving"))


def run_speed_layer(
    spark: SparkSession,
    topic: Topic,
    store: ServingStore | None = None,
    checkpoints: str | None = None,
    lateness: str | None = None,
    processing_time: bool = False,
) -> DataFrame:
    """All four speed views over the topic; one summary row per speed table."""
    use_utc(spark)
    store = _store(spark, store)
    checkpoints = checkpoints or scratch_path(spark, "checkpoints")
    speed_layer.run_until_caught_up(
        spark, topic, store, checkpoints, lateness=lateness, processing_time=processing_time
    )
    return speed_layer.speed_summary(store)


def run_speed_view(
    spark: SparkSession,
    topic: Topic,
    table: str,
    store: ServingStore | None = None,
    checkpoints: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """One speed view over the topic; its current rows (the latest running totals)."""
    use_utc(spark)
    store = _store(spark, store)
    checkpoints = checkpoints or scratch_path(spark, "checkpoints")
    speed_layer.run_until_caught_up(spark, topic, store, checkpoints, [table], lateness=lateness)
    return speed_layer.current_view(store, table).drop("batch_id")


def update_log(spark: SparkSession, topic: Topic, table: str = "stream_movie_views") -> DataFrame:
    """The raw update-mode log of one view: every changed group's running total per batch."""
    use_utc(spark)
    store = _store(spark, None)
    speed_layer.run_until_caught_up(spark, topic, store, scratch_path(spark, "checkpoints"), [table])
    return store.read(table)


def newest_event_time(spark: SparkSession, topic: Topic):
    """Scalar subquery: the newest parsed payload time in the retained topic."""
    timed = decode_messages(read_topic(spark, topic)).select(parse_event_time(F.col("timestamp")).alias("ts"))
    # ts is referenced once here, so no extra evaluation barrier is needed.
    return timed.agg(F.max("ts")).scalar()


def run_live_trending_movies(
    spark: SparkSession,
    topic: Topic,
    lookback: timedelta = trailing.DEFAULT_LOOKBACK,
    k: int = DEFAULT_K,
    as_of=None,
) -> DataFrame:
    """End to end: the k titles with most views in the last hour of event time."""
    current = run_speed_view(spark, topic, "stream_movie_views")
    as_of = newest_event_time(spark, topic) if as_of is None else as_of
    return trailing.trending_movies(current, as_of, lookback, k)


def run_live_recent_ratings(
    spark: SparkSession,
    topic: Topic,
    lookback: timedelta = trailing.DEFAULT_LOOKBACK,
    k: int = DEFAULT_K,
    as_of=None,
) -> DataFrame:
    """End to end: the k newest (5-minute window, title) rating rows of the last hour."""
    current = run_speed_view(spark, topic, "stream_ratings")
    as_of = newest_event_time(spark, topic) if as_of is None else as_of
    return trailing.recent_ratings(current, as_of, lookback, k)


def run_archive(spark: SparkSession, topic: Topic, path: str, checkpoint: str) -> DataFrame:
    """Archive what is in the topic (resuming from ``checkpoint``) and read the archive."""
    use_utc(spark)
    query = archive.start_archive(spark, topic, path, checkpoint, BOUNDED_TRIGGER)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return archive.read_archive(spark, path)


def run_upserts(spark: SparkSession, changes: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Apply a streaming change log (``changes``) to the table at ``path``; return the table."""
    use_utc(spark)
    query = upsert.start_upsert(spark, changes, path, checkpoint, BOUNDED_TRIGGER)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return upsert.read_upserted(spark, path, changes.schema)


def run_redelivery_free_views(
    spark: SparkSession, topic: Topic, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Views per title and minute over the topic, each message counted once."""
    path, checkpoint = path or scratch_path(spark, "views"), checkpoint or scratch_path(spark, "checkpoints")
    messages = read_topic_stream(use_utc(spark), topic)
    redelivery.start_view_counts(messages, path, checkpoint, BOUNDED_TRIGGER).awaitTermination()
    return redelivery.view_counts(spark, path)


def run_time_to_finish(
    spark: SparkSession, events: DataFrame, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The time from start to finish of every title finished in the stream ``events``."""
    use_utc(spark)
    path, checkpoint = path or scratch_path(spark, "completions"), checkpoint or scratch_path(spark, "checkpoints")
    completion.start_completion_times(events, path, checkpoint, BOUNDED_TRIGGER).awaitTermination()
    return completion.completion_times(spark, path)
