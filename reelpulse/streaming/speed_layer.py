"""The speed layer: windowed views of the live topic, kept as logs of running totals.

One decoded stream feeds four stateful aggregations, each its own streaming
query with its own stable checkpoint (offsets and window state), so a query
restarts exactly where it stopped.  Each trigger emits the changed groups
(update mode) and the sink appends them to the serving store stamped with
the micro-batch id; a replayed batch replaces its own rows.  Sink errors are
not caught, so a failing sink stops its query instead of losing data.

Windows default to event time (the payload's own time), which makes results
independent of micro-batch boundaries and replayable.  ``lateness`` adds a
watermark that drops events later than that and evicts closed windows from
state; ``processing_time=True`` stamps windows with the micro-batch clock
instead, as a feed without trustworthy event times would need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions import parse_event_time
from reelpulse.operators import versions, windows
from reelpulse.operators.computed import with_computed
from reelpulse.sources.files import path_exists
from reelpulse.sources.messages import Topic, decode_messages, read_topic_stream
from reelpulse.sources.serving import ServingStore

# Default trigger interval of live runs.
LIVE_TRIGGER = {"processingTime": "10 seconds"}
# Trigger of bounded runs: consume what is there, in as many batches as needed, then stop.
BOUNDED_TRIGGER = {"availableNow": True}

# How long to watch one query for its end before looking at the next.
POLL_SECONDS = 1


@dataclass(frozen=True)
class SpeedView:
    table: str
    build: Callable[..., DataFrame]
    size: str
    key: str
    count_column: str


SPEED_VIEWS = {
    "stream_movie_views": SpeedView("stream_movie_views", windows.movie_views, windows.MINUTE, "movie_id", "view_count"),
    "stream_user_activity": SpeedView(
        "stream_user_activity", windows.user_activity, windows.MINUTE, "user_id", "activity_count"
    ),
    "stream_event_distribution": SpeedView(
        "stream_event_distribution", windows.event_mix, windows.MINUTE, "event_type", "event_count"
    ),
    "stream_ratings": SpeedView("stream_ratings", windows.ratings, windows.FIVE_MINUTES, "movie_id", "rating_count"),
}


def timed_events(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``ts``, the parsed payload time (never the broker time)."""
    return with_computed(decode_messages(messages), ts=parse_event_time(F.col("timestamp")))


def speed_view(events: DataFrame, table: str, lateness: str | None = None, processing_time: bool = False) -> DataFrame:
    """The windowed aggregation behind speed table ``table``."""
    view = SPEED_VIEWS[table]
    clock = F.current_timestamp() if processing_time else None
    return view.build(events, view.size, lateness=lateness, time_col=clock)


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def start_with_state_partitions(spark: SparkSession, partitions: int, start: Callable[[], StreamingQuery]):
    """Start a stateful query with ``partitions`` state partitions.

    A stateful query takes its partition count from the session when its
    checkpoint is created and keeps it for life, so the setting is applied
    only while the query starts; restarts read it from the checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


def start_speed_view(
    events: DataFrame,
    table: str,
    store: ServingStore,
    checkpoint_root: str,
    trigger: dict | None = None,
    lateness: str | None = None,
    processing_time: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the streaming query maintaining ``table``; its checkpoint is ``checkpoint_root/table``.

    ``state_partitions`` (default: the cluster's parallelism) fixes how the
    window state is partitioned for the life of the checkpoint.

    A new checkpoint counts its batches from 0 again.  On a table that has
    rows those of the earlier stream would win, so that is refused.
    """
    checkpoint = f"{checkpoint_root.rstrip('/')}/{table}"
    if not path_exists(events.sparkSession, checkpoint) and not store.read(table).isEmpty():
        raise ValueError(f"{table} has rows of another stream: go on from its checkpoint, or start with an empty table")
    aggregated = speed_view(events, table, lateness, processing_time)

    def append(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(table, batch, batch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
    )
    spark = events.sparkSession
    partitions = state_partitions or default_state_partitions(spark)
    return start_with_state_partitions(spark, partitions, writer.start)


def start_speed_layer(
    spark: SparkSession,
    topic: Topic,
    store: ServingStore,
    checkpoint_root: str,
    tables: Iterable[str] = tuple(SPEED_VIEWS),
    trigger: dict | None = None,
    lateness: str | None = None,
    processing_time: bool = False,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the speed views over one decoded topic stream, together: all of them or none."""
    tables = list(tables)
    store.declare(tables)
    events = timed_events(read_topic_stream(spark, topic))
    started: list[StreamingQuery] = []
    try:
        for t in tables:
            started.append(
                start_speed_view(events, t, store, checkpoint_root, trigger, lateness, processing_time, state_partitions)
            )
    except Exception:
        stop_all(started)
        raise
    return started


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; as soon as any one fails, stop the others and raise.

    Live queries only end by failing or by being stopped, so every query is
    looked at in turn rather than waiting for the first to end.
    """
    running = list(queries)
    try:
        while running:
            for query in list(running):
                if query.awaitTermination(POLL_SECONDS):
                    running.remove(query)
    finally:
        stop_all(queries)


def stop_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def run_until_caught_up(
    spark: SparkSession,
    topic: Topic,
    store: ServingStore,
    checkpoint_root: str,
    tables: Iterable[str] = tuple(SPEED_VIEWS),
    lateness: str | None = None,
    processing_time: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Consume everything currently in the topic with all views, then stop."""
    queries = start_speed_layer(
        spark, topic, store, checkpoint_root, tables, BOUNDED_TRIGGER, lateness, processing_time, state_partitions
    )
    await_all(queries)


def current_view(store: ServingStore, table: str) -> DataFrame:
    """The latest running total of each (window, key) group of a speed table."""
    view = SPEED_VIEWS[table]
    return versions.latest_versions(store.read(table), ("window_start", view.key))


def speed_summary(store: ServingStore, tables: Iterable[str] = tuple(SPEED_VIEWS)) -> DataFrame:
    """One row per speed table: groups and the sum of their current counts."""
    parts = []
    for table in tables:
        count = SPEED_VIEWS[table].count_column
        parts.append(
            current_view(store, table).agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("total"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
