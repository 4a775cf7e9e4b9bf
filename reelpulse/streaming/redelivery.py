"""Per-minute views that count a message once, however often the broker delivers it.

Redeliveries are recognised by what the broker repeats: topic, partition, key
and value.  The stream remembers each message for a limited time after its
first delivery, so its state follows the rate of the feed, not its length, and
lies in the checkpoint, so a restart remembers too.

Each micro-batch adds the views of its new messages to a log, and the counts
of a window are added up over batches.  Events may therefore be late by any
time, without state for old windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.operators.windows import movie_views
from reelpulse.schema import table_schema
from reelpulse.sources.updatelog import UpdateLog
from reelpulse.streaming.speed_layer import LIVE_TRIGGER, default_state_partitions, start_with_state_partitions, timed_events

# How long after its first delivery a message is recognised.
REMEMBERED = "1 hour"
_GROUP = ("window_start", "window_end", "movie_id")


def first_deliveries(messages: DataFrame, remembered: str = REMEMBERED) -> DataFrame:
    """The messages of a topic stream without redeliveries.

    Messages should arrive in the broker's order, at most ``remembered``
    behind the newest; Spark drops those that come later.
    """
    # The state holds a digest instead of the payload.
    marked = messages.withColumn("digest", F.sha2("value", 256)).withWatermark("timestamp", remembered)
    return marked.dropDuplicatesWithinWatermark(["topic", "partition", "key", "digest"]).drop("digest")


def _added_up(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy(*_GROUP).agg(F.sum("view_count").alias("view_count"), F.max("batch_id").alias("batch_id"))
    return counts.select(*table_schema("stream_movie_views").fieldNames())


def view_log(spark: SparkSession, path: str) -> UpdateLog:
    """The views that each batch added; compaction adds up those of old batches."""
    return UpdateLog(spark, path, table_schema("stream_movie_views"), collapse=_added_up)


def start_view_counts(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    remembered: str = REMEMBERED,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream ``messages`` into the log of views at ``path``."""
    spark = messages.sparkSession
    log = view_log(spark, path)
    log.create()

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(movie_views(timed_events(batch)), batch_id)

    writer = first_deliveries(messages, remembered).writeStream.foreachBatch(add_batch)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER))
    return start_with_state_partitions(spark, state_partitions or default_state_partitions(spark), writer.start)


def view_counts(spark: SparkSession, path: str) -> DataFrame:
    """Views per title and minute so far: window_start, window_end, movie_id, view_count."""
    return _added_up(view_log(spark, path).read()).drop("batch_id")
