"""Keep every viewer's started but unfinished titles current from the event stream.

A title is unfinished while its latest play is later than its latest
completion.  Both are maxima, so every micro-batch adds just its own latest
times per viewer and title, and readers take the latest of all batches.  The
result does not depend on the order of events, on repeats or on how the
stream is cut into batches, and the query keeps no state.  A replayed batch
replaces its own rows.  ``progress_log(spark, path).compact()`` keeps the log
short while the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions import parse_event_time
from reelpulse.operators.computed import with_computed
from reelpulse.sources.updatelog import UpdateLog
from reelpulse.streaming.speed_layer import LIVE_TRIGGER

PLAY_TYPES = ("view", "pause", "resume")
FINISHED = "complete"

_LOG_SCHEMA = T.StructType().add("user_id", "long").add("movie_id", "long")
_LOG_SCHEMA = _LOG_SCHEMA.add("last_played", "timestamp").add("last_finished", "timestamp").add("batch_id", "long")
# Folders that old progress is compacted into, by viewer.
_VIEWER_FOLDERS = 64


def _latest(rows: DataFrame, played, finished, *more) -> DataFrame:
    latest = rows.groupBy("user_id", "movie_id")
    return latest.agg(F.max(played).alias("last_played"), F.max(finished).alias("last_finished"), *more)


def progress_log(spark: SparkSession, path: str) -> UpdateLog:
    """The stored latest times of every batch; compaction merges those of old batches."""
    return UpdateLog(
        spark,
        path,
        _LOG_SCHEMA,
        keys=("user_id", "movie_id"),
        collapse=lambda rows: _latest(rows, "last_played", "last_finished", F.max("batch_id").alias("batch_id")),
        part=lambda: F.pmod(F.hash("user_id"), F.lit(_VIEWER_FOLDERS)).cast("string"),
    )


def latest_progress(events: DataFrame) -> DataFrame:
    """The latest play and the latest completion of each (user_id, movie_id) in ``events``."""
    told = events.where(F.col("event_type").isin(*PLAY_TYPES, FINISHED)).where("user_id is not null and movie_id is not null")
    timed = with_computed(told, ts=parse_event_time(F.col("timestamp"))).where("ts is not null")
    is_end = F.col("event_type") == FINISHED
    return _latest(timed, F.when(~is_end, F.col("ts")), F.when(is_end, F.col("ts")))


def start_progress(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream ``events`` into the progress log at ``path``."""
    log = progress_log(events.sparkSession, path)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(latest_progress(batch), batch_id)

    writer = events.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


def unfinished_titles(spark: SparkSession, path: str) -> DataFrame:
    """user_id, movie_id and last_played of every title that waits to be finished."""
    latest = _latest(progress_log(spark, path).read(), "last_played", "last_finished")
    unfinished = latest.where("last_played > last_finished or (last_played is not null and last_finished is null)")
    return unfinished.select("user_id", "movie_id", "last_played")
