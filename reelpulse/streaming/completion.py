"""How long viewers take to finish a title, from the event stream.

Starts and finishes are two streams, joined by viewer, title and a limited
time between them.  Watermarks on both let Spark drop a start from its state
once no finish can match it any more, and a finish once no start can.

A start may meet several finishes, in different batches.  The log keeps all of
them, and readers take the earliest, so repeated events change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions import is_view, parse_event_time
from reelpulse.operators.computed import with_computed
from reelpulse.sources.updatelog import UpdateLog
from reelpulse.streaming.speed_layer import LIVE_TRIGGER, default_state_partitions, start_with_state_partitions

FINISHED = "complete"
LIMIT = "4 hours"
LATENESS = "1 hour"

_KEY = ("user_id", "movie_id", "started")
_SCHEMA = T.StructType().add("user_id", "long").add("movie_id", "long").add("started", "timestamp")
_SCHEMA = _SCHEMA.add("finished", "timestamp").add("batch_id", "long")
_FOLDERS = 64


def finished_starts(events: DataFrame, limit: str = LIMIT, lateness: str = LATENESS) -> DataFrame:
    """Every start with each finish of the same viewer and title at most ``limit`` later.

    Events may arrive up to ``lateness`` behind the newest; later ones are
    dropped.  Works on stored events too.
    """
    named = events.where("user_id is not null and movie_id is not null").where(is_view() | (F.col("event_type") == FINISHED))
    timed = with_computed(named, ts=parse_event_time(F.col("timestamp"))).where("ts is not null")
    starts = timed.where(is_view()).select("user_id", "movie_id", F.col("ts").alias("started"))
    finishes = timed.where(F.col("event_type") == FINISHED)
    finishes = finishes.select(F.col("user_id").alias("viewer"), F.col("movie_id").alias("title"), F.col("ts").alias("finished"))
    in_time = F.expr(f"user_id = viewer AND movie_id = title AND finished >= started AND finished <= started + INTERVAL {limit}")
    found = starts.withWatermark("started", lateness).join(finishes.withWatermark("finished", lateness), in_time)
    return found.select(*_KEY, "finished")


def _earliest(rows: DataFrame, *more) -> DataFrame:
    return rows.groupBy(*_KEY).agg(F.min("finished").alias("finished"), *more)


def completion_log(spark: SparkSession, path: str) -> UpdateLog:
    """The matches of each batch; compaction keeps the earliest finish of every old start."""
    return UpdateLog(
        spark,
        path,
        _SCHEMA,
        keys=_KEY,
        collapse=lambda rows: _earliest(rows, F.max("batch_id").alias("batch_id")),
        part=lambda: F.pmod(F.hash("user_id"), F.lit(_FOLDERS)).cast("string"),
    )


def start_completion_times(
    events: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    limit: str = LIMIT,
    lateness: str = LATENESS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream ``events`` into the log of matches at ``path``."""
    spark = events.sparkSession
    log = completion_log(spark, path)
    log.create()

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(_earliest(batch), batch_id)

    writer = finished_starts(events, limit, lateness).writeStream.foreachBatch(add_batch)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER))
    return start_with_state_partitions(spark, state_partitions or default_state_partitions(spark), writer.start)


def completion_times(spark: SparkSession, path: str) -> DataFrame:
    """user_id, movie_id, started, finished and the whole seconds between, for every start finished so far."""
    seconds = F.floor((F.unix_micros("finished") - F.unix_micros("started")) / 1_000_000).cast("bigint")
    return _earliest(completion_log(spark, path).read()).withColumn("seconds", seconds)
