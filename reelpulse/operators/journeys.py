"""What viewers do over time: how far they get with a title, and their sittings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.wire import VIEW_TYPE

SESSION_GAP = timedelta(minutes=30)


def _first_after(event_type: str, earlier: Column | None = None) -> Column:
    """The first time of an event type, over all events or over those later than ``earlier``."""
    fits = F.col("event_type") == event_type
    return F.min(F.when(fits if earlier is None else fits & (F.col("ts") > earlier), F.col("ts")))


def completion_funnel(timed_events: DataFrame) -> DataFrame:
    """Per title, the viewers who started, then paused, then resumed, then completed it.

    Each step must be later than the one before; ``finished`` counts viewers
    who completed the title after starting it, paused or not.  A viewer has
    reached a step if it follows the earliest possible time of the step
    before, so one shuffle by (title, viewer) serves all steps.
    """
    steps = timed_events.where(
        F.col("event_type").isin(VIEW_TYPE, "pause", "resume", "complete")
        & F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("ts").isNotNull()
    ).select("movie_id", "user_id", "event_type", "ts")
    pair = Window.partitionBy("movie_id", "user_id")
    steps = steps.withColumn("started", _first_after(VIEW_TYPE).over(pair))
    steps = steps.withColumn("paused", _first_after("pause", F.col("started")).over(pair))
    steps = steps.withColumn("resumed", _first_after("resume", F.col("paused")).over(pair))
    viewers = steps.groupBy("movie_id", "user_id").agg(
        F.min("started").alias("started"),
        F.min("paused").alias("paused"),
        F.min("resumed").alias("resumed"),
        _first_after("complete", F.col("resumed")).alias("completed"),
        _first_after("complete", F.col("started")).alias("finished"),
    )
    reached = [F.count(step).alias(step) for step in ("started", "paused", "resumed", "completed", "finished")]
    return viewers.where("started is not null").groupBy("movie_id").agg(*reached)


def viewing_sessions(timed_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Each viewer's events grouped into sittings with no silence longer than ``gap``.

    Events in one slot of length ``gap`` always share a session, so events
    are first added up per slot.  Only slots are put in order per viewer:
    their number is bounded by the time range, however active the viewer is.
    """
    micros = gap // timedelta(microseconds=1)
    time = F.unix_micros("ts")
    events = timed_events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    titles = events.groupBy("user_id", F.floor(time / micros).alias("slot"), "movie_id").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("events")
    )
    slots = titles.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    silent = F.col("first") - F.lag("last").over(in_time)
    opened = slots.withColumn("opened", F.when(silent.isNull() | (silent > micros), F.col("first")))
    starts = opened.select("user_id", "slot", F.last("opened", ignorenulls=True).over(in_time).alias("start"))
    return (
        titles.join(starts, ["user_id", "slot"])
        .groupBy("user_id", "start", "movie_id")
        .agg(F.max("last").alias("last"), F.sum("events").alias("events"))
        .groupBy("user_id", F.timestamp_micros("start").alias("session_start"))
        .agg(
            F.timestamp_micros(F.max("last")).alias("session_end"),
            F.sum("events").alias("events"),
            F.count("movie_id").alias("titles"),
        )
    )
