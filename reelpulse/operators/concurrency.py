"""How many plays run at the same moment, for planning streaming capacity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import is_view
from reelpulse.schema import EVENT_SCHEMA

MIN_SECONDS, MAX_SECONDS = 30, 7200
_SECOND = 1_000_000
_HOUR = 3600 * _SECOND


def _start_of(unit: int, time: Column) -> Column:
    return time - F.pmod(time, F.lit(unit))


def peak_concurrent_plays(timed_events: DataFrame, shortest: int = MIN_SECONDS, longest: int = MAX_SECONDS) -> DataFrame:
    """Per UTC hour the greatest number of plays running at one moment, and when that was first reached.

    ``timed_events`` are events with their parsed time ``ts``.  A view of
    ``shortest`` to ``longest`` seconds is a play; events alike in all their
    fields are one.  It runs up to, but not including, its end.

    A play changes the number when it starts and when it ends, and counts at
    the start of each hour it runs into, so every hour stands by itself.  The
    changes of a second are put in order on their own; an hour then only has
    its 3600 seconds to go through, however many plays it saw.
    """
    plays = timed_events.where(is_view() & F.col("ts").isNotNull() & F.col("duration").between(shortest, longest))
    plays = plays.select(*EVENT_SCHEMA.fieldNames(), F.unix_micros("ts").alias("start")).distinct()
    start, end = F.col("start"), F.col("end")
    plays = plays.select("start", (start + F.col("duration").cast("bigint") * _SECOND).alias("end"))

    change = lambda time, by: F.struct(time.alias("time"), F.lit(by).cast("bigint").alias("by"))
    next_hour, last_hour = _start_of(_HOUR, start) + _HOUR, _start_of(_HOUR, end - 1)
    later_hours = F.when(next_hour <= last_hour, F.sequence(next_hour, last_hour, F.lit(_HOUR))).otherwise(F.array().cast("array<bigint>"))
    # A play that ends with the hour is never counted in the next one, so there is nothing to take back.
    ends = F.when(F.pmod(end, F.lit(_HOUR)) != 0, F.array(change(end, -1))).otherwise(F.array().cast("array<struct<time:bigint,by:bigint>>"))
    changes = F.concat(F.array(change(start, 1)), F.transform(later_hours, lambda hour: change(hour, 1)), ends)
    moments = plays.select(F.inline(changes)).groupBy("time").agg(F.sum("by").alias("by"))

    second = _start_of(_SECOND, F.col("time")).alias("second")
    in_second = Window.partitionBy("second").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.select(second, "time", "by").withColumn("running", F.sum("by").over(in_second))
    highest = F.max(F.struct("running", (-F.col("time")).alias("earlier")))
    seconds = running.groupBy("second").agg(F.sum("by").alias("by"), highest.alias("highest"))

    hour = _start_of(_HOUR, F.col("second"))
    before = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    level = F.coalesce(F.sum("by").over(before), F.lit(0)) + F.col("highest.running")
    levels = seconds.withColumn("hour", hour).select("hour", level.alias("level"), F.col("highest.earlier").alias("earlier"))
    peaks = levels.groupBy("hour").agg(F.max(F.struct("level", "earlier")).alias("peak"))
    return peaks.select(
        F.timestamp_micros("hour").alias("hour_start"),
        F.col("peak.level").alias("peak"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"),
    )
