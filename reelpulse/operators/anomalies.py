"""Flag minutes and titles whose live activity departs sharply from their usual level.

Two series are checked, both built from event-time windows of the feed:

* ``minute``: all events per minute, against the preceding hour of minutes;
* ``title``: view events per title per hour, against the title's preceding
  day of hours.

The baseline of a bucket is the mean and spread of the ``span`` buckets
before it, with missing buckets counted as zero.  It is computed by letting
each observed bucket contribute to the ``span`` buckets after it and summing
the contributions per target bucket, an aggregation hashed by (key, bucket)
rather than an ordered window over one series, so no single task holds a
whole series.  The work is ``span`` times the aggregated series, which is
bounded by the time range times the number of keys, not by event volume.

A bucket is flagged when ``|count - mean| / sqrt(variance + 1)`` reaches
``threshold``; the ``+ 1`` keeps sparse series (mostly zeros) from turning
single events into anomalies.  Only buckets inside the observed range
with a full history are judged (not the first ``span`` buckets, nor any
bucket after the last observed one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import is_view
from reelpulse.session import checkpoint_root

MINUTE_SECONDS = 60
HOUR_SECONDS = 3600
DEFAULT_THRESHOLD = 4.0


def _bucketed(timed: DataFrame, seconds: int, key: str | None) -> DataFrame:
    bucket = F.floor(F.unix_seconds("ts") / seconds).cast("bigint").alias("bucket")
    keys = [bucket] + ([F.col(key)] if key else [])
    return timed.where(F.col("ts").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _scored(counts: DataFrame, key: str | None, span: int, threshold: float, seconds: int) -> DataFrame:
    keys = [key] if key else []
    first = counts.agg(F.min("bucket")).scalar()
    last = counts.agg(F.max("bucket")).scalar()
    shifted = counts.select(
        *keys, F.col("n"), F.explode(F.sequence(F.col("bucket") + 1, F.col("bucket") + span)).alias("bucket")
    )
    baseline = shifted.groupBy("bucket", *keys).agg(F.sum("n").alias("s"), F.sum(F.col("n") * F.col("n")).alias("ss"))
    judged = baseline.join(counts, ["bucket", *keys], "full_outer").where(
        (F.col("bucket") >= first + span) & (F.col("bucket") <= last)
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    mean = F.coalesce(F.col("s"), F.lit(0)) / span
    variance = F.greatest(F.coalesce(F.col("ss"), F.lit(0)) / span - mean * mean, F.lit(0.0))
    score = (n - mean) / F.sqrt(variance + 1)
    flagged = judged.select(
        "bucket", *keys, n.alias("count"), mean.alias("baseline_mean"), F.sqrt(variance).alias("baseline_std"),
        score.alias("score"),
    ).where(F.abs(F.col("score")) >= threshold)
    start = F.timestamp_seconds(F.col("bucket") * seconds)
    return flagged.select(
        start.alias("window_start"),
        F.timestamp_seconds((F.col("bucket") + 1) * seconds).alias("window_end"),
        *(keys or [F.lit(None).cast("int").alias("movie_id")]),
        "count",
        "baseline_mean",
        "baseline_std",
        "score",
    )


def activity_anomalies(timed_events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Anomalous minutes (all events) and title-hours (views), with their baselines.

    The counts are checkpointed, as scoring reads each series several times.
    """
    checkpoint_root(timed_events.sparkSession)
    per_minute = _bucketed(timed_events, MINUTE_SECONDS, None).checkpoint()
    per_hour = _bucketed(timed_events.where(is_view()), HOUR_SECONDS, "movie_id").checkpoint()
    minutes = _scored(per_minute, None, 60, threshold, MINUTE_SECONDS)
    titles = _scored(per_hour, "movie_id", 24, threshold, HOUR_SECONDS)
    return minutes.withColumn("scope", F.lit("minute")).unionByName(titles.withColumn("scope", F.lit("title"))).select(
        "scope", "window_start", "window_end", "movie_id", "count", "baseline_mean", "baseline_std", "score"
    )
