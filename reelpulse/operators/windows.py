"""Tumbling event-time window views, shared by batch and streaming plans.

Windows are epoch-aligned and half-open, ``[start, start + size)``.  Input
must carry a ``ts`` instant (see ``with_event_time``); rows without one are
left out.  ``F.window`` on a tumbling size is a projection, so the views are
one hash aggregation keyed by (window, dimension).  On a stream the same
definitions become stateful aggregations; ``lateness`` adds a watermark that
bounds the state.  ``time_col`` replaces the event time by another clock
(the micro-batch time, for processing-time windows); every row then counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import is_view

MINUTE = "1 minute"
FIVE_MINUTES = "5 minutes"


def _timed(events: DataFrame, lateness: str | None, time_col: Column | None) -> DataFrame:
    """Rows that have a window time.

    With an explicit ``time_col`` (such as the processing clock) every row
    has one; otherwise rows without a parsed event time are dropped.
    """
    if time_col is not None:
        return events
    timed = events.where(F.col("ts").isNotNull())
    return timed.withWatermark("ts", lateness) if lateness else timed


def _windowed(
    events: DataFrame, size: str, key: str, measures: list[Column], time_col: Column | None = None
) -> DataFrame:
    window = F.window(time_col if time_col is not None else F.col("ts"), size).alias("window")
    return events.groupBy(window, F.col(key)).agg(*measures)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def movie_views(
    events: DataFrame, size: str = MINUTE, lateness: str | None = None, time_col: Column | None = None
) -> DataFrame:
    """View events per title per window."""
    timed = _timed(events, lateness, time_col).where(is_view())
    counts = _windowed(timed, size, "movie_id", [F.count(F.lit(1)).alias("view_count")], time_col)
    return flatten_window(counts)


def user_activity(
    events: DataFrame, size: str = MINUTE, lateness: str | None = None, time_col: Column | None = None
) -> DataFrame:
    """Events of every type per viewer per window."""
    counts = _windowed(
        _timed(events, lateness, time_col), size, "user_id", [F.count(F.lit(1)).alias("activity_count")], time_col
    )
    return flatten_window(counts)


def event_mix(
    events: DataFrame, size: str = MINUTE, lateness: str | None = None, time_col: Column | None = None
) -> DataFrame:
    """Events per event type (taken as given) per window."""
    counts = _windowed(
        _timed(events, lateness, time_col), size, "event_type", [F.count(F.lit(1)).alias("event_count")], time_col
    )
    return flatten_window(counts)


def ratings(
    events: DataFrame, size: str = FIVE_MINUTES, lateness: str | None = None, time_col: Column | None = None
) -> DataFrame:
    """Mean, count and sum of ratings per title per window, on any event type."""
    rated = _timed(events, lateness, time_col).where(F.col("rating").isNotNull())
    measures = [
        F.count(F.lit(1)).alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    ]
    agg = flatten_window(_windowed(rated, size, "movie_id", measures, time_col))
    return agg.select(
        "window_start",
        "window_end",
        "movie_id",
        (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
        "rating_count",
        "rating_sum",
    )
