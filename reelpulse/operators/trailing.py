"""Trailing-interval reports over speed views (the dashboard's live panels).

A window is kept when its start is strictly later than ``as_of - lookback``;
a window straddling the bound is dropped whole and there is no upper bound.
``as_of`` is a Column: ``F.current_timestamp()`` for live runs, a literal, or
a scalar subquery such as the newest window end in a log.  Filters on the
window start sit below the aggregations on grouping keys, so Catalyst pushes
them down to the scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.leaderboards import DEFAULT_K, top_k

DEFAULT_LOOKBACK = timedelta(hours=1)


def as_column(as_of: Column | object | None) -> Column:
    """``as_of`` as a Column; ``None`` means now."""
    if as_of is None:
        return F.current_timestamp()
    return as_of if isinstance(as_of, Column) else F.lit(as_of)


def in_trailing_interval(
    as_of: Column | object | None, lookback: timedelta = DEFAULT_LOOKBACK, time_col: str = "window_start"
) -> Column:
    return F.col(time_col) > as_column(as_of) - F.lit(lookback)


def trailing_movie_views(
    current_views: DataFrame, as_of: Column | object | None = None, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Views per title summed over the current per-window counts of the interval."""
    recent = current_views.where(in_trailing_interval(as_of, lookback))
    return recent.groupBy("movie_id").agg(F.sum("view_count").alias("total_views"))


def trending_movies(
    current_views: DataFrame,
    as_of: Column | object | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The k titles with most views in the interval, ties by title id."""
    return top_k(trailing_movie_views(current_views, as_of, lookback), "total_views", "movie_id", k)


def recent_ratings(
    current_ratings: DataFrame,
    as_of: Column | object | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The k newest (window, title) rating rows of the interval; not re-aggregated."""
    recent = current_ratings.where(in_trailing_interval(as_of, lookback))
    newest = recent.orderBy(F.desc("window_start"), F.asc_nulls_last("movie_id")).limit(k)
    return newest.select("movie_id", "avg_rating", "rating_count")


def trailing_event_mix(
    event_mix: DataFrame, as_of: Column | object | None = None, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Events per event type in the interval, from per-window event-type counts."""
    recent = event_mix.where(in_trailing_interval(as_of, lookback))
    return recent.groupBy("event_type").agg(F.sum("event_count").alias("total_events"))


def event_share(mix: DataFrame) -> DataFrame:
    """Each event type's fraction of all events in the mix.

    The denominator is a scalar subquery over the mix, so no row-to-row
    window or single-partition step is involved.
    """
    total = mix.agg(F.sum("total_events")).scalar()
    return mix.withColumn("share", F.try_divide(F.col("total_events").cast("double"), total))


