"""Serving-layer merge of batch history and speed-layer results at a cut-off.

The batch side covers event times strictly before the cut-off; the speed
side covers windows starting at or after it.  The two sides are unioned and
re-aggregated (no join), so a title present on one side only keeps its
count, and averages are rebuilt from sums and counts, never averaged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import is_view
from reelpulse.operators.trailing import as_column

DEFAULT_CUTOFF = datetime(2026, 3, 23, tzinfo=timezone.utc)


def merged_movie_views(
    timed_events: DataFrame, current_views: DataFrame, cutoff: Column | object = DEFAULT_CUTOFF
) -> DataFrame:
    """Views per title: batch history before ``cutoff`` plus speed counts from it on."""
    cut = as_column(cutoff)
    batch = (
        timed_events.where(is_view() & (F.col("ts") < cut))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )
    speed = (
        current_views.where(F.col("window_start") >= cut)
        .groupBy("movie_id")
        .agg(F.sum("view_count").alias("view_count"))
    )
    return batch.unionByName(speed).groupBy("movie_id").agg(F.sum("view_count").alias("view_count"))


def merged_ratings(
    timed_events: DataFrame, current_ratings: DataFrame, cutoff: Column | object = DEFAULT_CUTOFF
) -> DataFrame:
    """Rating count, sum and mean per title across both layers."""
    cut = as_column(cutoff)
    batch = (
        timed_events.where(F.col("rating").isNotNull() & (F.col("ts") < cut))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").cast("bigint").alias("rating_sum"))
    )
    speed = (
        current_ratings.where(F.col("window_start") >= cut)
        .groupBy("movie_id")
        .agg(F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum"))
    )
    both = batch.unionByName(speed).groupBy("movie_id").agg(
        F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum")
    )
    return both.select(
        "movie_id",
        (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
        "rating_count",
        "rating_sum",
    )
