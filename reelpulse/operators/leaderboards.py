"""Sorted reports: top-k leaderboards and the hourly profile.

Top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition (no global sort).  Ties on
the measure are broken by the key, ascending with nulls last, so the result
is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 20
DEFAULT_MIN_RATINGS = 10


def top_k(df: DataFrame, measure: str, key: str, k: int = DEFAULT_K) -> DataFrame:
    """The k rows with the highest ``measure``, ties by ``key`` ascending, nulls last."""
    return df.orderBy(F.desc(measure), F.asc_nulls_last(key)).limit(k)


def top_users(user_stats: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k(user_stats, "total_events", "user_id", k)


def top_movies(popularity: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return top_k(popularity, "view_count", "movie_id", k)


def top_rated_movies(
    rating_stats: DataFrame, min_count: int = DEFAULT_MIN_RATINGS, k: int = DEFAULT_K
) -> DataFrame:
    """Best mean rating among titles with strictly more than ``min_count`` ratings."""
    supported = rating_stats.where(F.col("rating_count") > F.lit(min_count))
    return top_k(supported, "avg_rating", "movie_id", k)


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Every hour row, ascending, the null hour last."""
    return hourly.orderBy(F.asc_nulls_last("hour"))
