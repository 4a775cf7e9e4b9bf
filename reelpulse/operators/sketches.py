"""Bounded-memory estimates: distinct counts and heavy hitters.

Distinct counts use Spark's HLL sketch aggregate (Apache DataSketches).  A
sketch is bounded in size, so memory does not grow with the number of
distinct values, and hot groups merge partial sketches before the shuffle.
Small groups are held as exact lists of hashed coupons, so titles with few
viewers get their exact count; large groups switch to HLL registers with a
relative standard error of about ``1.04 / sqrt(2 ** lg_k)``.  ``lg_k`` is
chosen so that the allowed error is at least six standard errors.  Sketches
are mergeable, so stored per-day sketches can be combined later with
``hll_union_agg``.

Heavy hitters use Spark's frequent-items sketch.  Its estimates are never
below the true count, so no key above the threshold is missed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import is_view

# Sketch sizes (log2 of the register count): about 0.8% and 1.6% standard
# error, for 5% and 10% allowed error.
OVERVIEW_LG_K = 14
PER_TITLE_LG_K = 12
# A frequent-items sketch that tracks n keys is off by at most this share of the rows, divided by n.
SKETCH_ERROR = 3.5
# Lengths, in days, of the ranges that stored daily sketches are merged over.
ROLLUP_DAYS = (1, 7, 28)


def distinct_estimate(col, lg_k: int):
    """Estimated number of distinct non-null values of ``col`` (0 if none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_overview_totals(events: DataFrame, lg_k: int = OVERVIEW_LG_K) -> DataFrame:
    """Estimated distinct viewers and distinct viewed titles (0 when there are none)."""
    return events.agg(
        distinct_estimate(F.col("user_id"), lg_k).alias("est_users"),
        distinct_estimate(F.when(is_view(), F.col("movie_id")), lg_k).alias("est_movies"),
    )


def approx_viewers_per_movie(events: DataFrame, lg_k: int = PER_TITLE_LG_K) -> DataFrame:
    """Estimated distinct viewers per viewed title; the set of titles is exact."""
    views = events.where(is_view() & F.col("movie_id").isNotNull() & F.col("user_id").isNotNull())
    return views.groupBy("movie_id").agg(distinct_estimate(F.col("user_id"), lg_k).alias("est_viewers"))


def daily_sketches(dated_events: DataFrame, lg_k: int = OVERVIEW_LG_K) -> DataFrame:
    """One row per ``event_date``: a sketch of its viewers and one of its viewed titles."""
    return dated_events.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("viewers"),
        F.hll_sketch_agg(F.when(is_view(), F.col("movie_id")), lg_k).alias("titles"),
    )


def store_daily_sketches(sketches: DataFrame, path: str) -> None:
    """Write sketches to the table at ``path``, replacing only the dates they are for.

    When events arrive late, pass the sketches of all events of their dates.
    """
    dates = sketches.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date")
    dates.option("partitionOverwriteMode", "dynamic").parquet(path)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("viewers binary, titles binary, event_date date").parquet(path)


def distinct_over_ranges(sketches: DataFrame, spans: tuple[int, ...] = ROLLUP_DAYS) -> DataFrame:
    """Estimated distinct viewers and titles of the last days up to each stored date, per span.

    Each date's sketches go to the ranges that it is part of and are merged there.
    """
    ranges = sketches.select("viewers", "titles", "event_date", F.explode(F.array(*map(F.lit, spans))).alias("days"))
    ahead = F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("ahead")
    ranges = ranges.select("*", ahead).withColumn("range_end", F.date_add("event_date", F.col("ahead")))
    ends = sketches.select(F.col("event_date").alias("range_end"))
    merged = ranges.join(ends, "range_end", "left_semi").groupBy("range_end", "days")

    def estimate(column: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(column)), F.lit(0)).cast("bigint")

    found = merged.agg(estimate("viewers").alias("est_viewers"), estimate("titles").alias("est_titles"))
    return found.select(
        "range_end", "days", F.date_sub("range_end", F.col("days") - 1).alias("range_start"), "est_viewers", "est_titles"
    )


def heavy_hitters(keys: DataFrame, share: float = 0.01, error: float = 0.005) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts.

    ``keys`` has one non-null column ``key`` per occurrence.  Every key with
    at least ``share * N`` rows is returned; none with fewer than
    ``(share - error) * N``; each ``est`` is within ``error * N`` of the true
    count.  The sketch is bounded in size, and so is what a task holds.
    """
    at_most = math.ceil(1.0 / (share - error))
    tracked = max(at_most, math.ceil(4 * SKETCH_ERROR / error))  # off by a quarter of the allowed error at most
    found = keys.agg(F.expr(f"approx_top_k(key, {at_most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = found.select("total", F.inline("top")).toDF("total", "key", "est")
    return found.where(F.col("est") >= (share - 0.75 * error) * F.col("total")).select("key", "est")


def heavy_hitter_movies(events: DataFrame, share: float = 0.01, error: float = 0.005) -> DataFrame:
    """Titles carrying at least ``share`` of all view events, with estimated views."""
    views = events.where(is_view() & F.col("movie_id").isNotNull()).select(F.col("movie_id").alias("key"))
    found = heavy_hitters(views, share, error)
    return found.select(F.col("key").cast("int").alias("movie_id"), F.col("est").cast("bigint").alias("est_views"))
