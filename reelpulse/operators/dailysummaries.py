"""One stored summary per day, from which any range of days is answered without reading events again.

* Viewer sets: exact sets of viewers as bitmaps, a row for each day and block
  of viewer ids.  Sets of several days merge without error.
* Play durations: a quantile sketch for each day and title.  Merged sketches
  keep their error, about 0.7 % of the ranks.

Both are written with ``sketches.store_daily_sketches``, which replaces only
the dates it is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VIEWER_SETS = "block bigint, viewers binary, event_date date"
DURATIONS = "movie_id int, durations bigint, sketch binary, event_date date"
WEEK, MONTH = 7, 28
# Size of the quantile sketches.
SKETCH_SIZE = 400


def daily_viewer_sets(events: DataFrame) -> DataFrame:
    """The viewers of each ``event_date``: a bitmap for each block of ids that has any."""
    seen = events.where("user_id is not null and event_date is not null")
    blocks = seen.groupBy("event_date", F.bitmap_bucket_number("user_id").alias("block"))
    return blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("viewers"))


def active_viewers(sets: DataFrame) -> DataFrame:
    """Distinct viewers of every stored day and of the 7 and 28 days up to it, new ones, and those kept.

    ``kept_viewers`` were there in the last 7 days and in the 7 before.  Each
    block of ids is counted on its own, so the work spreads over all blocks.
    """
    days = sets.agg(F.collect_set("event_date").alias("days"))
    # Blocks count on days without viewers of theirs too: earlier days are still in range.
    grid = sets.select("block").distinct().select("block", F.explode(days.scalar()).alias("event_date"))
    rows = grid.join(sets, ["block", "event_date"], "left").withColumn("day_number", F.unix_date("event_date"))
    order = Window.partitionBy("block").orderBy("day_number")

    def within(first: int, last: int) -> Column:
        """Viewers of the block from day ``first`` to day ``last``, counted from the row's day."""
        union = F.bitmap_or_agg("viewers").over(order.rangeBetween(first, last))
        return F.coalesce(F.bitmap_count(union), F.lit(0))

    ever = Window.unboundedPreceding
    week, before, both = within(1 - WEEK, 0), within(1 - 2 * WEEK, -WEEK), within(1 - 2 * WEEK, 0)
    counted = rows.select(
        F.col("event_date").alias("day"),
        F.coalesce(F.bitmap_count("viewers"), F.lit(0)).alias("viewers_1"),
        week.alias("viewers_7"),
        within(1 - MONTH, 0).alias("viewers_28"),
        (within(ever, 0) - within(ever, -1)).alias("new_viewers"),
        (week + before - both).alias("kept_viewers"),
    )
    names = counted.columns[1:]
    return counted.groupBy("day").agg(*[F.sum(n).alias(n) for n in names])


def daily_durations(events: DataFrame) -> DataFrame:
    """Number and quantile sketch of the durations of each ``event_date`` and title; null is a title."""
    played = events.where("duration is not null and event_date is not null").groupBy("event_date", "movie_id")
    sketch = F.kll_sketch_agg_bigint(F.col("duration").cast("bigint"), SKETCH_SIZE)
    return played.agg(F.count(F.lit(1)).alias("durations"), sketch.alias("sketch"))


def duration_quantiles(summaries: DataFrame, last: date, spans: Sequence[int]) -> DataFrame:
    """Median and 95th percentile of each title's durations, for each span of days that ends with ``last``."""
    age = F.datediff(F.lit(last), F.col("event_date"))
    recent = summaries.where((age >= 0) & (age < max(spans)))
    spread = recent.withColumn("days", F.explode(F.array(*map(F.lit, spans)))).where(age < F.col("days"))
    merged = spread.groupBy("days", "movie_id").agg(
        F.sum("durations").alias("durations"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    at = {name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name) for name, rank in (("median", 0.5), ("p95", 0.95))}
    return merged.select("days", "movie_id", "durations", at["median"], at["p95"])


def read_summaries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
