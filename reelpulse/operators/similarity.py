"""Titles that share an audience, for a "viewers also watched" row.

Two titles are as similar as the share of their viewers who watched both.
Shared viewers are counted by pairing the titles of each viewer, which costs
the square of what the viewer watched.  A test device or a shared account can
have watched the whole catalogue, so the most active viewers are never paired:

* Each title keeps one bit for each of them, and the bits that two titles have
  in common add the missing viewers to a pair's count.
* A pair that only such viewers share is looked up where it can still matter.
  The other viewers already give a title ten partners of some similarity; a
  better one must share so many of the active viewers that at least one of
  them stands early in the title's own list.  Most titles have no such list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import is_view
from reelpulse.session import checkpoint_root

MIN_VIEWERS = 11
LIST_LENGTH = 10
ACTIVE_VIEWERS = 256
# Pairs of titles that one task counts.
TASK_PAIRS = 1_000_000
# Parts into which the titles of an active viewer are cut.
SLICES = 16
_WORD = 64


def _with_sizes(viewers: DataFrame, min_viewers: int) -> DataFrame:
    """(movie_id, user_id, viewers) of the titles that have at least ``min_viewers``."""
    watched = viewers.where("user_id is not null and movie_id is not null").select("movie_id", "user_id").distinct()
    sizes = watched.groupBy("movie_id").agg(F.count("*").alias("viewers")).where(F.col("viewers") >= min_viewers)
    return watched.join(sizes, "movie_id")


def _similarity(shared: Column) -> Column:
    return shared / (F.col("viewers") + F.col("other_viewers") - shared)


def _best(pairs: DataFrame, length: int) -> DataFrame:
    """The ``length`` most similar partners of each title, with their rank."""
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)


def _is_first_shared(words: range) -> Column:
    """Whether no viewer before ``bit`` is in the lists of both titles."""
    first = F.lit(True)
    for w in words:
        before = F.when(F.floor(F.col("bit") / _WORD) == w, F.expr(f"~shiftleft(-1L, bit % {_WORD})"))
        before = before.when(F.floor(F.col("bit") / _WORD) > w, F.lit(-1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
        first &= F.col(f"w{w}").bitwiseAND(F.col(f"other_w{w}")).bitwiseAND(before) == 0
    return first


def similar_titles(
    events: DataFrame, length: int = LIST_LENGTH, min_viewers: int = MIN_VIEWERS, active_viewers: int = ACTIVE_VIEWERS
) -> DataFrame:
    """``similar_audiences`` of the titles viewed in ``events``."""
    return similar_audiences(events.where(is_view()), length, min_viewers, active_viewers)


def similar_audiences(
    viewers: DataFrame, length: int = LIST_LENGTH, min_viewers: int = MIN_VIEWERS, active_viewers: int = ACTIVE_VIEWERS
) -> DataFrame:
    """For every title the ``length`` titles whose audience is most like its own.

    ``viewers`` has user_id and movie_id; repeated rows and nulls don't count.
    Similarity is exact: shared viewers over viewers of either title.  Of
    equally similar titles the smaller id comes first.  Titles under
    ``min_viewers`` viewers take no part, and one that shares no viewer with
    another is absent.
    """
    checkpoint_root(viewers.sparkSession)
    watched = _with_sizes(viewers, min_viewers).checkpoint()
    by_activity = Window.orderBy("watched", "user_id")
    active = watched.groupBy("user_id").agg(F.count("*").alias("watched")).orderBy(F.desc("watched"), "user_id")
    # At most ``active_viewers`` rows; numbered from the least active, as their lists below are ordered.
    active = active.limit(active_viewers).select("user_id", (F.row_number().over(by_activity) - 1).alias("bit")).checkpoint()

    among_active = watched.join(F.broadcast(active), "user_id")
    words = range(-(-active_viewers // _WORD))
    bit = F.expr(f"shiftleft(1L, bit % {_WORD})")
    bits = [F.coalesce(F.bit_or(F.when(F.floor(F.col("bit") / _WORD) == w, bit)), F.lit(0)).alias(f"w{w}") for w in words]
    flags = among_active.groupBy("movie_id").agg(*bits, F.count("*").alias("active"))
    titles = watched.select("movie_id", "viewers").distinct().join(flags, "movie_id", "left").na.fill(0)
    others = titles.select(*[F.col(c).alias("similar_movie_id" if c == "movie_id" else f"other_{c}") for c in titles.columns])

    usual = watched.join(F.broadcast(active), "user_id", "left_anti").select("user_id", "movie_id")
    # A few megabytes of viewers can make millions of pairs, so the pairs decide on the number of tasks.
    pairs = usual.groupBy("user_id").agg(F.count("*").alias("n")).agg(F.sum(F.expr("n * (n - 1) / 2"))).first()[0]
    usual = usual.repartition(1 + int((pairs or 0) // TASK_PAIRS), "user_id")
    partners = usual.withColumnRenamed("movie_id", "similar_movie_id")
    counted = usual.join(partners, "user_id").where("movie_id < similar_movie_id")
    counted = counted.groupBy("movie_id", "similar_movie_id").agg(F.count("*").alias("counted")).checkpoint()
    counted = counted.unionByName(counted.toDF("similar_movie_id", "movie_id", "counted"))

    in_common = sum((F.bit_count(F.col(f"w{w}").bitwiseAND(F.col(f"other_w{w}"))) for w in words), F.lit(0))
    complete = counted.join(titles, "movie_id").join(others, "similar_movie_id").withColumn("shared_viewers", F.col("counted") + in_common)
    found = complete.select("movie_id", "similar_movie_id", "shared_viewers", _similarity(F.col("shared_viewers")).alias("similarity"))
    found = _best(found, length).drop("rank").checkpoint()

    # What a partner found through active viewers alone has to reach, and how many of them it must share for that.
    reached = found.groupBy("movie_id").agg(F.count("*").alias("n"), F.min("similarity").alias("least")).where(F.col("n") == length)
    needs = titles.join(reached.select("movie_id", "least"), "movie_id", "left").na.fill(0.0, ["least"])
    needed = F.greatest(F.ceil(F.col("least") * F.col("viewers") - 1e-6), F.lit(1))
    needs = needs.withColumn("needed", needed).where("active >= needed")
    place = F.row_number().over(Window.partitionBy("movie_id").orderBy("bit"))
    early = among_active.select("movie_id", "bit", place.alias("place")).join(needs, "movie_id").where("place <= active - needed + 1")
    partners = among_active.select(F.col("movie_id").alias("similar_movie_id"), "bit").join(others, "similar_movie_id")
    # Both sides are small, but not what they make, least of all for a viewer of the whole catalogue.
    early = early.withColumn("slice", F.pmod(F.hash("movie_id"), F.lit(SLICES))).repartition(active_viewers, "bit", "slice")
    partners = partners.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))).repartition(active_viewers, "bit", "slice")
    # Early viewers are the first of a title's list, so the first viewer that a pair shares is among them: it stands for the pair.
    close = early.join(partners, ["bit", "slice"]).where("movie_id <> similar_movie_id").where(_is_first_shared(words))
    close = close.withColumn("shared_viewers", in_common.cast("bigint"))
    close = close.withColumn("similarity", _similarity(F.col("shared_viewers"))).where("similarity >= least")
    close = close.select("movie_id", "similar_movie_id", "shared_viewers", "similarity")
    # A pair that other viewers share too was ranked above with its full number. At most ``length`` of those were found.
    close = _best(close, 2 * length).drop("rank").join(found, ["movie_id", "similar_movie_id"], "left_anti")
    return _best(found.unionByName(close), length).select("movie_id", "rank", "similar_movie_id", "shared_viewers", "similarity")
