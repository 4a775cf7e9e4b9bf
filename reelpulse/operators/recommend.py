"""Rating preferences and title recommendations learned from history ratings.

Rating model: a baseline predictor, ``mean + title bias + viewer bias``, with
each bias shrunk towards zero by a pseudo-count.  The shrinkage amounts are
chosen on a validation slice of the training rows (never on the rows being
predicted).  Fitting is three aggregations and two joins; the title and
viewer bias tables have one row per key, so hot titles or viewers only
enlarge one side of an equi-join, which adaptive execution splits or
broadcasts.

Recommendations: a title's general score is the number of high ratings (4 or
5) it is expected to draw, its training rating count times a shrunk share of
high ratings.  For a viewer it is raised by the title's likeness to those the
viewer rated high: the more people like both, the more.  Each title is alike to
at most ten others, so a viewer's best titles are either among those or the
first ten of the general ranking that the viewer has not rated.  The candidate
rows therefore grow with the ratings themselves, never with viewers times
titles.  They are dealt out by viewer to as many tasks as the ratings need, so
a task holds about as many rows whatever the size of the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelpulse.operators.similarity import similar_audiences
from reelpulse.session import checkpoint_root

HELD_OUT_SUFFIX = "7"
ITEM_SHRINK_GRID = (1.0, 2.0, 5.0, 10.0, 25.0)
USER_SHRINK_GRID = (2.0, 5.0, 10.0, 25.0, 50.0)
HIGH_RATING = 4
LIST_LENGTH = 10
SHARE_PRIOR = 5.0
MIN_FANS = 5
# Ratings whose viewers one task makes lists for.
TASK_RATINGS = 50_000
# First titles of the general ranking, which nearly every viewer needs.
HEAD_TITLES = 10_000


def usable_ratings(events: DataFrame) -> DataFrame:
    """Ratings 1 to 5 with a viewer and a title, on any event type."""
    return events.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").between(1, 5)
    ).select("event_id", "user_id", "movie_id", "rating")


def is_held_out(event_id: Column | str = "event_id") -> Column:
    col = F.col(event_id) if isinstance(event_id, str) else event_id
    return F.coalesce(col.endswith(HELD_OUT_SUFFIX), F.lit(False))


@dataclass
class BaselinePredictor:
    mean: Column
    title_bias: DataFrame
    viewer_bias: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` plus ``predicted``, clipped to the rating scale 1 to 5."""
        joined = pairs.join(self.title_bias, "movie_id", "left").join(self.viewer_bias, "user_id", "left")
        raw = self.mean + F.coalesce(F.col("title_bias"), F.lit(0.0)) + F.coalesce(F.col("viewer_bias"), F.lit(0.0))
        return joined.withColumn("predicted", F.least(F.greatest(raw, F.lit(1.0)), F.lit(5.0))).drop(
            "title_bias", "viewer_bias"
        )


def _title_bias(train: DataFrame, mean: Column, shrink: float) -> DataFrame:
    stats = train.groupBy("movie_id").agg(F.sum(F.col("rating") - mean).alias("s"), F.count(F.lit(1)).alias("n"))
    return stats.select("movie_id", (F.col("s") / (F.col("n") + shrink)).alias("title_bias"))


def _viewer_bias(train: DataFrame, mean: Column, title_bias: DataFrame, shrink: float) -> DataFrame:
    residual = train.join(title_bias, "movie_id", "left").select(
        "user_id", (F.col("rating") - mean - F.coalesce(F.col("title_bias"), F.lit(0.0))).alias("r")
    )
    stats = residual.groupBy("user_id").agg(F.sum("r").alias("s"), F.count(F.lit(1)).alias("n"))
    return stats.select("user_id", (F.col("s") / (F.col("n") + shrink)).alias("viewer_bias"))


def fit_baseline(train: DataFrame, title_shrink: float, viewer_shrink: float) -> BaselinePredictor:
    mean = train.agg(F.avg("rating")).scalar()
    titles = _title_bias(train, mean, title_shrink)
    return BaselinePredictor(mean, titles, _viewer_bias(train, mean, titles, viewer_shrink))


def _least_error(validation: DataFrame, predicted: dict[float, Column]) -> float:
    """The shrinkage with the least squared error; the smallest of all if there is nothing to validate on."""
    row = validation.agg(*[F.avg((F.col("rating") - p) ** 2).alias(str(i)) for i, p in enumerate(predicted.values())])
    values = row.collect()[0]
    errors = {shrink: values[i] for i, shrink in enumerate(predicted) if values[i] is not None}
    return min(errors, key=errors.get) if errors else min(predicted)


def choose_shrinkage(train: DataFrame) -> tuple[float, float]:
    """Pick title and viewer shrinkage by squared error on a hashed tenth of ``train``."""
    bucket = F.pmod(F.xxhash64(F.coalesce("event_id", F.lit("")), "user_id", "movie_id", "rating"), F.lit(10))
    tagged = train.withColumn("_validation", bucket == 0)
    fit, validation = tagged.where(~F.col("_validation")), tagged.where(F.col("_validation"))
    mean = fit.agg(F.avg("rating")).scalar()
    stats = fit.groupBy("movie_id").agg(F.sum(F.col("rating") - mean).alias("s"), F.count(F.lit(1)).alias("n"))
    scored = validation.join(stats, "movie_id", "left")
    per_title = {
        k: F.least(F.greatest(mean + F.coalesce(F.col("s") / (F.col("n") + k), F.lit(0.0)), F.lit(1.0)), F.lit(5.0))
        for k in ITEM_SHRINK_GRID
    }
    title_shrink = _least_error(scored, per_title)
    titles = _title_bias(fit, mean, title_shrink)
    residual = fit.join(titles, "movie_id", "left").select(
        "user_id", (F.col("rating") - mean - F.coalesce(F.col("title_bias"), F.lit(0.0))).alias("r")
    )
    viewers = residual.groupBy("user_id").agg(F.sum("r").alias("vs"), F.count(F.lit(1)).alias("vn"))
    scored = validation.join(titles, "movie_id", "left").join(viewers, "user_id", "left")
    base = mean + F.coalesce(F.col("title_bias"), F.lit(0.0))
    per_viewer = {
        k: F.least(F.greatest(base + F.coalesce(F.col("vs") / (F.col("vn") + k), F.lit(0.0)), F.lit(1.0)), F.lit(5.0))
        for k in USER_SHRINK_GRID
    }
    return title_shrink, _least_error(scored, per_viewer)


def rating_model(events: DataFrame) -> DataFrame:
    """Predicted ratings for every held-out rating row, learned from the training rows.

    The usable ratings are checkpointed: every fitting step reads them, and
    none goes back to the events.
    """
    checkpoint_root(events.sparkSession)
    ratings = usable_ratings(events).checkpoint()
    train, held_out = ratings.where(~is_held_out()), ratings.where(is_held_out())
    title_shrink, viewer_shrink = choose_shrinkage(train)
    model = fit_baseline(train, title_shrink, viewer_shrink)
    return model.predict(held_out).select("event_id", "user_id", "movie_id", "rating", "predicted")


def global_rank(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` plus ``rank``: 1, 2, ... in ``order`` over all rows, by a distributed sort.

    Rows are range-partitioned and sorted, numbered within each partition,
    and shifted by the sizes of the preceding partitions (one row per
    partition).  The numbered rows are checkpointed so the order is fixed.
    """
    checkpoint_root(df.sparkSession)
    part = F.spark_partition_id()
    numbered = (
        df.orderBy(*order)
        .withColumn("_part", part)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33))
        .checkpoint()
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn("rank", F.col("_offset") + F.col("_pos") + 1).drop("_part", "_pos", "_offset")


def title_scores(train: DataFrame) -> DataFrame:
    """Expected number of high ratings per title: count times a shrunk high-rating share."""
    high = F.col("rating") >= HIGH_RATING
    share = train.agg(F.avg(high.cast("double"))).scalar()
    stats = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(high).alias("h"))
    score = F.col("n") * (F.col("h") + F.lit(SHARE_PRIOR) * share) / (F.col("n") + F.lit(SHARE_PRIOR))
    return stats.select("movie_id", score.alias("score"))


def likings(train: DataFrame, scores: DataFrame) -> DataFrame:
    """(user_id, movie_id, score, liking): titles liked by the people who like what the viewer rated high.

    A title has a row for each title it is alike to; their sum is the viewer's liking.
    """
    liked = train.where(F.col("rating") >= HIGH_RATING).select("user_id", "movie_id").distinct()
    alike = similar_audiences(liked, min_viewers=MIN_FANS)
    scores = scores.select(F.col("movie_id").alias("similar_movie_id"), "score")
    alike = alike.join(scores, "similar_movie_id").select("movie_id", "similar_movie_id", "score", F.col("similarity").alias("liking"))
    return liked.join(alike, "movie_id").select("user_id", F.col("similar_movie_id").alias("movie_id"), "score", "liking")


def first_unrated(rated: DataFrame, length: int) -> DataFrame:
    """(user_id, rank): the first ``length`` ranks that are not among a viewer's rows in ``rated``.

    Before the i-th rated title of a viewer, at rank r, stand r - i unrated
    ones.  The k-th unrated title therefore comes after k - 1 unrated titles
    and all rated ones that have fewer than k before them.
    """
    own = Window.partitionBy("user_id").orderBy("rank")
    before = rated.select("user_id", (F.col("rank") - F.row_number().over(own)).alias("unrated_before"))
    ranks = [F.count_if(F.col("unrated_before") < k) + k for k in range(1, length + 1)]
    return before.groupBy("user_id").agg(F.array(*ranks).alias("ranks")).select("user_id", F.explode("ranks").alias("rank"))


def recommendations(events: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Up to ``length`` unrated candidate titles per viewer with a training rating."""
    checkpoint_root(events.sparkSession)
    ratings = usable_ratings(events)
    train = ratings.where(~is_held_out()).checkpoint()
    tasks = 1 + train.count() // TASK_RATINGS
    ranked = global_rank(title_scores(train), F.desc("score"), F.asc("movie_id")).select("movie_id", "score", "rank").checkpoint()
    rated = train.select("user_id", "movie_id").distinct().join(ranked, "movie_id").select("user_id", "movie_id", "rank")
    places = first_unrated(rated.repartition(tasks, "user_id"), length)
    # Most viewers need the same few titles, which would gather in one task of an ordinary join.
    in_head = F.col("rank") <= HEAD_TITLES
    general = places.where(in_head).join(F.broadcast(ranked.where(in_head)), "rank")
    general = general.unionByName(places.where(~in_head).join(ranked.where(~in_head), "rank"))
    candidates = (
        general.select("user_id", "movie_id", "score", F.lit(0.0).alias("liking"), F.lit(False).alias("rated"))
        .unionByName(likings(train, ranked).withColumn("rated", F.lit(False)))
        .unionByName(rated.select("user_id", "movie_id", F.lit(0.0).alias("score"), F.lit(0.0).alias("liking"), F.lit(True).alias("rated")))
        .repartition(tasks, "user_id")
        .groupBy("user_id", "movie_id")
        .agg((F.max("score") * (1 + F.sum("liking"))).alias("score"), F.max("rated").alias("rated"))
        .where(~F.col("rated"))
    )
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id"))
    picked = candidates.withColumn("rank", position).where(F.col("rank") <= length)
    return picked.select("user_id", "rank", "movie_id", "score")
