"""Forecast each title's views for every hour of the coming day.

What a title did before is summed up in a few rates per hour: over the whole
time, over the last week, at the same hour of day, on the same weekday, and
the whole rate bent to the daily pattern of all titles.  How much each of them
tells about the next day is learned by least squares: the last known day is
forecast from the days before it, and the weights that would have done best
are used for the coming day.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import is_view, utc_date, utc_hour
from reelpulse.session import checkpoint_root

RATES = ("overall", "recent", "same_hour", "same_weekday", "daily_pattern")
WEEK = 7
# Pulls the weights to the overall rate alone where there is little to learn from.
PRIOR_STRENGTH = 0.01


def hourly_views(events: DataFrame) -> DataFrame:
    """Views per title, UTC date and hour of day, from events with their time ``ts``."""
    views = events.where(is_view()).where("movie_id is not null and ts is not null")
    return views.groupBy("movie_id", utc_date(F.col("ts")).alias("day"), utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("views")
    )


def hourly_rates(views: DataFrame, start: date, day: date) -> DataFrame:
    """The rates of each title seen in [start, day) for every hour of ``day``: movie_id, hour and RATES."""
    days = (day - start).days
    known = views.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(day)))
    age = F.datediff(F.lit(day), F.col("day"))
    by_hour = known.groupBy("movie_id", "hour").agg(
        F.sum("views").alias("n"),
        F.sum(F.when(age <= WEEK, F.col("views")).otherwise(0)).alias("recent_n"),
        F.sum(F.when(age % WEEK == 0, F.col("views")).otherwise(0)).alias("weekday_n"),
    )
    titles = by_hour.groupBy("movie_id").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "recent_n", "weekday_n")])
    hours = titles.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    rows = hours.join(by_hour.select("movie_id", "hour", "n"), ["movie_id", "hour"], "left")
    # 24 rows: how much busier than the average each hour is.
    pattern = by_hour.groupBy("hour").agg(F.sum("n").alias("in_hour"))
    pattern = pattern.select("hour", (24 * F.col("in_hour") / pattern.agg(F.sum("in_hour")).scalar()).alias("busy"))
    overall = F.col("all_n") / (24 * days)
    return rows.join(F.broadcast(pattern), "hour", "left").select(
        "movie_id",
        "hour",
        overall.alias("overall"),
        (F.col("all_recent_n") / (24 * min(WEEK, days))).alias("recent"),
        (F.coalesce("n", F.lit(0)) / days).alias("same_hour"),
        (F.col("all_weekday_n") / (24 * max(1, days // WEEK))).alias("same_weekday"),
        (overall * F.coalesce("busy", F.lit(0.0))).alias("daily_pattern"),
    )


def with_actual(rates: DataFrame, views: DataFrame, day: date) -> DataFrame:
    """Add ``actual``, the views in each hour of ``day``."""
    seen = views.where(F.col("day") == F.lit(day)).select("movie_id", "hour", F.col("views").alias("actual"))
    return rates.join(seen, ["movie_id", "hour"], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))


def learn_weights(rates: DataFrame) -> np.ndarray:
    """The weights of RATES with the least squared error against ``actual``, from one row of sums."""
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(RATES) for b in RATES[: i + 1]]
    row = rates.agg(*products, *[F.sum(F.col(a) * F.col("actual")) for a in RATES]).first()
    k, start = len(RATES), np.eye(len(RATES))[0]
    sums = np.array([x or 0.0 for x in row], dtype=np.float64)
    squares = np.zeros((k, k))
    squares[np.tril_indices(k)] = sums[:-k]
    squares = squares + np.tril(squares, -1).T
    pull = PRIOR_STRENGTH * np.trace(squares) + 1e-9
    return start + np.linalg.solve(squares + pull * np.eye(k), sums[-k:] - squares @ start)


def view_forecast(events: DataFrame, start: date, day: date) -> DataFrame:
    """movie_id, hour_start, actual and predicted for each title seen in [start, day) and hour of ``day``.

    Predictions use nothing from ``day`` on.  With less than two days to learn
    from, the overall rate is the forecast.
    """
    checkpoint_root(events.sparkSession)
    views = hourly_views(events).checkpoint()
    weights = np.eye(len(RATES))[0]
    if (day - start).days >= 2:
        eve = day - timedelta(days=1)
        weights = learn_weights(with_actual(hourly_rates(views, start, eve), views, eve))
    rates = with_actual(hourly_rates(views, start, day), views, day)
    predicted = sum(float(w) * F.col(rate) for w, rate in zip(weights, RATES))
    hour_start = F.timestamp_seconds(F.unix_date(F.lit(day)) * 86_400 + F.col("hour") * 3600)
    return rates.select(
        "movie_id", hour_start.alias("hour_start"), F.col("actual").cast("bigint").alias("actual"), F.greatest(predicted, F.lit(0.0)).alias("predicted")
    )
