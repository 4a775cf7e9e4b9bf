"""Learned preferences clear their quality bars against simple baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelpulse.operators import recommend
from reelpulse.sources.tables import read_table


def _ratings(spark, folder):
    events = read_table(spark, folder, "view_events")
    df = recommend.usable_ratings(events).toPandas()
    held = df.event_id.fillna("").str.endswith("7")
    return events, df[~held], df[held]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_rating_model_beats_title_means(spark, request, folder):
    events, train, test = _ratings(spark, request.getfixturevalue(folder))
    got = recommend.rating_model(events).toPandas()
    assert len(got) == len(test)
    assert got.predicted.between(1, 5).all()
    mean = train.rating.mean()
    baseline = test.movie_id.map(train.groupby("movie_id").rating.mean()).fillna(mean)
    baseline_rmse = np.sqrt(((test.rating - baseline) ** 2).mean())
    model_rmse = np.sqrt(((got.rating - got.predicted) ** 2).mean())
    assert model_rmse <= baseline_rmse


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_recommendations_are_valid_and_beat_top_means(spark, request, folder):
    events, train, test = _ratings(spark, request.getfixturevalue(folder))
    recs = recommend.recommendations(events).toPandas()
    rated = train.groupby("user_id").movie_id.apply(set)
    candidates = set(train.movie_id)
    assert set(recs.user_id) == set(rated.index)
    for user, group in recs.groupby("user_id"):
        group = group.sort_values("rank")
        assert list(group["rank"]) == list(range(1, len(group) + 1))
        assert group.movie_id.is_unique
        assert not (set(group.movie_id) & rated[user])
        assert set(group.movie_id) <= candidates
        assert (group.score.diff().dropna() <= 1e-9).all()
        assert len(group) == min(10, len(candidates - rated[user]))
    counts = train.groupby("movie_id").rating.agg(["mean", "count"]).reset_index()
    eligible = counts[counts["count"] >= 10].sort_values(["mean", "movie_id"], ascending=[False, True]).movie_id
    good = test[test.rating >= 4][["user_id", "movie_id"]].drop_duplicates()
    good = good[good.user_id.isin(rated.index)]
    lists = recs.groupby("user_id").movie_id.apply(set)

    def baseline_list(user):
        return set([m for m in eligible if m not in rated[user]][:10])

    hits = sum(m in lists.get(u, set()) for u, m in good.itertuples(index=False))
    base_hits = sum(m in baseline_list(u) for u, m in good.itertuples(index=False))
    assert hits >= base_hits


def test_own_ratings_change_what_is_recommended(spark):
    # Made-up ratings: two circles of viewers who like different titles, and a title that most people know.
    circles = {user: range(10, 20) if user % 2 else range(20, 30) for user in range(40)}
    rows = [(f"e{u}-{m}x", u, m, 5) for u, titles in circles.items() for m in titles if (u // 2 + m) % 10]
    rows += [(f"p{u}x", u, 1, 4) for u in range(30)] + [("n1x", 100, 10, 5), ("n2x", 101, 20, 5), ("n3x", 102, 10, 1)]
    events = spark.createDataFrame(rows, "event_id string, user_id int, movie_id int, rating int")
    lists = {}
    for r in recommend.recommendations(events, length=8).collect():
        lists.setdefault(r["user_id"], set()).add(r["movie_id"])
    assert len(lists[100]) == len(lists[101]) == 8
    assert lists[100] - {1} <= set(range(11, 20))
    assert lists[101] - {1} <= set(range(21, 30))
    assert lists[102] not in (lists[100], lists[101])  # a low rating is no liking


def test_global_rank_is_dense_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = recommend.global_rank(df, F.desc("v")).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, 5001))
    assert list(ranked.v) == sorted(ranked.v, reverse=True)


def test_first_unrated_ranks(spark):
    rated = {1: [1, 2, 5], 2: [3], 3: [9], 4: [1, 2, 3, 4, 5, 6]}
    rows = spark.createDataFrame([(u, r) for u, ranks in rated.items() for r in ranks], "user_id int, rank bigint")
    got = {(r["user_id"], r["rank"]) for r in recommend.first_unrated(rows, 4).collect()}
    assert got == {(u, r) for u, ranks in rated.items() for r in [n for n in range(1, 20) if n not in ranks][:4]}


def test_more_ratings_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TASK_RATINGS", 100, raising=False)
    rows = [(f"e{u}-{m}x", u, (u * 7 + m * m) % 90, 1 + (u + m) % 5) for u in range(100) for m in range(10)]
    events = spark.createDataFrame(rows, "event_id string, user_id int, movie_id int, rating int")
    recs = recommend.recommendations(events)
    assert recs.rdd.getNumPartitions() >= 10
    assert recs.count() == 1000
