"""Physical plans have the shape the scale design relies on."""

from __future__ import annotations

from datetime import datetime, timezone
from reelpulse.plans import history_reports, speed_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_filter_and_columns_reach_the_scan(spark, sf_tiny):
    plan = plan_of(history_reports.run_movie_popularity(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,view)]" in plan
    assert "ReadSchema: struct<movie_id:int,event_type:string>" in plan
    assert "partial_count" in plan


def test_leaderboards_use_top_k_without_a_global_sort(spark, sf_tiny):
    for df in (
        history_reports.run_top_movies(spark, sf_tiny),
        history_reports.run_top_users(spark, sf_tiny),
        speed_reports.run_trending_movies(spark, sf_tiny),
    ):
        plan = plan_of(df)
        assert "TakeOrderedAndProject" in plan
        assert "Exchange rangepartitioning" not in plan


def test_latest_versions_is_a_hash_aggregation_without_sorting(spark, sf_tiny):
    for df in (
        speed_reports.run_latest_versions(spark, sf_tiny),
        speed_reports.run_latest_rating_versions(spark, sf_tiny),
    ):
        plan = plan_of(df)
        assert "HashAggregate" in plan and "partial_max_by" in plan
        assert "SortAggregate" not in plan and "Sort [" not in plan


def test_trailing_bound_is_pushed_to_the_log_scan(spark, sf_tiny):
    as_of = datetime(2026, 3, 29, 23, 0, tzinfo=timezone.utc)
    plan = plan_of(speed_reports.run_trending_movies(spark, sf_tiny, as_of=as_of))
    assert "GreaterThan(window_start," in plan
