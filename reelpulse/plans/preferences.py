"""What is learned from the typed history: rating predictions, recommendations and the views of the coming day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import forecast, recommend
from reelpulse.operators.batch_views import with_event_time
from reelpulse.session import use_utc
from reelpulse.sources.tables import read_table


def run_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.rating_model(read_table(use_utc(spark), tables_dir, "view_events"))


def run_movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.recommendations(read_table(use_utc(spark), tables_dir, "view_events"))


def run_view_forecast(
    spark: SparkSession, tables_dir: str, day: date = date(2026, 3, 29), start: date = date(2026, 3, 2)
) -> DataFrame:
    """Forecast the views of every title for each hour of ``day`` from the days since ``start``."""
    return forecast.view_forecast(with_event_time(read_table(use_utc(spark), tables_dir, "view_events")), start, day)
