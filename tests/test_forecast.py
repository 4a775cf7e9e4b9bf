"""The forecast of a day beats each title's average rate, and never looks at the day itself."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelpulse.operators.batch_views import with_event_time
from reelpulse.operators.forecast import view_forecast
from reelpulse.plans.preferences import run_view_forecast
from reelpulse.schema import EVENT_SCHEMA
from reelpulse.sources.tables import read_table

START, DAY = date(2026, 3, 2), date(2026, 3, 29)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_average_rate(spark, data_root, size):
    tables = f"{data_root}/{size}"
    events = with_event_time(read_table(spark, tables, "view_events")).where("event_type = 'view' and movie_id is not null")
    known = events.where((F.col("ts") >= F.lit(START)) & (F.col("ts") < F.lit(DAY)))
    rates = known.groupBy("movie_id").agg((F.count(F.lit(1)) / (24 * (DAY - START).days)).alias("rate"))
    found = run_view_forecast(spark, tables)
    errors = found.join(rates, "movie_id").agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)),
        F.sqrt(F.avg((F.col("rate") - F.col("actual")) ** 2)),
        F.count(F.lit(1)),
        F.min("predicted"),
    )
    error, of_rate, n, least = errors.first()
    assert n == 24 * rates.count() == found.count() and least >= 0
    assert error < of_rate


def test_actual_views_and_no_look_ahead(spark):
    """Made-up events: a title watched every evening, one seen only on the day itself, and no events at all."""
    rows = [(f"e{d}", 1, 7, "view", f"2026-03-{d:02d}T20:15:00", None, None) for d in range(2, 29)]
    today = [("t1", 1, 7, "view", "2026-03-29T20:00:00", None, None), ("t2", 1, 8, "view", "2026-03-29T01:00:00", None, None)]
    forecast = lambda events: view_forecast(with_event_time(spark.createDataFrame(events, EVENT_SCHEMA)), START, DAY).collect()
    with_day, without = forecast(rows + today * 3), forecast(rows)
    assert {r["movie_id"] for r in with_day} == {7} and len(with_day) == 24
    predicted = lambda found: {r["hour_start"]: round(r["predicted"], 9) for r in found}
    assert predicted(with_day) == predicted(without)
    assert Counter({r["hour_start"].hour: r["actual"] for r in with_day if r["actual"]}) == {20: 3}
    assert max(with_day, key=lambda r: r["predicted"])["hour_start"].hour == 20
    assert forecast([]) == []
