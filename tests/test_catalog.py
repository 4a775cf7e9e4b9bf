"""The serving database: found by name in other sessions, declared once, described as filled."""

from __future__ import annotations

from reelpulse.plans.history_jobs import BATCH_CATALOG_SQL, run_serving_catalog
from reelpulse.session import scratch_path
from reelpulse.sources.catalog import ServingCatalog
from tests.helpers import as_multiset, duckdb_over


def test_catalog_describes_filled_tables(spark, odd_dir):
    found = run_serving_catalog(spark, odd_dir).collect()
    batch = [r for r in found if r["table_name"].startswith("batch_")]
    assert as_multiset(batch) == as_multiset(duckdb_over(odd_dir).execute(BATCH_CATALOG_SQL).fetchall())
    ratings = [(r["column_name"], r["data_type"], r["sort_position"]) for r in found if r["table_name"] == "stream_ratings"]
    assert ratings == [
        ("window_start", "timestamp", 1), ("window_end", "timestamp", None), ("movie_id", "int", 2),
        ("avg_rating", "double", None), ("rating_count", "bigint", None),
    ]
    assert len({r["table_name"] for r in found}) == 8


def test_other_sessions_find_tables_and_declaring_keeps_rows(spark):
    catalog = ServingCatalog(spark, scratch_path(spark, "catalog"), "serving_names")
    assert catalog.tables() == [] and catalog.describe().isEmpty()
    catalog.declare(["batch_popular_movies"])
    query = "SELECT * FROM serving_names.batch_popular_movies"
    assert spark.sql(query).isEmpty()
    rows = spark.createDataFrame([(1, 5), (None, 2)], "movie_id int, view_count int")
    catalog.fill("batch_popular_movies", rows)
    other = spark.newSession()
    assert as_multiset(other.sql(query).collect()) == as_multiset(rows.collect())
    ServingCatalog(other, database="serving_names").declare()
    assert other.sql(query).count() == 2 and len(catalog.tables()) == 8
    catalog.fill("batch_popular_movies", rows.limit(1))
    assert spark.sql(query).count() == 1
    other.sql("REFRESH TABLE serving_names.batch_popular_movies")
    assert other.sql(query).count() == 1
