"""Jobs that learn or stream have a result on tables without rows, and with just a few."""

from __future__ import annotations

from reelpulse.operators.recommend import rating_model
from reelpulse.plans import stream_jobs
from reelpulse.schema import EVENT_SCHEMA, MESSAGE_SCHEMA, table_schema
from reelpulse.session import scratch_path
from reelpulse.sources.messages import Topic


def empty_folder(spark, schema):
    path = scratch_path(spark, "empty")
    spark.createDataFrame([], schema).write.parquet(path)
    return path


def test_rating_model_with_no_and_three_ratings(spark):
    assert rating_model(spark.createDataFrame([], EVENT_SCHEMA)).isEmpty()
    few = [(f"e{i}", i, 1, "rating", "2026-03-02T10:00:00", None, i) for i in (3, 4, 5)]
    assert all(1 <= r["predicted"] <= 5 for r in rating_model(spark.createDataFrame(few, EVENT_SCHEMA)).collect())


def test_streams_over_empty_input(spark):
    topic = Topic(path=empty_folder(spark, MESSAGE_SCHEMA))
    archived = stream_jobs.run_archive(spark, topic, scratch_path(spark, "archive"), scratch_path(spark, "checkpoints"))
    assert archived.isEmpty() and dict(archived.dtypes)["event_date"] == "date"
    schema = table_schema("stream_movie_views")
    changes = spark.readStream.schema(schema).parquet(empty_folder(spark, schema))
    upserted = stream_jobs.run_upserts(spark, changes, scratch_path(spark, "upserts"), scratch_path(spark, "checkpoints"))
    assert upserted.isEmpty() and upserted.columns == schema.fieldNames()
    assert stream_jobs.run_redelivery_free_views(spark, topic).isEmpty()
