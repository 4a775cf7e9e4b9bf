"""Laws tying the streaming jobs to batch results over the given tables.

The broker table is written into a topic folder in offset-ordered chunks,
so the streams run over several micro-batches.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import versions, windows
from reelpulse.operators.computed import with_computed
from reelpulse.functions import parse_event_time
from reelpulse.plans import history_jobs, stream_jobs
from reelpulse.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from reelpulse.session import scratch_path
from reelpulse.sources.messages import Topic, decode_messages
from reelpulse.sources.tables import read_table
from tests.helpers import as_multiset

CHUNKS = 3


def write_chunks(spark, tables_dir, path, chunks):
    messages = read_table(spark, tables_dir, "event_messages").select(*MESSAGE_SCHEMA.fieldNames())
    ends = messages.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    chunked = messages.join(ends, "partition").withColumn(
        "chunk", F.floor(F.col("offset") * CHUNKS / F.col("end")).cast("int")
    )
    for chunk in chunks:
        part = chunked.where(F.col("chunk") == chunk).select(*MESSAGE_SCHEMA.fieldNames())
        part.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def batch_views(spark, sf_tiny):
    decoded = decode_messages(read_table(spark, sf_tiny, "event_messages"))
    timed = with_computed(decoded, ts=parse_event_time(F.col("timestamp")))
    return {
        "stream_movie_views": windows.movie_views(timed),
        "stream_user_activity": windows.user_activity(timed),
        "stream_event_distribution": windows.event_mix(timed),
        "stream_ratings": windows.ratings(timed),
    }


def test_archive_holds_each_message_once_across_a_restart(spark, sf_tiny):
    path = scratch_path(spark, "topic")
    topic = Topic(path=path, files_per_trigger=1)
    target, checkpoint = scratch_path(spark, "archive"), scratch_path(spark, "cp")
    write_chunks(spark, sf_tiny, path, [0])
    stream_jobs.run_archive(spark, topic, target, checkpoint)
    write_chunks(spark, sf_tiny, path, range(1, CHUNKS))
    archived = stream_jobs.run_archive(spark, topic, target, checkpoint)
    total = read_table(spark, sf_tiny, "event_messages").count()
    assert archived.count() == total
    assert archived.select("partition", "offset").distinct().count() == total


def test_upserts_equal_latest_versions_and_are_idempotent(spark, sf_small):
    log = read_table(spark, sf_small, "view_count_log")
    feed = scratch_path(spark, "feed")
    lo, hi = log.agg(F.min("batch_id"), F.max("batch_id")).collect()[0]
    step = (hi - lo) // 3 + 1
    for start in range(lo, hi + 1, step):
        log.where(F.col("batch_id").between(start, start + step - 1)).coalesce(1).write.mode("append").parquet(feed)
    target = scratch_path(spark, "upserts")
    for _ in range(2):
        changes = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1").parquet(feed)
        got = stream_jobs.run_upserts(spark, changes, target, scratch_path(spark, "cp"))
    expected = versions.latest_versions(log)
    assert as_multiset(got.select(*expected.columns).collect()) == as_multiset(expected.collect())


def test_landing_round_trip_keeps_every_row(spark, odd_dir):
    events = read_table(spark, odd_dir, "view_events")
    landed = history_jobs.run_history_landing(spark, odd_dir)
    assert as_multiset(landed.collect()) == as_multiset(events.select(*EVENT_FIELDS).collect())


def test_published_messages_decode_to_their_events(spark, odd_dir):
    events = read_table(spark, odd_dir, "view_events")
    messages = history_jobs.run_event_publish(spark, odd_dir)
    keyed = messages.where(F.col("key").isNotNull()).select(F.col("key").cast("string").cast("int").alias("k"), "value")
    assert keyed.where(F.col("k").isNull()).count() == 0
    stamped = messages.select("value", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"))
    decoded = decode_messages(stamped).select(*EVENT_FIELDS)
    assert as_multiset(decoded.collect()) == as_multiset(events.select(*EVENT_FIELDS).collect())
    assert messages.where(F.col("key").isNull()).count() == events.where(F.col("user_id").isNull()).count()
    in_value = F.get_json_object(F.col("value").cast("string"), "$.user_id")
    assert messages.where(~F.col("key").cast("string").eqNullSafe(in_value)).count() == 0


def test_processing_time_views_count_every_message(spark, sf_tiny):
    path = scratch_path(spark, "topic")
    write_chunks(spark, sf_tiny, path, range(CHUNKS))
    summary = stream_jobs.run_speed_layer(spark, Topic(path=path, files_per_trigger=1), processing_time=True)
    totals = {r.table_name: r.total for r in summary.collect()}
    decoded = decode_messages(read_table(spark, sf_tiny, "event_messages"))
    assert totals["stream_user_activity"] == decoded.count()
    assert totals["stream_event_distribution"] == decoded.count()
    assert totals["stream_movie_views"] == decoded.where(F.col("event_type") == "view").count()
    assert totals["stream_ratings"] == decoded.where(F.col("rating").isNotNull()).count()
