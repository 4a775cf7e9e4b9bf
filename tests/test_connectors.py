"""Connector settings and the serving store's write semantics."""

from __future__ import annotations

import pandas as pd
import pytest
from reelpulse.sources.objectstore import history_path, s3a_settings
from reelpulse.sources.tables import read_table


def test_s3a_settings_for_a_custom_endpoint():
    # Made-up endpoint and keys for the test.
    got = s3a_settings("http://objects.example:9000", "test-access", "test-secret")
    assert got["spark.hadoop.fs.s3a.endpoint"] == "http://objects.example:9000"
    assert got["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert got["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert got["spark.hadoop.fs.s3a.access.key"] == "test-access"
    assert history_path("events-bucket") == "s3a://events-bucket/landing/events/"


def test_s3a_settings_without_keys_leave_credentials_to_the_cluster():
    got = s3a_settings()
    assert "spark.hadoop.fs.s3a.access.key" not in got
    assert "spark.hadoop.fs.s3a.endpoint" not in got


def _popular(spark, rows):
    return spark.createDataFrame(rows, "movie_id int, view_count bigint")


def test_kafka_options_resume_from_checkpoints_and_pass_security_through():
    from reelpulse.sources.messages import Topic, kafka_sink_options, kafka_source_options

    # Made-up broker address and credentials for the test.
    topic = Topic(
        name="playback-events",
        bootstrap_servers="broker-1:9092,broker-2:9092",
        options={"kafka.security.protocol": "SASL_SSL", "maxOffsetsPerTrigger": "100000"},
    )
    streaming = kafka_source_options(topic)
    assert streaming["subscribe"] == "playback-events"
    assert streaming["startingOffsets"] == "earliest"
    assert streaming["failOnDataLoss"] == "true"
    assert streaming["maxOffsetsPerTrigger"] == "100000"
    assert "endingOffsets" not in streaming
    assert kafka_source_options(topic, bounded=True)["endingOffsets"] == "latest"
    sink = kafka_sink_options(topic)
    assert sink["topic"] == "playback-events"
    assert sink["kafka.security.protocol"] == "SASL_SSL"


def test_adhoc_sql_over_the_serving_tables(spark, sf_small):
    from reelpulse.plans.history_jobs import run_adhoc_serving_sql

    got = [tuple(r) for r in run_adhoc_serving_sql(spark, sf_small).collect()]
    events = read_table(spark, sf_small, "view_events").toPandas()
    views = events[events.event_type == "view"].groupby("movie_id", dropna=False).size()
    rated = events[events.rating.notna()].groupby("movie_id", dropna=False).rating.agg(["mean", "count"])
    log = read_table(spark, sf_small, "view_count_log").toPandas()
    current = log.sort_values("batch_id").groupby(["window_start", "movie_id"], dropna=False).tail(1)
    recent = current[current.window_start > current.window_start.max() - pd.Timedelta(hours=1)]
    recent_views = recent.groupby("movie_id", dropna=False).view_count.sum()
    order = sorted(views.items(), key=lambda kv: (-kv[1], kv[0] != kv[0], kv[0] if kv[0] == kv[0] else 0))[:20]
    assert [g[0] for g in got] == [None if m != m else int(m) for m, _ in order]
    for movie_id, view_count, avg_rating, rating_count, recent_count in got:
        key = movie_id if movie_id is not None else float("nan")
        assert view_count == views[key]
        if movie_id is not None and movie_id in rated.index:
            assert abs(avg_rating - rated.loc[movie_id, "mean"]) < 1e-9
            assert rating_count == rated.loc[movie_id, "count"]
        if movie_id is not None:
            assert recent_count == recent_views.get(movie_id, 0)
