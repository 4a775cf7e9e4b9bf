"""Compaction of update logs: same current rows, fewer folders, nothing lost when it fails."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelpulse.operators.versions import latest_versions
from reelpulse.schema import table_schema
from reelpulse.session import scratch_path
from reelpulse.sources.files import Generations, child_names
from reelpulse.sources.updatelog import UpdateLog, batch_files
from tests.helpers import as_multiset

SCHEMA = table_schema("stream_movie_views")


@pytest.fixture
def log(spark):
    made = UpdateLog(spark, scratch_path(spark, "log"), SCHEMA)
    made.create()
    return made


def batch(spark, batch_id, rows):
    """Rows of (minute, movie, count); a group's count is made up for the test."""
    data = [(f"2026-03-{2 + m // 1440:02d} {m // 60 % 24:02d}:{m % 60:02d}:00", movie, n, batch_id) for m, movie, n in rows]
    found = spark.createDataFrame(data, "start string, movie_id int, view_count bigint, batch_id bigint")
    start = F.to_timestamp("start")
    return found.select(start.alias("window_start"), (start + F.expr("interval 1 minute")).alias("window_end"), "movie_id", "view_count", "batch_id")


def content(df):
    return as_multiset(df.collect())


def test_compaction_keeps_current_rows_and_the_stream_goes_on(spark, log):
    for i in range(8):
        log.append_all(batch(spark, i, [(0, 1, i + 1), (i, 2, 1), (1500, None, i + 1)]))
    before = content(latest_versions(log.read()))
    planned = log.read()
    assert log.compact(keep=3)
    assert content(latest_versions(log.read())) == before
    # Batches 5 to 7 are recent and keep all versions; of older ones a row per group stays.
    assert planned.count() == 24 and log.read().where("batch_id > 4").count() == 9
    assert log.read().where("batch_id <= 4").count() == 7
    assert not log.compact(keep=3)
    # A late update of an old window wins, also after the next compaction, and only its day is rewritten.
    _, first = Generations(spark, log.path).newest()
    log.append_all(batch(spark, 8, [(0, 1, 99)]))
    for i in (9, 10, 11):
        log.append_all(batch(spark, i, [(i, 3, 1)]))
    assert log.compact(keep=3)
    latest = latest_versions(log.read()).where("movie_id = 1").collect()
    assert [(r["view_count"], r["batch_id"]) for r in latest] == [(99, 8)]
    assert log.read().count() == len({tuple(r) for r in log.read().collect()})
    _, second = Generations(spark, log.path).newest()
    assert first["days"].keys() == second["days"].keys() == {"2026-03-02", "2026-03-03"}
    # The newest batch may be replayed after a compaction.
    log.append_all(batch(spark, 11, [(11, 3, 1)]))
    assert log.read().where("batch_id = 11").count() == 1


def test_first_load_makes_one_file_for_each_batch(spark, log):
    rows = batch(spark, 7, [(0, 1, 1), (0, 1, 1), (1, None, 2)]).unionByName(batch(spark, 1200, [(2000, 2, 3)]))
    log.append_all(rows.repartition(2, "batch_id"), may_repeat=False)
    # Nothing besides, such as checksum files: making files is what a load of many batches spends its time on.
    made = sorted(f.parent.relative_to(log.path).as_posix() for f in Path(log.path, "log").rglob("*") if f.is_file())
    assert made == ["log/segment=0/batch_id=7", "log/segment=1/batch_id=1200"]
    assert content(log.read()) == content(rows)


def test_repeated_task_replaces_its_files(tmp_path):
    store = batch_files(str(tmp_path))
    tables = [pa.record_batch({"batch_id": ids, "n": ids}) for ids in ([1, 1, 2], [2, 2, 3])]
    for _ in range(2):
        assert list(store(tables)) == []
    files = sorted(f for f in tmp_path.rglob("*") if f.is_file())
    assert [pq.ParquetFile(f).read().column("n").to_pylist() for f in files] == [[1, 1], [2, 2, 2], [3]]


def test_many_batch_folders_are_read_without_a_search_for_partitions(spark, log):
    log.append_all(batch(spark, 3, [(0, 1, 1)]).unionByName(batch(spark, 4, [(0, 1, 2)])))
    plan = log.read()._jdf.queryExecution().optimizedPlan().toString()
    assert "segment#" not in plan and content(log.read().select("batch_id")) == content(spark.range(3, 5))
    # The stream may be replacing the newest batch, so a compaction leaves its files alone. This content is made up for the test.
    for stored in Path(log.path, "log/segment=0/batch_id=4").glob("*.parquet"):
        stored.write_bytes(b"not complete yet")
        stored.with_name(f".{stored.name}.crc").unlink()
    assert log.compact(keep=1)


def test_failed_compaction_changes_nothing(spark, log):
    for i in range(4):
        log.append_all(batch(spark, i, [(0, 1, i + 1)]))
    before = content(log.read())
    failing = UpdateLog(spark, log.path, SCHEMA, collapse=lambda rows: rows.withColumn("view_count", F.raise_error(F.lit("made to fail")).cast("bigint")))
    with pytest.raises(Exception, match="made to fail"):
        failing.compact(keep=1)
    assert content(log.read()) == before and child_names(spark, f"{log.path}/compacted") == []
    assert log.compact(keep=1) and log.read().count() == 2


def test_second_writer_of_a_generation_fails(spark):
    states = Generations(spark, scratch_path(spark, "states"))
    assert states.newest() == (0, {})
    states.commit(0, {"a": 1})
    with pytest.raises(RuntimeError):
        states.commit(0, {"a": 2})
    assert states.newest() == (1, {"a": 1})


def test_dead_segments_are_named(spark, log):
    log.append_all(batch(spark, 5, [(0, 1, 1)]).unionByName(batch(spark, 2500, [(0, 1, 2)])))
    log.compact(keep=100)
    assert [f.rsplit("/", 1)[1] for f in log.unused_folders()] == ["segment=0"]
