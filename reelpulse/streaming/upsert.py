"""Apply a speed-layer change log to a serving table as upserts.

Each micro-batch of the change feed is merged into the current table: new
(window, key) groups are inserted and a stored group is replaced only by a
strictly newer batch id, so replays and out-of-order batches change nothing.
The table is partitioned by the UTC day of the window, and a batch rewrites
only the days it touches (dynamic partition overwrite), so the cost of a
merge follows the batch, not the table.  The merged rows are staged in
the shared checkpoint folder before they replace the partitions they come from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions import utc_date
from reelpulse.operators.versions import WINDOW_KEYS, upsert_versions
from reelpulse.session import scratch_path
from reelpulse.sources.files import path_exists, remove_own_folder
from reelpulse.streaming.speed_layer import LIVE_TRIGGER

DAY = "window_day"


def merge_into(
    spark: SparkSession, path: str, changes: DataFrame, keys: Sequence[str] = WINDOW_KEYS, version: str = "batch_id"
) -> None:
    """Merge one batch of ``changes`` into the day-partitioned table at ``path``."""
    dated = changes.withColumn(DAY, utc_date(F.col("window_start")))
    days = [r[0] for r in dated.select(DAY).distinct().collect()]
    if not days:
        return
    if path_exists(spark, path):
        current = spark.read.schema(dated.schema).parquet(path).where(F.col(DAY).isin(days)).select(*dated.columns)
    else:
        current = spark.createDataFrame([], dated.schema)
    staging = scratch_path(spark, "upsert")
    upsert_versions(current, dated, keys, version).write.parquet(staging)
    merged = spark.read.schema(dated.schema).parquet(staging)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)
    # Only now: if the write fails, the staged copy is all there is of the days being replaced.
    remove_own_folder(spark, staging)


def start_upsert(
    spark: SparkSession, changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stream a change log into the table at ``path``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, path, batch)

    return (
        changes.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def read_upserted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows, of the change log's ``schema``; none before the first change."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])).parquet(path)
    return stored.select(*schema.fieldNames())
