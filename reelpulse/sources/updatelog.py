"""Logs of updates that a stream keeps appending to, and their compaction.

Every micro-batch adds one folder (``log/segment=S/batch_id=N``), which a
replay of the batch replaces.  Over months that makes millions of folders, so
``compact`` rewrites them:

* Old batches become their latest versions, one row per group, in one folder
  per day of the window.  Only days that old batches touch are rewritten.
* Recent batches, whose every version is kept, move into one folder.

The newest generation (see ``Generations``) names those folders and up to
which batch they hold the log.  Readers read them and list only the segments
behind that batch, so they never see a group twice or missing, and a failed
compaction changes nothing.  The stream appends to its own folders meanwhile.

Folders that no generation needs any more are not deleted here: readers may
still use them, and how long to keep them is the operator's choice.
``unused_folders`` names them, for a retention job or a lifecycle rule.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import utc_date
from reelpulse.operators.versions import latest_versions
from reelpulse.sources.files import Generations, child_names, local_folder, path_exists, remove_own_folder

BATCH = "batch_id"
SEGMENT = "segment"
DAY = "day"
# Batches whose folders lie together.
SEGMENT_BATCHES = 1000
# One day of 10-second batches.
KEEP_BATCHES = 8640


def window_day() -> Column:
    return F.coalesce(utc_date(F.col("window_start")).cast("string"), F.lit("none"))


def batch_files(log: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that stores rows sorted by ``batch_id``, one file per batch, under the local folder ``log``.

    Files appear complete, and a task that runs again replaces its own.
    """
    name = f"part-{uuid.uuid4().hex}.parquet"

    def rows_by_batch(tables: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Runs of rows with the same ``batch_id``, which is taken out of them."""
        for rows in tables:
            runs, start = pc.run_end_encode(rows.column(BATCH)), 0
            for batch, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield batch, rows.slice(start, end - start).drop_columns([BATCH])
                start = end

    def store(tables: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in groupby(rows_by_batch(tables), key=itemgetter(0)):
            folder = f"{log}/{SEGMENT}={batch // SEGMENT_BATCHES}/{BATCH}={batch}"
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{uuid.uuid4().hex}.tmp"
            _, rows = next(parts)
            with pq.ParquetWriter(unfinished, rows.schema, store_schema=False, write_page_checksum=True) as writer:
                writer.write_batch(rows)
                for _, rows in parts:
                    writer.write_batch(rows)
            os.replace(unfinished, f"{folder}/{name}")
        yield from ()

    return store


@dataclass
class UpdateLog:
    """A log of rows stamped with ``batch_id`` under ``path``.

    ``collapse`` makes the latest versions of old rows, and ``part`` (a
    string, the same for all rows of a group) tells which folder they go to.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: tuple[str, ...] = ("window_start", "movie_id")
    collapse: Callable[[DataFrame], DataFrame] | None = None
    part: Callable[[], Column] = window_day

    @property
    def _generations(self) -> Generations:
        return Generations(self.spark, self.path)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create(self) -> None:
        """Make an empty log where there is none."""
        if not self.exists():
            self._generations.commit(0, {"old_until": -1, "stored_until": -1, "days": {}, "recent": None})

    # -- the stream's side --------------------------------------------------
    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add one micro-batch; the same batch again replaces itself."""
        self.append_all(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")))

    def append_all(self, stamped: DataFrame, may_repeat: bool = True) -> None:
        """Add rows that carry their ``batch_id``, each batch as a whole.

        A first load of many batches is faster where none ``may_repeat``.  It
        needs all rows of a batch in one partition.  In local folders its tasks
        make the files themselves, since Hadoop may start several processes for
        each file there, to set permissions.
        """
        folder = None if may_repeat else local_folder(self.spark, f"{self.path}/log")
        if folder:
            stored = stamped.sortWithinPartitions(BATCH).mapInArrow(batch_files(folder), f"{BATCH} bigint")
            stored.write.format("noop").mode("overwrite").save()
            return
        placed = stamped.withColumn(SEGMENT, F.floor(F.col(BATCH) / SEGMENT_BATCHES).cast("bigint"))
        writer = placed.write.mode("overwrite" if may_repeat else "append").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(SEGMENT, BATCH).parquet(f"{self.path}/log")

    # -- readers ------------------------------------------------------------
    def read(self) -> DataFrame:
        """All stored rows: latest versions of old batches, every row of recent ones."""
        _, state = self._generations.newest()
        return self._read(state)

    def _folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def _segments(self) -> list[int]:
        names = child_names(self.spark, f"{self.path}/log")
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{SEGMENT}="))

    def _newest_batch(self) -> int:
        """The greatest batch id that was appended; -1 for an empty log."""
        for segment in self._segments()[-1:]:
            batches = child_names(self.spark, f"{self.path}/log/{SEGMENT}={segment}")
            return max(int(n.split("=")[1]) for n in batches if n.startswith(f"{BATCH}="))
        return -1

    def _appended(self, after: int) -> DataFrame:
        """Rows of the batches behind ``after``, from the segments that can hold them."""
        first = (after + 1) // SEGMENT_BATCHES
        live = [f"{self.path}/log/{SEGMENT}={n}" for n in self._segments() if n >= first]
        if not live:
            return self.spark.createDataFrame([], self.schema)
        # Batch ids are taken from file paths, since the time in which Spark finds partitions by
        # itself grows with the square of the number of folders.
        stored = T.StructType([f for f in self.schema.fields if f.name != BATCH])
        found = self.spark.read.schema(stored).option("recursiveFileLookup", True).parquet(*live)
        batch = F.regexp_extract("_metadata.file_path", rf"/{BATCH}=(-?\d+)/[^/]*$", 1).cast("bigint")
        return found.withColumn(BATCH, batch).where(F.col(BATCH) > after).select(*self.schema.fieldNames())

    def _versions(self, state: dict) -> DataFrame:
        """Every row of the batches that are not collapsed yet."""
        appended = self._appended(state.get("stored_until", -1))
        return self._folders([state["recent"]]).unionByName(appended) if state.get("recent") else appended

    def _read(self, state: dict) -> DataFrame:
        versions, days = self._versions(state), list(state.get("days", {}).values())
        return self._folders(days).unionByName(versions) if days else versions

    # -- compaction -----------------------------------------------------------
    def compact(self, keep: int = KEEP_BATCHES) -> bool:
        """Rewrite all but the newest batch; False if there is nothing new to rewrite.

        Batches up to the greatest id minus ``keep`` are old.  The newest
        batch stays in its folder, since the stream may still replay it.
        """
        number, state = self._generations.newest()
        old_before, stored_before = state.get("old_until", -1), state.get("stored_until", -1)
        greatest = self._newest_batch()
        old_until, stored_until = max(greatest - keep, old_before), max(greatest - 1, greatest - keep)
        if greatest < 0 or (old_until <= old_before and stored_until <= stored_before):
            return False
        made = f"compacted/{uuid.uuid4().hex[:12]}"
        try:
            # The many small files are read once, and their rows gathered into few files.
            self._versions(state).where(F.col(BATCH) <= stored_until).hint("rebalance").write.parquet(f"{self.path}/{made}/versions")
            versions = self._folders([f"{made}/versions"])
            days = self._collapse(versions.where(F.col(BATCH) <= old_until), state.get("days", {}), made)
            versions.where(F.col(BATCH) > old_until).write.parquet(f"{self.path}/{made}/recent")
            remove_own_folder(self.spark, f"{self.path}/{made}/versions")
            new = {"old_until": old_until, "stored_until": stored_until, "days": state.get("days", {}) | days, "recent": f"{made}/recent"}
            self._generations.commit(number, new)
        except BaseException:
            remove_own_folder(self.spark, f"{self.path}/{made}")
            raise
        return True

    def _collapse(self, turned_old: DataFrame, known: dict[str, str], made: str) -> dict[str, str]:
        """Write the latest versions for all days that rows ``turned_old`` touch; day -> folder."""
        touched = [r[0] for r in turned_old.select(self.part()).distinct().collect()]
        if not touched:
            return {}
        rows = self._folders([known[d] for d in touched if d in known]).unionByName(turned_old)
        latest = self.collapse(rows) if self.collapse else latest_versions(rows, self.keys)
        latest = latest.select(*self.schema.fieldNames()).withColumn(DAY, self.part())
        latest.hint("rebalance", DAY).sortWithinPartitions(DAY, *self.keys).write.partitionBy(DAY).parquet(f"{self.path}/{made}/old")
        return {day: f"{made}/old/{DAY}={day}" for day in touched}

    def unused_folders(self) -> list[str]:
        """Folders of the log that the newest generation no longer reads."""
        _, state = self._generations.newest()
        stored_until = state.get("stored_until", -1)
        dead = [f"{self.path}/log/{SEGMENT}={n}" for n in self._segments() if (n + 1) * SEGMENT_BATCHES - 1 <= stored_until]
        live = [*state.get("days", {}).values(), state.get("recent") or ""]
        made = [f"compacted/{n}" for n in child_names(self.spark, f"{self.path}/compacted")]
        return dead + [f"{self.path}/{m}" for m in made if not any(f.startswith(f"{m}/") for f in live)]
