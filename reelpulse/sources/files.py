"""Folders in whatever file system Spark reads: local, HDFS or an object store."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The folder as plain file functions name it, if Spark finds it in the machines' own file tree (``file:``)."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return hadoop_path.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging output)."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


class Generations:
    """The states of a table: numbered small files, each naming all that is live.

    Writers first write new data under unused names and then commit the state
    that names them.  Readers take the newest state.  A run that fails before
    its commit leaves no trace for readers, and folders of older states stay
    for readers that still use them.  One writer at a time may commit: of two
    that started from the same state the second fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path.rstrip('/')}/generations"

    def newest(self) -> tuple[int, dict]:
        """Number and content of the newest state; (0, {}) before the first."""
        numbers = [int(name[:-5]) for name in child_names(self.spark, self.path) if name.endswith(".json") and name[:-5].isdigit()]
        if not numbers:
            return 0, {}
        newest = f"{self.path}/{max(numbers):08d}.json"
        return max(numbers), json.loads(self.spark.read.text(newest, wholetext=True).first()[0])

    def commit(self, after: int, state: dict) -> None:
        """Make ``state`` the newest, as the successor of state number ``after``."""
        final = f"{self.path}/{after + 1:08d}.json"
        target, fs = _hadoop_path(self.spark, final)
        written, _ = _hadoop_path(self.spark, f"{final}.{self.spark.sparkContext.applicationId}.tmp")
        out = fs.create(written, True)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        # The file appears under its name at once and complete.
        if fs.exists(target) or not fs.rename(written, target):
            fs.delete(written, False)
            raise RuntimeError(f"{final} was written by another run in the meantime")
