"""Keep the batch tables current as history files land, reading only new and replaced files.

Every file is read once.  Its share of each batch table is kept as sums, which
add up over files and can be taken away again when the file is replaced or
deleted.  A refresh adds the sums of new files to the stored totals and
subtracts those of files that are no longer there, so its cost follows the
delivery, not the history.

The newest generation names the totals and the ledger of counted files
together.  They change at once, so a run that fails midway counts no file
twice and leaves none out; the next run starts from the same state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import is_view, parse_event_time, utc_hour
from reelpulse.session import use_utc
from reelpulse.sources.files import Generations, remove_own_folder
from reelpulse.sources.history import decode_lines
from reelpulse.sources.landing import LEDGER, file_changes, landed_files
from reelpulse.sources.serving import BATCH_TABLES, ServingStore

# grouping_id() of each grouping set over (file, user_id, movie_id, hour).
_USER, _MOVIE, _HOUR = 3, 5, 6
_SUMS = ("events", "titled", "durations", "duration_sum", "views", "ratings", "rating_sum")
_TOTALS = "view bigint, id int, " + ", ".join(f"{name} bigint" for name in _SUMS)


def sums_by_file(events: DataFrame) -> DataFrame:
    """What each file adds to the rows of the batch tables; ``view`` tells the table's key."""
    hour = utc_hour(parse_event_time(F.col("timestamp"))).alias("hour")
    keyed = events.select("file", "user_id", "movie_id", hour, "duration", "rating", is_view().alias("is_view"))
    sets = [["file", "user_id"], ["file", "movie_id"], ["file", "hour"]]
    sums = keyed.groupingSets(sets, "file", "user_id", "movie_id", "hour").agg(
        F.grouping_id().alias("view"),
        F.count(F.lit(1)).alias("events"),
        F.count("movie_id").alias("titled"),
        F.count("duration").alias("durations"),
        F.coalesce(F.sum("duration"), F.lit(0)).alias("duration_sum"),
        F.count_if("is_view").alias("views"),
        F.count("rating").alias("ratings"),
        F.coalesce(F.sum("rating"), F.lit(0)).alias("rating_sum"),
    )
    key = F.when(F.col("view") == _USER, F.col("user_id")).when(F.col("view") == _MOVIE, F.col("movie_id")).otherwise(F.col("hour"))
    return sums.select("file", "view", key.cast("int").alias("id"), *_SUMS)


class IncrementalTables:
    """The four batch tables over the files of a history folder, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = use_utc(spark), path.rstrip("/")
        self._generations = Generations(spark, self.path)

    def _stored(self, state: dict, part: str, schema: str) -> DataFrame:
        if part not in state:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{state[part]}")

    def refresh(self, history_path: str, store: ServingStore | None = None) -> list[str]:
        """Count new and replaced files, take back replaced and deleted ones; returns the files read.

        With ``store``, its batch tables are replaced too, before the new
        state counts: after a failure the next run replaces them again.
        """
        number, state = self._generations.newest()
        ledger = self._stored(state, "ledger", LEDGER)
        fresh, outdated = file_changes(landed_files(self.spark, history_path), ledger)
        # Names of the files of one delivery.
        fresh, outdated = fresh.collect(), outdated.collect()
        if not fresh and not outdated:
            return []
        run = uuid.uuid4().hex[:12]
        made = f"{self.path}/runs/{run}"
        try:
            self._write(ledger, fresh, outdated, state, run, made)
            new = {"ledger": f"runs/{run}/ledger", "totals": f"runs/{run}/totals"}
            if store:
                for name, rows in self.tables(new).items():
                    store.overwrite(name, rows, materialized=True, allow_empty=True)
            self._generations.commit(number, new)
        except BaseException:
            remove_own_folder(self.spark, made)
            raise
        return sorted(r["file"] for r in fresh)

    def _write(self, ledger: DataFrame, fresh: list, outdated: list, state: dict, run: str, made: str) -> None:
        parts = self._stored(state, "totals", _TOTALS)
        if fresh:
            lines = self.spark.read.text([r["path"] for r in fresh]).select("value", F.col("_metadata.file_path").alias("file"))
            sums_by_file(decode_lines(lines, "file")).write.parquet(f"{made}/sums")
            parts = parts.unionByName(self.spark.read.parquet(f"{made}/sums").select(*parts.columns))
        for earlier in sorted({r["run"] for r in outdated}):
            files = self.spark.createDataFrame([(r["file"],) for r in outdated if r["run"] == earlier], "file string")
            taken = self.spark.read.parquet(f"{self.path}/runs/{earlier}/sums").join(files, "file", "left_semi")
            parts = parts.unionByName(taken.select("view", "id", *[(-F.col(c)).alias(c) for c in _SUMS]))
        totals = parts.groupBy("view", "id").agg(*[F.sum(c).alias(c) for c in _SUMS]).where("events > 0")
        totals.write.parquet(f"{made}/totals")
        known = self.spark.createDataFrame([(r["file"], r["version"], run) for r in fresh], LEDGER)
        dropped = self.spark.createDataFrame([(r["file"], r["version"]) for r in outdated], "file string, version string")
        ledger.join(dropped, ["file", "version"], "left_anti").select(*known.columns).unionByName(known).write.parquet(f"{made}/ledger")

    def tables(self, state: dict | None = None) -> dict[str, DataFrame]:
        """The batch tables by name, as a full refresh over the counted files would make them."""
        totals = self._stored(self._generations.newest()[1] if state is None else state, "totals", _TOTALS)
        of = {view: totals.where(F.col("view") == view) for view in (_USER, _MOVIE, _HOUR)}
        users = of[_USER].selectExpr("id user_id", "events total_events", "titled movies_watched", "try_divide(duration_sum, durations) avg_duration")
        ratings = of[_MOVIE].where("ratings > 0").selectExpr("id movie_id", "rating_sum / ratings avg_rating", "ratings rating_count")
        titles = of[_MOVIE].where("views > 0").selectExpr("id movie_id", "views view_count")
        hours = of[_HOUR].selectExpr("id hour", "events event_count")
        return dict(zip(BATCH_TABLES, (users, titles, ratings, hours)))


def all_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all four tables under common names: table_name, id, events, titled, mean."""
    columns = {
        "batch_user_stats": ("user_id", "total_events", "movies_watched", "avg_duration"),
        "batch_popular_movies": ("movie_id", "view_count", "null", "null"),
        "batch_ratings_stats": ("movie_id", "rating_count", "null", "avg_rating"),
        "batch_hourly_stats": ("hour", "event_count", "null", "null"),
    }
    parts = [
        tables[name].selectExpr(f"'{name}' table_name", f"{key} id", f"{n} events", f"CAST({titled} AS bigint) titled", f"CAST({mean} AS double) mean")
        for name, (key, n, titled, mean) in columns.items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
