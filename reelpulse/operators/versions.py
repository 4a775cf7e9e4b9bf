"""Current versions from speed-layer update logs.

A speed view stored in update mode is a log: every micro-batch appends the
running total of each group it changed, stamped with its batch id.  Summing
the log overcounts; the current value of a group is its row with the
highest batch id.  ``max_by`` does this as one hash aggregation with
map-side partial aggregation, so a group updated many times, or one hot
group, never has to be gathered in one task, and no sort is needed.  Each
fixed-width measure gets its own ``max_by`` so the aggregation buffer stays
fixed-width (a struct buffer would make Spark sort the whole log instead);
the log holds one distinct row per group and version, so the picked values
all come from that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_KEYS = ("window_start", "movie_id")

# Types whose aggregation buffers Spark can keep in a hash map.
_FIXED_WIDTH = (
    T.BooleanType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DateType,
    T.TimestampType,
)


def latest_versions(log: DataFrame, keys: Sequence[str] = WINDOW_KEYS, version: str = "batch_id") -> DataFrame:
    """One row per group: the logged row with the highest ``version``.

    A null key value is a group of its own.  Exact copies of a row (replayed
    batches) collapse into one.  Columns keep the log's order.
    """
    measures = [f for f in log.schema.fields if f.name not in keys]
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in measures):
        picks = [
            (F.max(version) if f.name == version else F.max_by(f.name, version)).alias(f.name) for f in measures
        ]
        return log.groupBy(*keys).agg(*picks).select(*log.columns)
    names = [f.name for f in measures]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*names), F.col(version)).alias("_latest"))
    return latest.select(*[F.col(k) for k in keys], "_latest.*").select(*log.columns)


def upsert_versions(
    current: DataFrame, changes: DataFrame, keys: Sequence[str] = WINDOW_KEYS, version: str = "batch_id"
) -> DataFrame:
    """Apply a batch of changes to a current table.

    New groups are inserted; a stored group is replaced only by a strictly
    newer version, so replayed or out-of-order batches change nothing.
    Applying the same changes twice gives the same table.
    """
    return latest_versions(current.unionByName(changes.select(*current.columns)), keys, version)
