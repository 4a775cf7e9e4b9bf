"""Groups that Spark has dealt out: streaming over them, and joining linked ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.session import scratch_path


def stored_at(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new shared scratch folder; the stored rows, and the folder for whoever removes it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it from there."""
    return stored_at(df, purpose)[0]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a partition sorted by ``keys`` into one table for each key, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        starts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(rows: DataFrame, group: str, size: str, member: str, block: int) -> DataFrame:
    """Deal groups out so that every two members meet and no block is large.

    A group of more than ``block`` members (column ``size``) is split into
    parts by a hash of the member, and each pair of parts becomes a block of
    its own.  Adds columns ``part`` and ``other``; rows of one (group, part,
    other) form a block and stand together, sorted, in one partition.
    """
    parts = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64(member), parts).cast("int")
    dealt = rows.withColumn("own_part", own).withColumn("any_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.withColumn("part", F.least("own_part", "any_part")).withColumn(
        "other", F.greatest("own_part", "any_part")
    )
    dealt = dealt.drop("own_part", "any_part")
    return dealt.repartition(group, "part", "other").sortWithinPartitions(group, "part", "other", member)


def spanning_links(n: int, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect members 0 to n-1 as all near pairs would, at most n - 1 of them.

    ``near(i)`` tells for each member after ``i`` whether it is near ``i``.
    """
    label, links = np.arange(n), []
    for i in range(n - 1):
        if (label[i + 1 :] == label[i]).all():
            continue
        found = np.flatnonzero(near(i)) + i + 1
        found = found[label[found] != label[i]]
        if len(found):
            others, at = np.unique(label[found], return_index=True)
            links += [(i, int(j)) for j in found[at]]
            label[np.isin(label, others)] = label[i]
    return links


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it reaches.

    In each round every node points to its smallest neighbour, pointers are
    followed to their ends, and links between the ends are all that is left.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        points = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        points = stored(points.select("node", F.least("node", "to").alias("to")), "pointers")
        while True:
            ahead = points.select(F.col("node").alias("to"), F.col("to").alias("next"))
            points = stored(points.join(ahead, "to").select("node", F.col("next").alias("to"), "to").toDF("node", "to", "was"), "pointers")
            moved = not points.where("`to` <> was").isEmpty()
            points = points.select("node", "to")
            if not moved:
                break
        if labels is None:
            labels = points.toDF("node", "component")
        else:
            ends = points.toDF("component", "to")
            labels = labels.join(ends, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            labels = stored(labels, "labels")
        a, b = points.toDF("a", "end_a"), points.toDF("b", "end_b")
        ends = links.join(a, "a").join(b, "b").select(F.col("end_a").alias("a"), F.col("end_b").alias("b"))
        links = stored(ends.where("a <> b").distinct(), "links")
    return labels if labels is not None else links.toDF("node", "component")
