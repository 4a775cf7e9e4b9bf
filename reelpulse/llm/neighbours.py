"""Approximate nearest neighbours with one small-world graph per shard.

Vectors are dealt to shards at random.  Each shard gets a hierarchical
navigable small-world graph, kept as flat arrays of neighbour positions.  A
query walks down the layers of every shard's graph, and the shards' results
are merged.  Nearness is the inner product: an extra coordinate gives all
stored vectors the same length, so that near ones are also close in angle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.groups import stored, whole_groups

NEAREST = 20
SHARD_VECTORS = 16_384
QUERY_BLOCK = 4_096
NEIGHBOURS = 16  # links on the upper layers; the lowest has twice as many
CANDIDATES = 48
BEAM = 128
EXPANDED = 4
_ROWS = 512  # vectors worked on at once


class SmallWorld:
    """The graph of one shard."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.points = np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)
        draws = np.random.default_rng(seed).random(len(vectors))
        heights = np.floor(-np.log(1 - draws) / np.log(NEIGHBOURS)).astype(int)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # lowest first: members, neighbour positions
        for height in range(heights.max() + 1):
            members = np.flatnonzero(heights >= height)
            self.layers.append((members, self._linked(members, NEIGHBOURS * (1 if height else 2))))
            if len(members) <= 2 * NEIGHBOURS:
                break

    def _linked(self, members: np.ndarray, width: int) -> np.ndarray:
        """Neighbours of each member, as positions in the shard; empty places hold the member itself."""
        points, n = self.points[members], len(members)
        near = min(CANDIDATES, n - 1)
        links = np.repeat(members[:, None], width, axis=1)
        if near < 1:
            return links
        sources, targets, closeness = [], [], []
        for at in range(0, n, _ROWS):
            block = np.arange(at, min(n, at + _ROWS))
            like = points[block] @ points.T
            like[np.arange(len(block)), block] = -np.inf
            found = np.argpartition(-like, near - 1, axis=1)[:, :near]
            order = np.argsort(-np.take_along_axis(like, found, 1), axis=1, kind="stable")
            found = np.take_along_axis(found, order, 1)
            to_node = np.take_along_axis(like, found, 1)
            among = np.einsum("nid,njd->nij", points[found], points[found], optimize=True)
            # A candidate nearer to a chosen neighbour than to the node is reached through that neighbour.
            chosen = np.zeros(found.shape, dtype=bool)
            for i in range(near):
                nearest = np.where(chosen, among[:, i], -np.inf).max(axis=1)
                chosen[:, i] = (nearest < to_node[:, i]) & (chosen.sum(1) < width // 2)
            chosen[:, : width // 4] = True
            row, place = np.nonzero(chosen)
            sources.append(block[row])
            targets.append(found[row, place])
            closeness.append(to_node[row, place])
        a, b, c = np.concatenate(sources), np.concatenate(targets), np.concatenate(closeness)
        back = np.arange(2 * len(a)) >= len(a)  # links work both ways, own choices first
        a, b, c = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([c, c])
        _, first = np.unique(a * n + b, return_index=True)
        first = first[np.lexsort((-c[first], back[first], a[first]))]
        a, b = a[first], b[first]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        links[a[place < width], place[place < width]] = members[b[place < width]]
        return links

    def search(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Positions of about the ``count`` nearest points for each query; -1 fills up."""
        beam = max(BEAM, 2 * count)
        found = np.full((len(queries), beam), -1)
        for at in range(0, len(queries), _ROWS):
            part = queries[at : at + _ROWS].astype(np.float32)
            part = np.concatenate([part, np.zeros((len(part), 1), np.float32)], axis=1)
            found[at : at + _ROWS] = self._walk(part, beam)
        return found

    def _walk(self, queries: np.ndarray, beam: int) -> np.ndarray:
        rows, points = np.arange(len(queries)), self.points
        top = self.layers[-1][0]
        current = top[(queries @ points[top].T).argmax(1)]
        for members, links in reversed(self.layers[1:]):
            while True:
                near = np.concatenate([current[:, None], links[np.searchsorted(members, current)]], axis=1)
                best = near[rows, np.einsum("qnd,qd->qn", points[near], queries).argmax(1)]
                if (best == current).all():
                    break
                current = best
        links = self.layers[0][1]
        seen = np.zeros((len(queries), len(points)), dtype=bool)
        seen[rows, current] = True
        kept = np.full((len(queries), beam), -1)
        like = np.full((len(queries), beam), -np.inf, dtype=np.float32)
        open_ = np.zeros((len(queries), beam), dtype=bool)
        kept[:, 0], like[:, 0], open_[:, 0] = current, (points[current] * queries).sum(1), True
        while open_.any():
            live = np.flatnonzero(open_.any(1))
            waiting = np.where(open_[live], like[live], -np.inf)
            chosen = np.argpartition(-waiting, EXPANDED - 1, axis=1)[:, :EXPANDED]
            usable = np.take_along_axis(open_[live], chosen, 1)
            open_[live[:, None], chosen] = False
            near = links[np.take_along_axis(kept[live], chosen, 1)]
            near = np.where(usable[:, :, None], near, current[live][:, None, None]).reshape(len(live), -1)
            near.sort(axis=1)
            fresh = ~seen[live[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[live[:, None], near] = True
            new = np.where(fresh, np.einsum("qnd,qd->qn", points[near], queries[live]), -np.inf)
            every = np.concatenate([like[live], new], axis=1)
            best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            like[live] = np.take_along_axis(every, best, 1)
            kept[live] = np.take_along_axis(np.concatenate([kept[live], near], axis=1), best, 1)
            open_[live] = np.take_along_axis(np.concatenate([open_[live], fresh], axis=1), best, 1)
            open_[live] &= np.isfinite(like[live])
        return np.where(np.isfinite(like), kept, -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array<float>) of vectors that can be compared."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def distinct_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """One row for each different vector with its ``count`` smallest ids.

    The limit on the rank holds in every task before the shuffle, so a vector
    with any number of copies stays a short row.
    """
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    least = vectors.withColumn("place", place).where(F.col("place") <= count)
    return least.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))


def build_graphs(distinct: DataFrame, shards: int) -> DataFrame:
    """(dimension, shard, graph): each graph with its vectors and their ids."""
    rows = distinct.select(
        F.size("embedding").alias("dimension"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), "embedding", "ids"
    )

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["dimension", "shard"]):
            dimension, shard = group["dimension"][0].as_py(), group["shard"][0].as_py()
            vectors = group["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)
            stored_graph = pickle.dumps((SmallWorld(vectors), vectors, group["ids"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([dimension], pa.int32()), pa.array([shard], pa.int32()), pa.array([stored_graph], pa.binary())],
                names=["dimension", "shard", "graph"],
            )

    dealt = rows.repartition(shards, "dimension", "shard").sortWithinPartitions("dimension", "shard")
    return dealt.mapInArrow(built, "dimension int, shard int, graph binary")


def nearest(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, count: int = NEAREST, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """query_id, rank, vec_id and score of about the ``count`` nearest vectors to each query.

    Scores are inner products in double precision; ties go to the smaller
    id, and a query never finds its own id.  Vectors that are null, zero or
    hold a null or a value that is not finite take no part, as query or as
    candidate.  Vectors of different dimensions are never compared.
    """
    distinct = stored(distinct_vectors(usable_vectors(vectors), count + 1), "vectors")
    shards = max(1, ceil(distinct.count() / shard_vectors))
    graphs = stored(build_graphs(distinct, shards), "graphs")

    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    blocks = max(1, ceil(asked.count() / QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    asked = asked.select(F.size("embedding").alias("dimension"), block, "vec_id", "embedding")
    asked = asked.groupBy("dimension", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for graph, block in zip(*batch.columns):
                world, points, ids = pickle.loads(graph.as_py())
                block = block.values.flatten()
                query_ids, asked = block[0].to_numpy(), block[1].flatten().to_numpy().reshape(len(block[0]), -1)
                rows = []
                for query, vector, at in zip(query_ids.tolist(), asked, world.search(asked, count)):
                    at = at[at >= 0]
                    scores = (points[at] * vector).sum(1)
                    best = np.argsort(-scores, kind="stable")[: count + 1]
                    best = np.flatnonzero(scores >= scores[best[-1]])  # all that tie with the last
                    found = [(-scores[i], v) for i in best for v in ids[at[i]] if v != query]
                    rows += [(query, v, -s) for s, v in sorted(found)[:count]]
                columns = zip(*rows) if rows else [[]] * 3
                kinds = [pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"]
                )

    # Every graph meets every block of queries under a key of their own, so the pairs spread over all tasks.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("shard", every(shards)).hint("merge")
    pairs = graphs.withColumn("block", every(blocks)).join(asked, ["dimension", "shard", "block"]).select("graph", "queries")
    found = pairs.mapInArrow(searched, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
