"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned with Lloyd's algorithm on members that stay where
they are.  The parts of all vectors are owned by (position, entry, salt): a
group's members lie together, and the group's owner adds them up to update
its entry.  In the next round only parts that changed their entry go through
a shuffle, to their new owner; all others are read where they were written.
The salt splits entries that hold a large share of all vectors.

Members are kept in blocks, packed as 32-bit integers, with the sums of each
block beside them.  Updating the codebooks reads only those sums.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.groups import stored, stored_at
from reelpulse.sources.files import remove_own_folder

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Components count as at most this much, so that distances fit in 64 bits.
LARGEST = 1 << 16
BLOCK_MEMBERS = 1024
GROUP_MEMBERS = 8192

# (entry, component) of one part position, for each position.
Codebooks = list[np.ndarray]

_MEMBERS = "position int, entry int, salt int, moved boolean, n bigint, sums array<bigint>, parts binary"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be cut into equal parts and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0) & finite)


def to_integers(vectors: pa.Array) -> np.ndarray:
    """floor(4096 * x) of every component; a row for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(np.clip(flat, -LARGEST, LARGEST) * SCALE).astype(np.int32)
    return whole.reshape(len(vectors), -1)


def nearest_entries(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member its nearest entry, the first of equals, and the squared distance."""
    members, entries = members.astype(np.int64), entries.astype(np.int64)
    # Doubles hold all sums of squares exactly up to this size, and multiply faster.
    if max(np.abs(members).max(initial=0), np.abs(entries).max(initial=0)) ** 2 * members.shape[1] < 1 << 50:
        members, entries = members.astype(np.float64), entries.astype(np.float64)
        distances = (members**2).sum(1)[:, None] - 2 * members @ entries.T + (entries**2).sum(1)
    else:
        distances = np.stack([((members - e) ** 2).sum(1) for e in entries], axis=1)
    found = distances.argmin(1)
    return found, distances[np.arange(len(found)), found].astype(np.int64)


def _blocks(position: int, entry: int, salt: int, moved: bool, members: np.ndarray) -> Iterator[dict]:
    for at in range(0, len(members), BLOCK_MEMBERS):
        block = members[at : at + BLOCK_MEMBERS]
        sums = block.sum(0, dtype=np.int64).tolist()
        place = {"position": position, "entry": entry, "salt": salt, "moved": moved}
        yield place | {"n": len(block), "sums": sums, "parts": block.astype("<i4").tobytes()}


def _member_batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    names = [column.split()[0] for column in _MEMBERS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in zip(names, kinds)], names=names)


def first_members(vectors: DataFrame) -> DataFrame:
    """The parts of all vectors, in blocks that have no owner yet."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = to_integers(batch.column(0))
                parts = whole.reshape(len(whole), PARTS, -1)
                rows = []
                for at in range(0, len(parts), BLOCK_MEMBERS):
                    block = parts[at : at + BLOCK_MEMBERS]
                    salt = zlib.crc32(block.tobytes()) >> 1
                    rows += [row for p in range(PARTS) for row in _blocks(p, -1, salt, True, block[:, p])]
                yield _member_batch(rows)

    return vectors.select("embedding").mapInArrow(cut, _MEMBERS)


def reassigned(members: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Every member under its nearest entry; ``moved`` marks those that had another one."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple, list[bytes]] = {}
            for *key, parts in zip(*(batch.column(c).to_pylist() for c in ("position", "entry", "salt", "parts"))):
                groups.setdefault(tuple(key), []).append(parts)
            rows = []
            for (position, entry, salt), parts in groups.items():
                own = np.frombuffer(b"".join(parts), dtype="<i4").reshape(-1, codebooks[position].shape[1])
                found, _ = nearest_entries(own, codebooks[position])
                for e in np.unique(found).tolist():
                    rows += _blocks(position, e, salt, e != entry, own[found == e])
            if rows:
                yield _member_batch(rows)

    return members.mapInArrow(assigned, _MEMBERS)


def at_their_owners(members: DataFrame, salts: int) -> DataFrame:
    """Bring members that changed their entry to its owner; the others stay where they are."""
    salted = members.withColumn("salt", F.col("salt") % salts)
    owner = ["position", "entry", "salt"]
    arriving = salted.where("moved").repartition(*owner).sortWithinPartitions(*owner)
    return salted.where("not moved").unionByName(arriving)


def updated(codebooks: Codebooks, members: DataFrame) -> Codebooks:
    """Each entry replaced by the mean of its members, rounded down; entries without members stay."""
    parts = members.select("position", "entry", "n", F.posexplode("sums").alias("component", "part_sum"))
    sums = parts.groupBy("position", "entry", "component").agg(F.sum("part_sum").alias("total"), F.sum("n").alias("n"))
    new = [entries.copy() for entries in codebooks]
    # One row for each number in the codebooks.
    for r in sums.collect():
        new[r["position"]][r["entry"], r["component"]] = r["total"] // r["n"]
    return new


def learn_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for usable vectors of one length, starting from those with the smallest ids."""
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    start = to_integers(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())))
    codebooks = list(start.reshape(len(first), PARTS, -1).transpose(1, 0, 2).astype(np.int64))

    members, path = stored_at(first_members(vectors), "vector-parts")
    salts = ceil(members.agg(F.sum("n")).first()[0] / PARTS / GROUP_MEMBERS)
    for _ in range(rounds):
        assigned, new_path = stored_at(reassigned(at_their_owners(members, salts), codebooks), "vector-parts")
        codebooks = updated(codebooks, assigned)
        remove_own_folder(vectors.sparkSession, path)
        members, path = assigned, new_path
    remove_own_folder(vectors.sparkSession, path)
    return codebooks


def digest(codebooks: Codebooks) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, joined by commas."""
    numbers = [str(x) for entries in codebooks for x in entries.reshape(-1).tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def encode_vectors(spark: SparkSession, vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 for each usable row of ``vectors``.

    ``code`` has two hex digits for each of the 8 parts, ``error`` is the
    squared distance between a vector and what its code stands for, and
    ``label_error`` its sum over the rows of a label, nulls together.

    Vectors that are null or hold a null or a value that is not finite have
    no code.  Neither have those whose length is not a multiple of 8 or not
    that of the smallest id's vector.  Repeated rows count, and get a code,
    each.  With fewer rows than entries the codebooks are smaller.
    """
    usable = usable_vectors(vectors.select("vec_id", "embedding", "label"))
    first = usable.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(1).collect()
    if not first:
        codebooks, dimension = [], 0
    else:
        dimension = len(first[0]["embedding"])
        usable = usable.where(F.size("embedding") == dimension)
        codebooks = learn_codebooks(usable, entries, rounds)

    @F.arrow_udf("struct<code string, error bigint>")
    def encoded(batch: pa.Array) -> pa.Array:
        if not len(batch):
            return pa.array([], pa.struct([("code", pa.string()), ("error", pa.int64())]))
        parts = to_integers(batch).reshape(len(batch), PARTS, -1)
        found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(PARTS)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        errors = sum(distance for _, distance in found)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], names=["code", "error"])

    rows = stored(usable.select("vec_id", "label", encoded("embedding").alias("found")), "vector-codes")
    rows = rows.select("vec_id", "label", "found.code", "found.error")
    totals = stored(rows.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    totals = totals.withColumnRenamed("label", "of_label")
    joined = rows.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
