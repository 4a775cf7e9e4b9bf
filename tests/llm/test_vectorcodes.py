"""Vector codes against Lloyd's algorithm written out in whole-array steps."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from reelpulse.llm import vectorcodes
from reelpulse.sources.tables import read_table

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, entry int"


def expected_codes(rows) -> list[tuple]:
    rows = [r for r in rows if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    whole = np.floor(np.array([r["embedding"] for r in rows], dtype=np.float64) * 4096).astype(np.int64)
    parts = whole.reshape(len(rows), 8, -1)
    first = sorted(range(len(rows)), key=lambda i: (rows[i]["vec_id"], rows[i]["embedding"]))[:16]
    books = parts[first].copy()

    def assign():
        distances = ((parts[:, None] - books[None]) ** 2).sum(3)
        return distances.argmin(1), distances.min(1).sum(1)

    for _ in range(6):
        codes, _ = assign()
        for e in range(len(books)):
            for p in range(8):
                if (codes[:, p] == e).any():
                    books[e, p] = parts[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    codes, errors = assign()
    by_label = defaultdict(int)
    for r, error in zip(rows, errors.tolist()):
        by_label[r["label"]] += error
    sha = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).reshape(-1).tolist())).encode()).hexdigest()
    return sorted(
        (r["vec_id"], "".join(f"{c:02x}" for c in code), error, by_label[r["label"]], sha)
        for r, code, error in zip(rows, codes.tolist(), errors.tolist())
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_codes_equal_plain_lloyd(spark, data_root, folder):
    vectors = read_table(spark, f"{data_root}/{folder}", "embeddings")
    assert sorted(map(tuple, vectorcodes.encode_vectors(spark, vectors).collect())) == expected_codes(vectors.collect())


def test_odd_vectors(spark):
    """Ties, repeated rows, one dominant vector, large components and vectors that can't be used."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 16).astype(float).tolist(), i % 3 or None) for i in range(60)]
    rows += [(100 + i, [1.0] * 16, 1) for i in range(80)] + [rows[3]] * 2 + [(7, [60_000.0] * 16, None)]
    unusable = [(-5, None, 1), (-4, [], 1), (-3, [None] * 16, 1), (-2, [float("nan")] * 16, 1), (-1, [float("inf")] * 16, 1)]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in [*rows, *unusable, (1000, [1.0] * 8, 1), (1001, [1.0] * 9, 1)]], VECTORS)
    kept = vectors.where("vec_id between 0 and 999").collect()
    assert sorted(map(tuple, vectorcodes.encode_vectors(spark, vectors).collect())) == expected_codes(kept)


def test_fewer_vectors_than_entries_and_none(spark):
    vectors = spark.createDataFrame([(i, [float(i)] * 8, i, "x", 0) for i in range(3)], VECTORS)
    found = {r["vec_id"]: (r["code"], r["error"]) for r in vectorcodes.encode_vectors(spark, vectors).collect()}
    assert found == {i: (f"{i:02x}" * 8, 0) for i in range(3)}
    assert vectorcodes.encode_vectors(spark, vectors.limit(0)).count() == 0


def test_only_members_that_move_are_shuffled(spark, data_root):
    vectors = vectorcodes.usable_vectors(read_table(spark, f"{data_root}/sf0.01", "embeddings"))
    books = [np.array([[-500] * 8, [500] * 8])] * 8
    assigned = vectorcodes.reassigned(vectorcodes.first_members(vectors), books).cache()
    assert assigned.where("not moved").isEmpty()
    again = vectorcodes.reassigned(vectorcodes.at_their_owners(assigned, 3), books)
    assert again.where("moved").isEmpty()
    assert again.agg({"n": "sum"}).first()[0] == 8 * vectors.count()
