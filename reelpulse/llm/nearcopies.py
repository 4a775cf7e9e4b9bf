"""Find near-copies of documents with b-bit MinHash.

A document is the set of its two-word shingles.  Minima under many hash
functions are cut into bands; documents that share a band are candidates.
Only the low bits of the minima are kept: the share of equal ones, corrected
for chance, estimates the similarity, and candidates too far apart go.
What remains falls into small families, inside which links are confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.groups import components, in_blocks, spanning_links, stored, whole_groups
from reelpulse.llm.wordcodes import mix, run_codes, signed, word_codes

SHINGLE_WORDS = 2
SIMILARITY = 0.8
# At a similarity of 0.8, documents share no band with a probability of 5e-7.
BANDS, BAND_ROWS = 48, 6
KEPT_BITS = 2
BUCKET_BLOCK = 2000
FAMILY_BLOCK = 500

_HASHES = BANDS * BAND_ROWS
_LANES = 64 // KEPT_BITS
_SIGNATURE_WORDS = _HASHES // _LANES
_LOW_LANES = np.uint64(sum(1 << KEPT_BITS * i for i in range(_LANES)))
_CELLS = 1 << 20  # hash values worked on at once


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted codes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    codes = word_codes((text or "").encode().lower())
    return np.unique(run_codes(codes, min(words, len(codes)))) if len(codes) else codes


def minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    lowest = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    step = max(1, _CELLS // len(multipliers))
    for at in range(0, len(shingles), step):
        np.minimum(lowest, (multipliers[:, None] * shingles[at : at + step]).min(axis=1), out=lowest)
    return mix(lowest)


def band_keys(lowest: np.ndarray) -> np.ndarray:
    bands = lowest.reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(3) + bands[:, row])
    return keys


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima, side by side in 64-bit numbers."""
    lanes = (lowest & np.uint64((1 << KEPT_BITS) - 1)).reshape(_SIGNATURE_WORDS, _LANES)
    return np.bitwise_or.reduce(lanes << (np.arange(_LANES, dtype=np.uint64) * np.uint64(KEPT_BITS)), axis=1)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from packed bits: the share of equal minima, less what chance makes equal."""
    unlike = one ^ others
    for bit in range(1, KEPT_BITS):
        unlike |= (one ^ others) >> np.uint64(bit)
    equal = 1 - np.bitwise_count(unlike & _LOW_LANES).sum(axis=-1) / _HASHES
    chance = 2.0**-KEPT_BITS
    return (equal - chance) / (1 - chance)


def estimate_cut(similarity: float) -> float:
    """An estimate that pairs of this similarity stay above, by five standard deviations."""
    chance = 2.0**-KEPT_BITS
    equal = similarity + (1 - similarity) * chance
    return similarity - 5 * (equal * (1 - equal) / _HASHES) ** 0.5 / (1 - chance)


def signatures(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, two set fingerprints, band keys and packed low bits of each document."""

    def signed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words)
                if len(found):
                    lowest = minima(found, multipliers)
                    prints = signed(np.array([found.sum(), mix(found ^ np.uint64(0x5BD1E995)).sum()], dtype=np.uint64))
                    rows.append((len(found), *prints.tolist(), signed(band_keys(lowest)), packed_bits(lowest).tobytes()))
                else:
                    rows.append((0, 0, 0, None, None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            names = ["doc_id", "n_shingles", "print_a", "print_b", "bands", "bits"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        signed_rows,
        "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>, bits binary",
    )


def _links_of(rows: DataFrame, keys: list[str], near_in) -> DataFrame:
    """Spanning links (a, b) inside each block; ``near_in`` makes a block's test of nearness."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            ids = group["doc_id"].to_numpy()
            links = spanning_links(len(ids), near_in(group)) if len(ids) > 1 else []
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return rows.mapInArrow(linked, "a bigint, b bigint")


def _near_by_bits(cut: float):
    def near_in(group: pa.Table):
        bits = np.frombuffer(b"".join(group["bits"].to_pylist()), dtype=np.uint64).reshape(-1, _SIGNATURE_WORDS)
        return lambda i: estimated_similarity(bits[i], bits[i + 1 :]) >= cut

    return near_in


def _near_by_sets(similarity: float, words: int):
    def near_in(group: pa.Table):
        sets = [shingle_set(text.as_py(), words) for text in group["text"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(distinct), dtype=np.int32)

        def near(i: int) -> np.ndarray:
            own, rest = numbers[starts[i] : starts[i] + sizes[i]], starts[i + 1]
            marked[own] = 1
            shared = np.add.reduceat(marked[numbers[rest:]], starts[i + 1 :] - rest)
            marked[own] = 0
            return shared >= similarity * (sizes[i] + sizes[i + 1 :] - shared) - 1e-9

        return near

    return near_in


def near_copies(
    spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE_WORDS
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents whose shingle sets have a similarity of at least ``similarity``
    are linked; component_id is the smallest id that links reach and ``kept``
    marks that document.  Null or empty texts are linked with nothing.  Rows
    with one id are one document.  Rows without an id are kept, with no
    component.
    """
    signed_docs = stored(signatures(docs, words), "signatures")

    # Equal sets are one text from here on, however many copies there are.
    same = ["n_shingles", "print_a", "print_b"]
    texts = signed_docs.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"))
    texts = stored(texts, "texts")
    firsts = signed_docs.join(texts, same).where("doc_id = first").dropDuplicates(["doc_id", *same])
    firsts = stored(firsts.select("doc_id", "bands", "bits"), "first-copies")

    in_bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    candidates = in_bands.join(shared, "band").join(firsts.select("doc_id", "bits"), "doc_id")
    blocks = in_blocks(candidates, "band", "members", "doc_id", BUCKET_BLOCK)
    likely = _links_of(blocks, ["band", "part", "other"], _near_by_bits(estimate_cut(similarity)))

    families = components(spark, likely).toDF("doc_id", "family")
    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    # Members and texts both grow with the corpus, so neither is ever broadcast.
    members = families.join(sizes, "family").hint("merge")
    members = members.join(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id")
    blocks = in_blocks(members.where("text is not null"), "family", "members", "doc_id", FAMILY_BLOCK)
    confirmed = _links_of(blocks, ["family", "part", "other"], _near_by_sets(similarity, words))

    # An id with several texts links them all.
    copies = signed_docs.join(texts, same).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    linked = components(spark, confirmed.union(copies.where("a <> b"))).toDF("doc_id", "component_id")
    found = signed_docs.select("doc_id", "n_shingles").join(linked, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def without_near_copies(
    spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE_WORDS
) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept.

    All columns are returned.  Of rows alike in id and text one stays; rows
    without an id all do.
    """
    gone = near_copies(spark, docs.select("doc_id", "text"), similarity, words).where(~F.col("kept")).select("doc_id")
    docs = docs.join(stored(gone.distinct(), "near-copies"), "doc_id", "left_anti")
    twice = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    twice = stored(twice, "repeated-ids")
    if twice.isEmpty():
        return docs
    rows = docs.join(twice, "doc_id", "left_semi").select(F.struct("*").alias("row"))
    rows = rows.withColumn("copy", F.xxhash64("row.doc_id", "row.text")).dropDuplicates(["copy"])
    return docs.join(twice, "doc_id", "left_anti").unionByName(rows.select("row.*"))
