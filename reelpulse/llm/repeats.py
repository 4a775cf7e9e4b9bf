"""Remove passages that already occurred earlier in the corpus.

A passage is a window of consecutive words.  Windows are looked at level by
level, each twice as long as the one before, and only what is repeated at one
length is looked at again at the next.  Below full length, a window stands
for itself by its anchor: the shorter run inside it with the smallest code.
Equal windows have equal anchors, and neighbouring windows mostly share one,
so few runs have to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.groups import stored
from reelpulse.llm.wordcodes import mix, run_codes, signed, word_codes

WINDOW_WORDS = 20
SHORTEST_LEVEL = 10


def levels(window: int) -> list[int]:
    """Lengths below ``window``, shortest first, each half of the next."""
    found = []
    while window % 2 == 0 and window // 2 >= SHORTEST_LEVEL:
        window //= 2
        found.insert(0, window)
    return found or [max(1, window // 2)]


def _lowest_in(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_anchors(codes: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``length`` words, and for each window the code of its anchor run."""
    runs = run_codes(codes, length)
    return runs, _lowest_in(runs, window - length + 1)


def distinct_anchors(codes: np.ndarray, window: int, length: int, windows: np.ndarray | None = None) -> np.ndarray:
    """Anchors of a document's windows (or of those marked); one that occurs again in it is listed twice."""
    if len(codes) < window:
        return np.zeros(0, dtype=np.uint64)
    runs, anchors = window_anchors(codes, window, length)
    anchors = np.unique(anchors if windows is None else anchors[windows])
    distinct, times = np.unique(runs, return_counts=True)
    again = times[np.searchsorted(distinct, anchors)] > 1
    return np.concatenate([anchors, anchors[again]])


def _surviving(codes: np.ndarray, window: int, length: int, repeated: np.ndarray) -> np.ndarray:
    """Which windows have an anchor among the repeated ones."""
    return np.isin(window_anchors(codes, window, length)[1], repeated)


def _read(docs: DataFrame, window: int, length: int) -> DataFrame:
    """A row for each document: size, fingerprint of its words, digest, anchors of the first level."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2):
                data = (text.as_py() or "").encode()
                codes = word_codes(data)
                places = mix(np.arange(1, len(codes) + 1, dtype=np.uint64))
                whole = np.array([(mix(codes ^ places)).sum(), (mix(codes + places)).sum()], dtype=np.uint64)
                anchors = signed(distinct_anchors(codes, window, length))
                digest = hashlib.sha256(b" ".join(data.split())).hexdigest()
                rows.append((len(codes), *signed(whole).tolist(), digest, anchors))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            names = ["key", "doc_id", "n_words", "print_a", "print_b", "digest", "anchors"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=names)

    return docs.mapInArrow(
        read,
        "key bigint, doc_id bigint, n_words bigint, print_a bigint, print_b bigint, digest string, anchors array<bigint>",
    )


def _repeated(anchors: DataFrame) -> DataFrame:
    """For each document (key), those of its ``anchors`` that occur more than once in all documents."""
    runs = anchors.select("key", F.explode("anchors").alias("run"))
    repeated = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    return runs.join(repeated, "run").groupBy("key").agg(F.collect_set("run").alias("repeated"))


def _next_anchors(texts: DataFrame, window: int, length: int) -> DataFrame:
    """Anchors of twice the length, from the windows that survived ``length``."""

    @F.arrow_udf("array<bigint>")
    def anchors(text: pa.Array, repeated: pa.Array) -> pa.Array:
        found = []
        for t, r in zip(text, repeated):
            codes = word_codes(t.as_py().encode())
            windows = _surviving(codes, window, length, r.values.to_numpy().view(np.uint64))
            found.append(signed(distinct_anchors(codes, window, 2 * length, windows)))
        return pa.array(found, pa.list_(pa.int64()))

    return texts.select("key", anchors("text", "repeated").alias("anchors"))


def _windows(texts: DataFrame, window: int, length: int) -> DataFrame:
    """(code, doc_id, key, start) of every window that survived the last level."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc_id, text, repeated in zip(*batch.columns):
                codes = word_codes(text.as_py().encode())
                starts = np.flatnonzero(_surviving(codes, window, length, repeated.values.to_numpy().view(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(signed(run_codes(codes, window)[starts])),
                        pa.array([doc_id.as_py()] * len(starts), pa.int64()),
                        pa.array([key.as_py()] * len(starts), pa.int64()),
                        pa.array(starts.astype(np.int32)),
                    ],
                    names=["code", "doc_id", "key", "start"],
                )

    rows = texts.select("key", "doc_id", "text", "repeated")
    return rows.mapInArrow(listed, "code bigint, doc_id bigint, key bigint, start int")


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop each word covered by a window that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Returns doc_id, n_words, n_removed, kept_sha256 and kept_text; the
    text is null where nothing was removed, so that the document stays as it
    is.  Null texts have no words.  Rows alike in id and text are one
    document; rows without an id count as the earliest.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    lengths = levels(window)
    read = stored(_read(docs, window, lengths[0]), "windows")

    # Of documents with the same words, all but the earliest consist of repeated windows.
    same = ["n_words", "print_a", "print_b"]
    long = read.where(F.col("n_words") >= window)
    groups = long.groupBy(*same).agg(F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("copies"))
    copies = groups.where("copies > 1").join(long.select("key", *same), same).where("key <> first.key")
    copies = stored(copies.select("key").distinct(), "copies")

    repeated = _repeated(long.select("key", "anchors").join(copies, "key", "left_anti").dropDuplicates(["key"]))
    texts = stored(docs.join(repeated, "key").dropDuplicates(["key"]), "texts-with-repeats")
    for length in lengths[:-1]:
        again = _repeated(_next_anchors(texts, window, length))
        texts = stored(texts.drop("repeated").join(again, "key"), "texts-with-repeats")

    windows = _windows(texts, window, lengths[-1])
    start = F.struct("doc_id", "key", "start")
    firsts = windows.groupBy("code").agg(F.min(start).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(firsts.select("code", "first"), "code").where(start > F.col("first"))
    covered = later.groupBy("key").agg(F.collect_list("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                starts = starts.values.to_numpy()
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                kept = b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])
                rows.append((int((np.cumsum(edges[:-1]) > 0).sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = zip(*rows) if rows else [[]] * 3
            kinds = [pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                names=["key", "removed", "kept_digest", "kept_text"],
            )

    changed = texts.select("key", "text").join(covered, "key")
    changed = changed.mapInArrow(cut, "key bigint, removed bigint, kept_digest string, kept_text string")
    nothing = copies.select(
        "key", F.lit(None).cast("bigint").alias("removed"), F.sha2(F.lit(""), 256).alias("kept_digest"), F.lit("").alias("kept_text")
    )
    found = read.select("key", "doc_id", "n_words", "digest").join(changed.unionByName(nothing), "key", "left")
    return found.select(
        "doc_id",
        "n_words",
        F.when(F.col("kept_digest").isNull(), 0).otherwise(F.coalesce("removed", "n_words")).cast("bigint").alias("n_removed"),
        F.coalesce("kept_digest", "digest").alias("kept_sha256"),
        "kept_text",
    )
