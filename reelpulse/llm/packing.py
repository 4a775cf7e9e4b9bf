"""Pack tokenized documents into fixed-length training sequences.

Planning looks at how many pieces there are of each length, never at single
documents: best-fit decreasing runs on the counts and yields a small plan of
slots.  Each piece then takes the slot that its rank among the pieces of its
length names.  The plan's size depends on the sequence length alone.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reelpulse.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = np.zeros(1, dtype="<u4").tobytes()

# Tokenizers that lower-case, split with this pattern and drop white space can be asked word by word.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
# Latin text without white space, control or compatibility characters: lower-casing it and
# cutting it with this pattern gives what such a tokenizer's own normalizer and splitter give.
_LATIN = re.compile(r"[!-~À-ɏ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
# Byte-level vocabularies spell printable bytes as themselves and the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_MEMO_WORDS = 800_000


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of single words, as little-endian 32-bit bytes.

    For tokenizers that drop white space and never join across it (see
    ``works_by_word``), so that a text's ids are those of its words in turn.
    The memo is emptied when full.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text.isascii():
            ids = self._part(text.lower())
        elif _LATIN.fullmatch(text) and "<|" not in text:
            ids = b"".join([self._part(part) for part in _PARTS.findall(text.lower())])
        else:
            ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= _MEMO_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(_SPELLING)
            ids = _packed([token.id for token in self.model.tokenize(spelled)])
            if len(self.parts) >= _MEMO_WORDS:
                self.parts.clear()
            self.parts[part] = ids
        return ids


def works_by_word(tokenizer: Tokenizer) -> bool:
    """Whether ``WordIds`` gives the tokenizer's own ids, by the settings in its file."""
    settings = json.loads(tokenizer.to_str())
    normalizers = (settings["normalizer"] or {}).get("normalizers", [])
    splitters = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [n["type"] for n in normalizers] != _NORMALIZERS or [s["type"] for s in splitters] != ["Split", "ByteLevel"]:
        return False
    split, spelling = splitters
    by_pattern = split["pattern"].get("Regex") == _SPLIT and split["behavior"] == "Removed" and split["invert"]
    marked = all(token["content"].startswith("<|") for token in settings["added_tokens"])
    return by_pattern and marked and not spelling["add_prefix_space"] and not spelling["use_regex"]


def text_ids(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit numbers, for any tokenizer."""
    if works_by_word(tokenizer):
        words = WordIds(tokenizer)
        return lambda text: b"".join(map(words.__getitem__, text.encode().split()))
    return lambda text: _packed(tokenizer.encode(text, add_special_tokens=False).ids)


def _cut(ids: bytes, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, checksum) of each piece of at most ``longest`` tokens."""
    return [
        (at // 4, len(piece := ids[at : at + 4 * longest]) // 4, zlib.crc32(piece))
        for at in range(0, len(ids), 4 * longest)
    ]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    A document is its tokens and one end-of-document token (id 0); a null or
    empty text is that token alone.  Only documents longer than a sequence
    are cut.  Every row of ``docs`` counts, repeated ids included.
    """

    docs = docs.select("doc_id", "text")
    # Tasks get the tokenizer itself, so its file need not lie on every machine.
    settings = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path).to_str())

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = text_ids(Tokenizer.from_str(settings.value))
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = ids_of(text.as_py() or "") + END_OF_DOCUMENT
                for piece, found in enumerate(_cut(ids, sequence_length)):
                    rows.append(row)
                    pieces.append((piece, *found))
            columns = zip(*pieces) if pieces else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = T.StructType([docs.schema["doc_id"]])
    for name in ("piece", "start", "length", "ids_crc32"):
        schema = schema.add(name, T.LongType())
    return docs.mapInArrow(pieces_of, schema)


def best_fit_plan(counts: dict[int, int], sequence_length: int = SEQUENCE_LENGTH) -> list[tuple[int, ...]]:
    """Best-fit decreasing over a length histogram.

    Each entry (length, first_rank, end_rank, first_sequence, per_sequence,
    offset) gives the pieces of one length with ranks in [first_rank,
    end_rank) their places: ``per_sequence`` of them side by side from
    ``offset`` in each of the consecutive sequences from ``first_sequence``.
    """
    plan: list[tuple[int, ...]] = []
    free: list[int] = []  # distinct amounts of free room, ascending
    ranges: dict[int, list[tuple[int, int]]] = {}  # free room -> ranges of sequences that have it
    opened = 0

    def put_back(room: int, first: int, end: int) -> None:
        if room and first < end:
            if room not in ranges:
                ranges[room] = []
                insort(free, room)
            ranges[room].append((first, end))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                first, end = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], free[at]
            else:
                room, first = sequence_length, opened
                end = opened = opened + -(-(total - rank) // (room // length))
            each = min(room // length, total - rank)
            used = min(end - first, (total - rank) // each)
            plan.append((length, rank, rank + used * each, first, each, sequence_length - room))
            rank += used * each
            put_back(room - each * length, first, first + used)
            if room == sequence_length and first + used < end:  # the last new sequence holds fewer
                left = total - rank
                plan.append((length, rank, total, first + used, left, 0))
                put_back(room - left * length, first + used, end)
                rank = total
            else:
                put_back(room, first + used, end)
    return plan


def pack(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Give each piece of each document a place in a training sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Sequences are filled without gaps from offset 0.  An empty table gives an
    empty result; a null doc_id is kept as it is.  ``tokenizer_path`` is a
    tokenizer file; by default the word vocabulary in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    table = scratch_path(spark, "token-pieces")
    tokenized_pieces(docs, path, sequence_length).write.parquet(table)
    pieces = spark.read.parquet(table)

    # A common length is ranked in several tasks: within each share, then shifted by the shares before it.
    shares = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("share", F.pmod(F.hash("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    by_share = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shifts = by_share.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32", "start")
    ranked = (
        pieces.withColumn("place", F.row_number().over(within) - 1)
        .join(shifts, ["length", "share"])
        .withColumn("rank", F.col("place") + F.col("shift"))
    )

    histogram = pieces.groupBy("length").count().collect()  # at most sequence_length rows
    plan = spark.createDataFrame(
        best_fit_plan({r["length"]: r["count"] for r in histogram}, sequence_length),
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, room_from bigint",
    )
    nth = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(
            F.broadcast(plan),  # grows with the number of lengths, not with the documents
            (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1),
        )
        .select(
            "doc_id",
            F.col("piece").cast("int").alias("piece"),
            "start",
            ranked["length"],
            "ids_crc32",
            (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("bigint").alias("sequence_id"),
            (F.col("room_from") + F.pmod(nth, F.col("each")) * ranked["length"]).cast("bigint").alias("offset"),
        )
    )
