"""Find benchmark items inside documents by MinHash containment.

Items and documents become sets of five-word shingles over lower-case words
of letters and digits; in scripts without spaces each character is a word.
An item of fewer words counts as one shingle, its whole word sequence.  Items
of five words or more are partitioned by set size.  Each partition
has its own signature length and number of hits that a document needs, set
so that an item contained to the threshold is missed with a probability of
at most one in a million (never, if the signature is the whole set).
Whatever gets enough hits is checked on the full shingle sets.

The benchmark is the query set: blocks of bounded size go to every task, and
the documents are read once for each block, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.llm.wordcodes import run_codes, word_codes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SIGNATURE = 24
BLOCK_ITEMS = 50_000
MISS_PROBABILITY = 1e-6

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_FILTER_BITS = 24


# Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
# Shorter sequences of fewer than five words are common phrases: they only count as a whole document.
SHORT_BYTES = 12


def words_of(text: str | None) -> np.ndarray:
    """The code of each word of a text, in order."""
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return word_codes(text.encode().translate(_TO_WORDS))


def shingles(text: str | None) -> np.ndarray:
    """The codes of all shingles of a text, in order, repeats included."""
    return run_codes(words_of(text), SHINGLE_WORDS)


def needed_hits(signature: int, threshold: float) -> int:
    """Hits that a contained item reaches but for MISS_PROBABILITY."""
    below = 0.0
    for hits in range(signature + 1):
        below += comb(signature, hits) * threshold**hits * (1 - threshold) ** (signature - hits)
        if below > MISS_PROBABILITY:
            return max(1, hits)
    return signature


class ItemIndex:
    """Signatures and full shingle sets of one block of items."""

    def __init__(self, items: list[tuple[int, str]], threshold: float = THRESHOLD):
        self.threshold = threshold
        self.ids, self.sets, needed, codes, owners = [], [], [], [], []
        partitions: dict[int, tuple[int, int]] = {}
        # Items of fewer words than a shingle, by number of words and code; some only match a whole document.
        self.short: dict[int, dict[int, list[int]]] = {}
        self.phrases: dict[int, dict[int, list[int]]] = {}
        for item_id, text in items:
            words = words_of(text)
            if 0 < len(words) < SHINGLE_WORDS:
                told = len(b"".join(text.encode().translate(_TO_WORDS).split())) >= SHORT_BYTES
                of_length = (self.short if told else self.phrases).setdefault(len(words), {})
                of_length.setdefault(int(run_codes(words, len(words))[0]), []).append(item_id)
                continue
            full = np.unique(run_codes(words, SHINGLE_WORDS))
            if not len(full):
                continue
            if len(full) <= SIGNATURE:
                size, hits = len(full), ceil(threshold * len(full) - 1e-9)
            else:  # one partition for each doubling of the size
                part = len(full).bit_length()
                if part not in partitions:
                    length = SIGNATURE + 4 * (part - SIGNATURE.bit_length())
                    partitions[part] = length, needed_hits(length, threshold)
                size, hits = partitions[part]
            codes.append(full[:size])  # codes are mixed hashes, so the smallest ones are the minima
            owners.append(np.full(len(codes[-1]), len(self.ids)))
            self.ids.append(item_id)
            self.sets.append(full)
            needed.append(hits)
        codes = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(codes, kind="stable")
        self.codes, self.needed = codes[order], np.array(needed, dtype=np.int64)
        self.owners = np.concatenate([np.zeros(0, np.int64), *owners])[order]

    def filter_table(self) -> np.ndarray:
        """Whether some signature code has these low bits."""
        table = np.zeros(1 << _FILTER_BITS, dtype=bool)
        table[self.codes & np.uint64((1 << _FILTER_BITS) - 1)] = True
        return table

    def search(self, text: str | None, table: np.ndarray) -> list[tuple[int, int, int]]:
        """(item_id, shared shingles, all of the item's shingles) for each item in the text."""
        words = words_of(text)
        return self._search_short(words) + self._search_sets(run_codes(words, SHINGLE_WORDS), table)

    def _search_short(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        found = set()
        for length, items in self.short.items():
            runs = run_codes(words, length)
            for code in np.intersect1d(runs, np.array(list(items), dtype=np.uint64)).tolist():
                found.update(items[code])
        if len(words) in self.phrases:
            found.update(self.phrases[len(words)].get(int(run_codes(words, len(words))[0]), []))
        return [(item_id, 1, 1) for item_id in sorted(found)]

    def _search_sets(self, found: np.ndarray, table: np.ndarray) -> list[tuple[int, int, int]]:
        hits = np.unique(found[table[found & np.uint64((1 << _FILTER_BITS) - 1)]])
        first, last = np.searchsorted(self.codes, hits), np.searchsorted(self.codes, hits, side="right")
        hit_items = [self.owners[a:b] for a, b in zip(first, last) if a < b]
        if not hit_items:
            return []
        items, counts = np.unique(np.concatenate(hit_items), return_counts=True)
        items = items[counts >= self.needed[items]]
        if not len(items):
            return []
        found = np.unique(found)
        leaks = []
        for i in items:
            full = self.sets[i]
            at = np.minimum(np.searchsorted(found, full), len(found) - 1)
            shared = int((found[at] == full).sum())
            if shared >= self.threshold * len(full) - 1e-9:
                leaks.append((self.ids[i], shared, len(full)))
        return leaks


def _blocks(items: DataFrame, block_items: int) -> Iterator[list[tuple[int, str]]]:
    """The items with an id and a text, in blocks of about ``block_items``."""
    usable = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    usable = usable.dropna().distinct()
    n_blocks = max(1, ceil(usable.count() / block_items))
    for block in range(n_blocks):
        part = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        yield [(r["item_id"], r["text"]) for r in part.collect()]


def find_leaks(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Pairs (doc_id, item_id) with the item's share of shingles in the document.

    Returns doc_id, item_id, n_shared, n_shingles and containment, which is
    at least ``threshold``.  An item of fewer than five words is found where
    its words stand in a row; if it has fewer than 12 letters and digits too,
    only in documents that consist of it.  Null texts, texts without words and
    items without an id match nothing.  Repeated items count once; repeated
    document rows are reported each.
    """
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("item_id", T.LongType())])
    schema = schema.add("n_shared", T.LongType()).add("n_shingles", T.LongType())

    def pairs_with(block: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemIndex(block, threshold))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value.filter_table()
            for batch in batches:
                found = [
                    (row, *leak) for row, text in enumerate(batch.column(1)) for leak in shared.value.search(text.as_py(), table)
                ]
                rows, *leaks = zip(*found) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in leaks)],
                    names=["doc_id", "item_id", "n_shared", "n_shingles"],
                )

        return docs.mapInArrow(search, schema)

    parts = [pairs_with(block) for block in _blocks(items, block_items)]
    pairs = parts[0]
    for part in parts[1:]:
        pairs = pairs.unionByName(part)
    return pairs.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def without_leaks(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    for block in _blocks(items, block_items):
        docs = docs.where(_clean(spark.sparkContext.broadcast(ItemIndex(block, threshold)))("text"))
    return docs


def _clean(shared: Broadcast):
    """A column function: whether a text contains no item of the index."""

    @F.arrow_udf("boolean")
    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value.filter_table()
        for batch in texts:
            yield pa.array([not shared.value.search(text.as_py(), table) for text in batch], pa.bool_())

    return clean
