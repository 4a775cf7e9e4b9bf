"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long.  The next
byte is coded in the longest context that has seen it; every shorter step
costs an escape.  Statistics are frozen after training, so a text's code
length in each language is a sum of fixed costs, and the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 3
TRAINING_DOCUMENTS = 3000
MAX_CONTEXTS = 1 << 15
UNDETERMINED = "und"

# Letters, and other numerals such as fractions, which ``isalpha`` tells apart.
_LETTER = re.compile(r"[^\W\d_]")
# Only letters tell languages apart: all other ASCII bytes count as a space.
_FOLDED = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_CHUNK = 1 << 18


def _grams(text: str) -> np.ndarray:
    """Each byte with the three before it, as one 32-bit number."""
    data = np.frombuffer(b" " * ORDER + text.lower().encode().translate(_FOLDED), dtype=np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over the texts of ``docs``, added up in each task first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0), batch.column(1)):
                by_lang.setdefault(lang.as_py(), []).append(_grams(text.as_py()))
            for lang, found in by_lang.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    rows = docs.select("lang", "text").mapInArrow(counted, "lang string, gram bigint, n bigint")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Frozen code lengths, in bits, of every byte in every context and language."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], max_contexts: int = MAX_CONTEXTS):
        """``counts``: for each language its grams and how often each occurs."""
        self.languages = sorted(counts)
        grams = [counts[lang][0].astype(np.int64) for lang in self.languages]
        numbers = [counts[lang][1].astype(np.float64) for lang in self.languages]
        grams, numbers = grams or [np.zeros(0, np.int64)], numbers or [np.zeros(0)]
        seen = np.unique(np.concatenate(grams) & 255)
        symbols = np.full(256, len(seen), dtype=np.int64)  # the last symbol stands for bytes never seen
        symbols[seen] = np.arange(len(seen))
        size = self.size = len(seen) + 1
        self.to_symbols = bytes(symbols[list(_FOLDED)].astype(np.uint8))
        self.start = int(symbols[32])

        rows = np.full((1, size, len(self.languages)), 1 / 256)  # below all contexts, every byte is as likely
        places = np.zeros(1, dtype=np.int64)  # each context's row, at first that of the context one byte shorter
        for order in range(ORDER + 1):
            places = places[np.arange(size**order) % size ** max(0, order - 1)]
            contexts = [self._context(g, symbols, order) for g in grams]
            seen_often = np.bincount(np.concatenate(contexts), np.concatenate(numbers), minlength=size**order)
            # Every language has the same say in which contexts are kept, however much text it has.
            shares = np.concatenate([n / max(1, n.sum()) for n in numbers])
            say = np.bincount(np.concatenate(contexts), shares, minlength=size**order)
            kept = np.sort(np.argsort(-say, kind="stable")[:max_contexts])
            kept = kept[seen_often[kept] > 1]
            own = np.full(size**order, -1, dtype=np.int64)
            own[kept] = np.arange(len(kept))
            likely = rows[places[kept]]
            for i, g, n, context in zip(range(len(self.languages)), grams, numbers, contexts):
                inside = own[context] >= 0
                times = np.zeros((len(kept), size))
                np.add.at(times, (own[context[inside]], symbols[g[inside] & 255]), n[inside])
                total, distinct = times.sum(1, keepdims=True), (times > 0).sum(1, keepdims=True)
                whole = np.maximum(total + distinct, 1)
                escape = np.where(total > 0, distinct / whole, 1.0)
                likely[:, :, i] = np.where(times > 0, times / whole, escape * likely[:, :, i])
            places[kept] = len(rows) + np.arange(len(kept))
            rows = np.concatenate([rows, likely])
        self.places = places.astype(np.int32)
        self.bits = -np.log2(rows).astype(np.float32).reshape(len(rows) * size, len(self.languages))

    def _context(self, grams: np.ndarray, symbols: np.ndarray, order: int) -> np.ndarray:
        """The last ``order`` bytes before a gram's own, as one number; the nearest is its lowest digit."""
        code = np.zeros(len(grams), dtype=np.int64)
        for back in range(order, 0, -1):
            code = code * self.size + symbols[grams >> 8 * back & 255]
        return code

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the text takes in each language."""
        data = np.frombuffer(text.lower().encode().translate(self.to_symbols), dtype=np.uint8)
        data = np.concatenate([np.full(ORDER, self.start, np.uint8), data])
        total = np.zeros(len(self.languages))
        for at in range(ORDER, len(data), _CHUNK):
            part = data[at - ORDER : at + _CHUNK].astype(np.int32)
            context = (part[:-3] * self.size + part[1:-2]) * self.size + part[2:-1]
            total += self.bits[self.places[context] * self.size + part[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code, and its share of the likelihood.

        A text without a letter, or a null, is undetermined with score 0.
        """
        if not text or not self.languages or not any(c.group().isalpha() for c in _LETTER.finditer(text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def train(docs: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Context trees from the texts and ``lang`` of ``docs``.

    About ``documents_per_language`` of each language are used, chosen by a
    hash of text and id.  Rows without a language or text are left out.
    """
    labelled = docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    numbers = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if numbers:
        shares = F.create_map(*[F.lit(x) for lang, n in numbers.items() for x in (lang, documents_per_language / n)])
        drawn = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20)) / (1 << 20)
        labelled = labelled.where(drawn < shares[F.col("lang")])
    found = count_grams(labelled).toPandas()  # bounded by the texts drawn
    counts = {lang: (part["gram"].to_numpy(), part["n"].to_numpy()) for lang, part in found.groupby("lang")}
    return ContextTrees(counts)


def identified(spark: SparkSession, trees: ContextTrees):
    """A column function: struct of lang_pred and score for a text column."""
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [shared.value.predict(text.as_py()) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["lang_pred", "score"],
            )

    return identify


def is_held_out(doc_id: str = "doc_id"):
    """One fifth of the ids, kept apart from training; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_languages(spark: SparkSession, docs: DataFrame, trees: ContextTrees | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row of ``docs``.

    Without ``trees``, they are learned from the rows that are not held out.
    If there is nothing to learn from, every text is undetermined.
    """
    trees = trees or train(docs.where(~is_held_out()))
    identify = identified(spark, trees)
    found = docs.select("doc_id", is_held_out().alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")
