"""Group spelling variants: words one edit apart, and the frequent word that each rare one stands for.

A word is described by how many letters it has of each of 16 letter groups.
One edit takes away at most one letter and adds at most one, so near words
have counts with a surplus and a deficit of at most one each.  Words are
arranged in a trie by successive counts.  A depth-first search carries all
words that are looked up along the branches they can still reach, and
compares spellings only where the budget lasts to the end.

The first levels of the trie are dealt out to tasks: a task holds the words
under some nodes, and words are sent to every task whose nodes they can reach.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.groups import stored

SHORTEST = 7
FEWEST = 2
# A word stands for a near one that is so many times as frequent.
TIMES = 10
# One in so many words of a document loses a letter.
DAMAGED = 31

# Letters of successive groups; all other letters (with accents) form the last one.
LETTER_GROUPS = ("e", "n", "t", "i", "a", "r", "s", "o", "h", "l", "d", "u", "c", "gmp", "bfjkqvwxyz")
_GROUPS = len(LETTER_GROUPS) + 1
_GROUP_OF = np.full(256, _GROUPS - 1, dtype=np.int64)
for _number, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[list(_letters.encode())] = _number

_RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}")
# Different words one task counts before it passes the counts on.
_COUNTED = 1 << 18
# Words of one trie; more of them get more tries.
TRIE_WORDS = 1 << 16
# Pairs of counts that are compared at once instead of walking on.
_FEW_PAIRS = 1 << 13
# Spellings up to this length are compared in arrays.
_WIDTH = 40


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, for words of 7 letters or more that occur twice.

    A word is a run of letters with A-Z in lower case.  By a checksum of
    document and word, one in 31 loses a letter, as if misspelt there.  Words
    of documents without an id stay as they are.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                # Bytes are lower-cased in A-Z only.
                found = Counter(_RUN.findall((text.as_py() or "").encode().lower().decode()))
                prefix = None if doc_id.as_py() is None else zlib.crc32(f"{doc_id}:".encode())
                for run, n in found.items():
                    if prefix is not None:
                        code = zlib.crc32(run.encode(), prefix)
                        if code % DAMAGED == 0:
                            at = code % len(run)
                            run = run[:at] + run[at + 1 :]
                            if len(run) < SHORTEST:
                                continue
                    total[run] += n
                if len(total) > _COUNTED:
                    yield rows()
                    total.clear()
        yield rows()

    counts = docs.select("doc_id", "text").mapInArrow(counted, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How many letters each word has of each group; counts beyond 100 are 100, which brings no two further apart."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    places = np.repeat(np.arange(len(words)) * _GROUPS, lengths) + _GROUP_OF[np.frombuffer(b"".join(words), dtype=np.uint8)]
    return np.minimum(np.bincount(places, minlength=len(words) * _GROUPS), 100).reshape(-1, _GROUPS).astype(np.int8)


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one letter inserted, deleted or replaced makes ``b`` of ``a``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


class CountTrie:
    """Words in the order of their letter counts; a node is a range of them."""

    def __init__(self, words: list[bytes]):
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts, self.order, self.words = counts[order], order, words
        self.spelt = _spelt(words)
        self.lengths = np.array([len(w) for w in words])

    def reachable(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (looked-up word, word of the trie) with a surplus and a deficit of at most one."""
        none = np.zeros(len(counts), dtype=np.int8)
        nodes = [(0, len(self.order), 0, np.arange(len(counts)), none, none)]
        while nodes:
            start, end, level, asked, surplus, deficit = nodes.pop()
            if level == _GROUPS or (end - start) * len(asked) <= _FEW_PAIRS:
                step = max(1, _FEW_PAIRS // (end - start))
                for at in range(0, len(asked), step):
                    some = slice(at, at + step)
                    change = self.counts[None, start:end, level:] - counts[asked[some], None, level:]
                    more = np.maximum(change, 0).sum(2) + surplus[some, None]
                    less = more - surplus[some, None] - change.sum(2) + deficit[some, None]
                    i, j = np.nonzero((more <= 1) & (less <= 1))
                    yield asked[some][i], self.order[start + j]
                continue
            here, own = self.counts[start:end, level], counts[asked, level]
            edges = [0, *(np.flatnonzero(here[1:] != here[:-1]) + 1).tolist(), end - start]
            for a, b in zip(edges, edges[1:]):
                change = here[a] - own
                more, less = surplus + (change == 1), deficit + (change == -1)
                on = np.flatnonzero((np.abs(change) <= 1) & (more <= 1) & (less <= 1))
                if len(on):
                    nodes.append((start + a, start + b, level + 1, asked[on], more[on], less[on]))

    def near(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (looked-up word, word of the trie) that are one edit apart."""
        spelt, lengths = _spelt(words), np.array([len(w) for w in words])
        held, size = [], 0
        for pair in chain(self.reachable(letter_counts(words)), [None]):
            if pair is not None:
                held.append(pair)
                size += len(pair[0])
            if held and (pair is None or size > 1 << 18):
                i, j = (np.concatenate(side) for side in zip(*held))
                held, size = [], 0
                close = _one_edit(spelt[i], self.spelt[j], lengths[i], self.lengths[j])
                long = np.flatnonzero(np.maximum(lengths[i], self.lengths[j]) > _WIDTH)
                close[long] = [one_edit_apart(words[a], self.words[b]) for a, b in zip(i[long], j[long])]
                yield i[close], j[close]


def _spelt(words: list[bytes]) -> np.ndarray:
    """Spellings as rows of bytes, cut or filled up with zeros to one length."""
    return np.array(words, dtype=f"S{_WIDTH + 1}").view(np.uint8).reshape(len(words), -1)


def _one_edit(a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> np.ndarray:
    """``one_edit_apart`` for rows of spellings."""
    differ = a != b
    close = (a_lengths == b_lengths) & (differ.sum(1) == 1)
    for short, long, rows in ((a, b, a_lengths + 1 == b_lengths), (b, a, b_lengths + 1 == a_lengths)):
        at = np.flatnonzero(rows)
        # Up to the first difference the words are equal, from there on shifted by one.
        first = differ[at].argmax(1)
        shifted = short[at, :-1] != long[at, 1:]
        last = shifted.shape[1] - shifted[:, ::-1].argmax(1)
        close[at] = ~shifted.any(1) | (last <= first)
    return close


def _leading_counts(levels: int) -> list[Column]:
    """The counts of the first letter groups, as columns."""
    others = [F.translate("word", letters, "") for letters in LETTER_GROUPS[:levels]]
    return [(F.length("word") - F.length(other)).cast("int") for other in others]


def _trie_number(counts: list[Column], tries: int) -> Column:
    return F.pmod(F.xxhash64(*counts), F.lit(tries)).cast("int")


def _reachable_tries(levels: int, tries: int) -> Column:
    """The tries under all first counts that a word's near words can have."""
    changes = [{}]
    changes += [{up: 1} for up in range(levels)] + [{down: -1} for down in range(levels)]
    changes += [{up: 1, down: -1} for up in range(levels) for down in range(levels) if up != down]
    counts = _leading_counts(levels)
    found = [_trie_number([c + change.get(i, 0) for i, c in enumerate(counts)], tries) for change in changes]
    return F.explode(F.array_distinct(F.array(*found)))


def near_words(words: DataFrame, trie_words: int = TRIE_WORDS) -> DataFrame:
    """(word, n_near, form, form_n) for every word with near words: how many, and the most frequent.

    ``words`` is a stored table of different words.  Of equally frequent near
    words the first in code-point order counts.
    """
    tries, levels = max(1, ceil(words.count() / trie_words)), 2
    # Walk down until no node of the last level holds more than a trie should.
    while tries > 1 and levels < len(LETTER_GROUPS):
        largest = words.groupBy(*_leading_counts(levels)).count().agg(F.max("count")).first()[0]
        if largest <= trie_words:
            break
        levels += 1

    def searched(held: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["word", "n_near", "form", "form_n"]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        if not held.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in kinds], names=names)
        # The most frequent word comes first, the first spelling of equals.
        held = held.sort_by([("n", "descending"), ("word", "ascending")])
        trie = CountTrie([w.encode("latin-1") for w in held["word"].to_pylist()])
        near, best = np.zeros(asked.num_rows, dtype=np.int64), np.full(asked.num_rows, held.num_rows)
        for i, j in trie.near([w.encode("latin-1") for w in asked["word"].to_pylist()]):
            np.add.at(near, i, 1)
            np.minimum.at(best, i, j)
        hit = np.flatnonzero(near)
        forms = held.take(best[hit])
        return pa.table([asked["word"].take(hit), pa.array(near[hit]), forms["word"], forms["n"]], names=names)

    homes = words.select(_trie_number(_leading_counts(levels), tries).alias("trie"), "word", "n")
    asked = words.select(_reachable_tries(levels, tries).alias("trie"), "word")
    found = homes.groupBy("trie").cogroup(asked.groupBy("trie"))
    found = found.applyInArrow(searched, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for a stored table (word, form): the last word on the way from form to form.

    Frequencies grow tenfold with each step, so there are few.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    ahead = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    while True:
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        roots = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            return roots


def group_spellings(spark: SparkSession, docs: DataFrame, trie_words: int = TRIE_WORDS) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the texts (see ``count_words``).

    ``form`` is the most frequent near word if it is at least ten times as
    frequent, ``root`` where forms lead in the end, or the word itself.
    Null and empty texts have no words; repeated rows count each.
    """
    words = stored(count_words(docs), "words")
    near = near_words(words, trie_words)
    known = words.join(near, "word", "left")
    stands = F.col("form_n") >= TIMES * F.col("n")
    known = stored(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(stands, F.col("form")).alias("form"), F.when(stands, F.col("form_n")).alias("form_n"),
        ),
        "spellings",
    )
    roots = follow_forms(known.where("form is not null").select("word", "form"))
    found = known.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
