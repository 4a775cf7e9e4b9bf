"""Spelling variants against a brute-force search through all deletions."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from reelpulse.llm import spellings
from reelpulse.sources.tables import read_table
from tests.llm.rows import DOCS, no_documents, odd_documents


def expected_variants(docs) -> list[tuple]:
    counts = Counter()
    for r in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{r['doc_id']}:{run}".encode())
            if h % 31 == 0 and r["doc_id"] is not None:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    without, near = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            without[w[:i], w[i + 1 :]].add(w)
    for (start, end), group in without.items():
        for a in group | ({start + end} & words.keys()):
            near[a] |= group - {a} if a in group else group
        if start + end in words:
            for a in group:
                near[a].add(start + end)
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w, ""), root(w), n, len(near[w]), words.get(form.get(w), 0)) for w, n in words.items())


def found_variants(spark, docs, trie_words=spellings.TRIE_WORDS) -> list[tuple]:
    found = spellings.group_spellings(spark, docs, trie_words).collect()
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in found)


@pytest.mark.parametrize("trie_words", [500, 1 << 16])
def test_variants_equal_a_search_through_all_deletions(spark, odd_dir, trie_words):
    docs = read_table(spark, odd_dir, "documents")
    assert found_variants(spark, docs, trie_words) == expected_variants(docs.collect())


def test_chains_ties_and_long_words(spark):
    """Words are made up: a chain of ever more frequent forms, equally frequent forms, and words of 39 to 90 letters."""
    rng = random.Random(5)
    words = ["abcdefg"] * 2 + ["abcdefgh"] * 30 + ["abcdefghi"] * 400 + ["xyzzyxa", "xyzzyxa"] + ["xyzzyxb", "xyzzyxc"] * 40
    for length in (39, 40, 41, 90):
        long = "".join(rng.choice("aeést") for _ in range(length))
        words += [long] * 30 + [long[:20] + "q" + long[21:]] * 2 + [long[:-1]] * 2 + [long + "z"] * 2
    docs = spark.createDataFrame([(i, " ".join(words[i::7]), "en", "k", 1) for i in range(7)], DOCS)
    found = found_variants(spark, docs)
    assert found == expected_variants(docs.collect())
    assert any(root not in (word, form) for word, form, root, *_ in found if form)


def test_odd_documents(spark):
    docs = odd_documents(spark)
    assert found_variants(spark, docs) == expected_variants(docs.collect())
    assert spellings.group_spellings(spark, no_documents(spark)).count() == 0


def test_one_edit_apart():
    pairs = [(b"word", b"ward"), (b"word", b"words"), (b"word", b"sword"), (b"wword", b"word"), (b"", b"a")]
    assert all(spellings.one_edit_apart(a, b) and spellings.one_edit_apart(b, a) for a, b in pairs)
    assert not any(spellings.one_edit_apart(a, b) for a, b in [(b"word", b"word"), (b"word", b"wrod"), (b"ab", b"abcd")])
