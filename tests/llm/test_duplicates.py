"""Lines, passages, near-copies and leaks against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from reelpulse.llm import decontaminate, linededup, nearcopies, repeats
from reelpulse.llm.groups import components, spanning_links
from tests.llm.rows import no_documents, odd_documents, related_texts


def _within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :]


def test_lines_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    starts = ["abcde fghij klmno pqrst", "a" * 24, "the quick brown fox jumps over it", "é" * 25, "short", "", " \t"]
    docs = []
    for i in range(120):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = rng.choice(starts)
            for _ in range(rng.choice([0, 0, 1, 1, 2]) if line.strip() else 0):
                at, char = rng.randrange(len(line)), rng.choice("abz é")
                line = line[:at] + rng.choice([char + line[at + 1 :], line[at + 1 :], char + line[at:]])
            lines.append(line)
        docs.append((i, "\n".join(lines)))
    seen, expected = [], {}
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            if line.strip():
                near = [other for other in seen if min(len(line), len(other)) >= linededup.MIN_CHARS]
                repeated = line in seen or any(_within_one_edit(line, other) for other in near)
                seen.append(line)
                if repeated:
                    continue
            kept.append(line)
        expected[i] = "\n".join(kept)
    found = linededup.without_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["text"] for r in found.select("row.*").collect()} == expected


def test_lines_of_odd_documents(spark):
    docs = odd_documents(spark)
    found = linededup.without_repeated_lines(docs)
    rows = found.select("row.*").collect()
    assert found.select("row.*").columns == docs.columns and len(rows) == docs.count()
    assert [r["text"] for r in rows if r["doc_id"] == 1] == [None]
    assert [r["text"] for r in rows if r["doc_id"] == 5] == ["one", "one"]
    assert linededup.without_repeated_lines(no_documents(spark)).count() == 0


def _passages_by_hand(docs, window):
    seen, expected = set(), {}
    for doc_id, text in docs:
        words = text.encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            passage = tuple(words[at : at + window])
            if passage in seen:
                gone[at : at + window] = [True] * window
            seen.add(passage)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return expected


def test_passages_match_a_scan_in_order(spark):
    texts = [*related_texts(80), "again " * 50, " ".join(map(str, range(40))), " ".join(map(str, range(40)))]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    for window in (20, 40):
        found = repeats.remove_repeats(spark, frame, window).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == _passages_by_hand(docs, window)


def test_passages_of_odd_documents(spark):
    found = repeats.remove_repeats(spark, odd_documents(spark)).collect()
    assert len(found) == 10
    assert [(r["n_words"], r["n_removed"]) for r in found if r["doc_id"] == 1] == [(0, 0)]
    assert sorted(r["n_removed"] for r in found if r["doc_id"] == 6) == [0, 30_000]
    assert repeats.remove_repeats(spark, no_documents(spark)).count() == 0


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    docs = list(enumerate([*related_texts(120, seed=8), "", "one", "ONE", "one two", "One  Two"]))
    sets = {i: set(nearcopies.shingle_set(text).tolist()) for i, text in docs}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]))[::-1]
                component = {i: new if c == old else c for i, c in component.items()}
    found = nearcopies.near_copies(spark, spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == component
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)
    assert len(set(component.values())) < len(component) - 20


def test_near_copies_in_odd_documents(spark):
    docs = odd_documents(spark)
    kept = nearcopies.without_near_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7]
    assert nearcopies.near_copies(spark, no_documents(spark)).count() == 0


def test_estimate_follows_the_true_similarity():
    multipliers = nearcopies._multipliers()
    codes = nearcopies.mix(np.arange(1, 1001, dtype=np.uint64))
    bits = [nearcopies.packed_bits(nearcopies.minima(c, multipliers)) for c in (codes[:900], codes[100:], codes[:100])]
    near, far = nearcopies.estimated_similarity(bits[0], np.stack(bits[1:]))
    assert abs(near - 0.8) < 0.12 and abs(far - 1 / 9) < 0.15
    assert nearcopies.estimate_cut(0.8) < 0.7


def test_components_of_a_long_chain(spark):
    order = list(range(1, 60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components(spark, links).collect()}
    assert found == {n: 1 for n in order} | {100: 100, 101: 100}


def test_spanning_links_connect_near_members_once():
    links = spanning_links(6, lambda i: np.array([(i + j) % 2 == 0 for j in range(i + 1, 6)]))
    assert len(links) == 4 and all((a + b) % 2 == 0 for a, b in links)


def test_leaks_match_full_containment(spark):
    rng = random.Random(5)
    words = [f"v{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 120)))) for i in range(40)]
    docs = []
    for i in range(60):
        item = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 1, 3, 6])):
            item[rng.randrange(len(item))] = "changed"
        docs.append((i, " ".join([*rng.choices(words, k=300), *item, *rng.choices(words, k=50)]).upper()))
    expected = set()
    for doc_id, text in docs:
        whole = set(decontaminate.shingles(text).tolist())
        for item_id, item in items:
            own = set(decontaminate.shingles(item).tolist())
            if own and len(own & whole) >= 0.8 * len(own):
                expected.add((doc_id, item_id))
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame([*items, (None, "x " * 9), (99, None)], "item_id bigint, text string")
    for block_items in (1000, 9):
        found = decontaminate.find_leaks(spark, docs, items, block_items=block_items).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
        clean = decontaminate.without_leaks(spark, docs, items, block_items=block_items)
        assert {r["doc_id"] for r in clean.collect()} == set(range(60)) - {d for d, _ in expected}
    assert decontaminate.find_leaks(spark, odd_documents(spark), items.limit(0)).count() == 0
    assert decontaminate.without_leaks(spark, odd_documents(spark), items).count() == 10


def test_short_items_and_scripts_without_spaces(spark):
    """Questions of few words are found where they stand; single short words only as a whole document."""
    items = spark.createDataFrame(
        [(1, "Who wrote Hamlet?"), (2, "日本の首都はどこですか"), (3, "Paris"), (4, "日本の首都と言語")], "item_id bigint, text string"
    )
    texts = ["Well: who wrote   HAMLET, then?", "質問。日本の首都はどこですか？答え", "She wrote Hamlet", "in Paris", "paris.", None, "!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(spark, docs, items).collect()}
    assert found == {(0, 1), (1, 2), (4, 3)}
    assert {r["doc_id"] for r in decontaminate.without_leaks(spark, docs, items).collect()} == {2, 3, 5, 6}
