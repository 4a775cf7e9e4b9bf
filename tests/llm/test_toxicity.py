"""Toxicity: what the grammar weighs, stems learned from labels, held-out accuracy."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelpulse.llm import toxicity
from reelpulse.sources.tables import read_table
from tests.llm.rows import no_documents, odd_documents

LABELS = "doc_id bigint, toxic int, text string, n int"


def weight(text: str) -> float:
    return sum(toxicity.matched_clauses(text, toxicity.Symbols()))


def test_grammar_weighs_clauses():
    """The sentences are made up for the test."""
    aimed, stray = weight("You are an idiot."), weight("What an idiot.")
    assert aimed > stray > weight("He said: fine. They said what an idiot.") > weight("Surely not an idiot.") > 0
    assert weight("I will hurt you") > 0 and weight("Did it hurt? You never know.") == 0
    assert weight("an idiot like you") == weight("you idiot") == aimed
    # A target in another clause is not aimed at.
    assert weight("You left. What an idiot.") == stray
    assert weight("") == weight("A calm text about you and them.") == 0


def test_composition_adds_weights_and_passes_symbols_on():
    first = toxicity.Transducer({0: {"a": (1, "b", 1.0)}, 1: {"a": (0, "a", 0.0)}})
    second = toxicity.Transducer({0: {"b": (0, "b", 10.0)}})
    both = first.then(second, "ab")
    assert both.weigh("aaa") == 22.0 and both.weigh("b") == 10.0


def test_stems_cover_what_the_given_insults_miss():
    documents = [Counter({"grox": 2, "grox$": 1, "rare": 1})] * 4 + [Counter({"blip$": 1, "common": 1})] * 3
    assert set(toxicity.covering_stems(documents, {"grox": 0, "grox$": 0, "rare": 0, "blip$": 0, "common": 1})) == {"grox", "blip$"}


def test_odd_documents_get_the_lowest_score(spark):
    labels = spark.createDataFrame([(4, None, "x", 1), (None, 1, "y", 2), (5, 0, "z", 3), (5, 0, "z", 3), (7, 9, "z", 3)], LABELS)
    found = toxicity.score_toxicity(spark, odd_documents(spark), labels).collect()
    assert len(found) == 10 and {(r["predicted"], r["n_clauses"]) for r in found} == {(0, 0)}
    assert len({r["score"] for r in found}) == 1 and 0 <= found[0]["score"] < 0.3
    assert toxicity.score_toxicity(spark, no_documents(spark), labels).count() == 0


def test_repeated_rows_and_only_toxic_labels(spark):
    """Made-up insults in a made-up language."""
    texts = [(i, f"vabo {w} grox{w} lim grox{w}en", "xx", "k", i) for i, w in enumerate(["ar", "el", "ip", "od", "un", "ast", "ern", "ilt"] * 3)]
    docs = spark.createDataFrame([*texts, texts[0]], "doc_id bigint, text string, lang string, key string, row int")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    found = toxicity.score_toxicity(spark, docs, labels).collect()
    assert len(found) == 25 and all(0 <= r["score"] <= 1 for r in found)


@pytest.mark.parametrize("size", ["sf0.1"])
def test_held_out_documents_are_told_apart(spark, data_root, size):
    docs, labels = (read_table(spark, f"{data_root}/{size}", name) for name in ("documents", "labels"))
    found = toxicity.score_toxicity(spark, docs, labels).where("held_out").join(labels, "doc_id").where("toxic is not null")
    counts = Counter((r["toxic"], r["predicted"]) for r in found.select("toxic", "predicted").collect())
    assert counts[1, 1] >= 0.85 * (counts[1, 0] + counts[1, 1])
    assert counts[0, 1] <= 0.02 * (counts[0, 0] + counts[0, 1])
