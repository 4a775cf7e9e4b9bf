"""Packing, licence scan, language and quality."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelpulse.llm import langid, licences, packing, quality
from reelpulse.sources.tables import read_table
from tests.llm.rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_word_ids_equal_those_of_whole_texts(tokenizer_path):
    texts = [
        "It's the CAFÉ, we've 12 of 'em!! ÇA va_bien? x²½ ªº",
        "tab\tnew\nline no-break ﬁne Ω Σίσυφος ΟΔΟΣ 中文 é <|endoftext|> <|x|>",
        "İstanbul ǅ ß ſ ŉ don'tll're \x1c\x85  ",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    words = packing.WordIds(tokenizer)
    for text in texts:
        ids = b"".join(map(words.__getitem__, text.encode().split()))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_any_tokenizer_gives_its_own_ids(spark, sf_tiny, file, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = Tokenizer.from_file(path)
    assert packing.works_by_word(tokenizer) == by_word
    docs = read_table(spark, sf_tiny, "documents")
    found = packing.tokenized_pieces(docs, path, sequence_length=1 << 20).collect()
    ids = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    expected = {r["doc_id"]: zlib.crc32(np.array(ids(r["text"]), dtype="<u4").tobytes()) for r in docs.collect()}
    assert {r["doc_id"]: r["ids_crc32"] for r in found} == expected


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(2)
    for length in (8, 50, 2048):
        counts = Counter(min(length, 1 + int(rng.expovariate(5 / length))) for _ in range(3000))
        filled: dict[int, list[tuple[int, int]]] = {}
        for size, first, end, sequence, each, offset in packing.best_fit_plan(counts, length):
            for nth in range(end - first):
                filled.setdefault(sequence + nth // each, []).append((offset + nth % each * size, size))
        for places in filled.values():
            places.sort()
            assert [p for p, _ in places] == [sum(s for _, s in places[:i]) for i in range(len(places))]
            assert sum(s for _, s in places) <= length
        assert Counter(s for places in filled.values() for _, s in places) == counts
        assert len(filled) <= 1.02 * sum(k * n for k, n in counts.items()) / length + 1


def test_packed_pieces_of_odd_documents(spark, tokenizer_path):
    found = packing.pack(spark, odd_documents(spark)).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(found)
    assert [(r["length"], r["ids_crc32"]) for r in found if r["doc_id"] in (1, 2)] == [(1, zlib.crc32(b"\0\0\0\0"))] * 2
    pieces = sorted((r["piece"], r["start"], r["length"]) for r in found if r["doc_id"] == 4)
    assert all(start == 2048 * piece for piece, start, _ in pieces) and len(pieces) > 10
    assert packing.pack(spark, no_documents(spark)).count() == 0


def test_phrase_places_match_a_word_by_word_search():
    rules = licences.signature_rules()
    texts = ["The MIT License, mit license mit-license. General Public License!", "apache license apache licenses", "", None, "é mit license"]
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [i for i in range(len(words)) for p in licences.PHRASES if words[i : i + len(p.split())] == p.split()]
        found = licences.scan_text(text, rules)
        assert (found["n_words"], found["n_base"]) == (len(words), len(places))
        assert (found["first_word"], found["last_word"]) == ((min(places), max(places)) if places else (None, None))


def test_rules_name_licences_and_drop_contained_matches(spark):
    rules = licences.signature_rules()
    assert len(rules) > 200
    labels = lambda text: licences.scan_text(text, rules)["labels"]
    assert labels("Licensed under the Apache License, Version 2.0.") == "apache,apache-2.0"
    assert labels("Licensed under CC BY-NC 4.0.") == "cc-by-nc"
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == "bsd-3-clause"
    assert labels("We see the license of a driver.") == ""
    found = licences.scan_licences(odd_documents(spark)).collect()
    assert len(found) == 10 and all(r["labels"] == "" and r["score"] == 0 for r in found)


def test_licence_texts_without_a_name():
    rules = licences.signature_rules()
    labels = lambda text: licences.scan_text(text, rules)["labels"]
    grant = "Permission is hereby granted, free of charge, to any person "
    assert labels(grant + "obtaining a copy of this software") == "mit"
    assert labels(grant + "or organization obtaining a copy of the software") == "bsl-1.0"
    forms = "Redistribution and use in source and binary forms, with or without modification, are permitted. "
    endorse = "Neither the name of the owner may be used to endorse or promote products derived from this software. "
    assert labels(forms) == "bsd-2-clause"
    assert labels(forms + endorse) == "bsd-3-clause"
    assert labels(forms + "All advertising materials must say so. " + endorse) == "bsd-4-clause"
    assert labels(forms + forms + endorse) == "bsd-2-clause,bsd-3-clause"


def test_other_names_of_licences():
    rules = licences.signature_rules()
    labels = lambda text: licences.scan_text(text, rules)["labels"]
    assert labels("Licensed under the Expat License") == "mit"
    for name, label in {
        "Attribution": "cc-by",
        "Attribution-NoDerivatives": "cc-by-nd",
        "Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
        "Attribution-NonCommercial-NoDerivs": "cc-by-nc-nd",
    }.items():
        assert labels(f"Licensed under Creative Commons {name}.") == label
        assert labels(f"Licensed under a Creative Commons {name} 4.0 International License.") == label


def test_languages_of_held_out_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    truth = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    held_out = [r for r in langid.identify_languages(spark, docs).collect() if r["held_out"]]
    assert len(held_out) > 100
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held_out]) >= 0.97


def test_code_length_is_the_sum_of_escaped_costs():
    grams, times = np.unique(langid._grams("aab"), return_counts=True)
    trees = langid.ContextTrees({"xx": (grams, times)})
    # At the lowest order a was seen twice and b once: total 3, two different bytes.
    assert np.isclose(2.0 ** -trees.bits[1 * trees.size + trees.to_symbols[ord("a")], 0], 2 / 5)
    assert trees.predict("aab")[0] == "xx" and trees.predict("123")[0] == langid.UNDETERMINED


def test_languages_of_odd_documents(spark):
    found = langid.identify_languages(spark, odd_documents(spark)).collect()
    assert [r["lang_pred"] for r in found if r["doc_id"] in (1, 2, 3, 7)] == [langid.UNDETERMINED] * 4
    assert langid.identify_languages(spark, no_documents(spark)).count() == 0


def test_gradients_match_small_steps():
    rng, model = np.random.default_rng(1), quality.AttentionModel(encoding=3)
    x, y = rng.random((5, quality.N_FEATURES)), np.array([1.0, 0.0])
    starts, bag = np.array([0, 2]), np.array([0, 0, 1, 1, 1])

    def loss():
        p = model._forward(x, starts, bag)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, gradient in model._gradients(x, starts, bag, y).items():
        at = (0,) * gradient.ndim
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        down = loss()
        model.weights[name][at] += 1e-5
        assert np.isclose((up - down) / 2e-5, gradient[at], atol=1e-6), name


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("documents", "labels"))
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    found = [r for r in quality.score_quality(spark, docs, labels).collect() if r["held_out"] and r["doc_id"] in truth]
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in found]) >= 0.95


def test_quality_of_odd_documents(spark):
    labels = spark.createDataFrame([(1, 1), (4, 0), (4, None), (None, 1), (6, 7)], "doc_id bigint, quality int")
    found = quality.score_quality(spark, odd_documents(spark), labels).collect()
    assert len(found) == 10 and all(0 <= r["score"] <= 1 for r in found)
    assert quality.score_quality(spark, no_documents(spark), labels.limit(0)).count() == 0


def test_statements_without_a_version_and_expressions():
    rules = licences.signature_rules()
    labels = lambda text: licences.scan_text(text, rules)["labels"]
    assert labels("Licensed under the BSD License") == "bsd"
    assert labels("licensed under LGPL") == "lgpl"
    assert labels("SPDX-License-Identifier: MIT OR Apache-2.0") == "apache-2.0,mit"
    assert labels("GNU General Public License version 2 or later") == "gpl,gpl-2.0"


def test_sentences_of_a_licence_text_meet_at_any_distance():
    rules = licences.signature_rules()
    labels = lambda text: licences.scan_text(text, rules)["labels"]
    forms, endorse = "Redistribution and use in source and binary forms", "endorse or promote products derived"
    for filler in (10, 40_000):
        assert labels(f"{forms} {'word ' * filler} {endorse} from it") == "bsd-3-clause"
    # A new text of the family starts before the sentence comes.
    assert labels(f"{forms} are permitted. {forms} with {endorse}") == "bsd-2-clause,bsd-3-clause"


def test_signs_that_are_no_letters_have_no_language():
    trees = langid.ContextTrees({"en": (np.array([0x20202061, 0x20206162]), np.array([5, 5]))})
    assert [trees.predict(t)[0] for t in ("½ ² Ⅷ 12", "½ a", "é")] == ["und", "en", "en"]
