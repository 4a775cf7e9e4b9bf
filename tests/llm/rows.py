"""Small document tables for the operator tests; all texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, key string, row int"


def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows, and column names that operators use themselves."""
    long = " ".join(f"word{i % 700}" for i in range(30_000))
    rows = [
        (1, None, "en", "a", 1),
        (2, "", None, None, None),
        (3, " \n\t ", "en", "b", 1),
        (None, "a text without an id but with a few words", "en", "c", 2),
        (4, long, "en", "d", 3),
        (5, "one", "en", "e", 4),
        (5, "one", "en", "e", 4),
        (6, long, "en", "f", 5),
        (6, "the same id with another text of several words", None, "g", 6),
        (7, "12345 !!! ???", "en", "h", 7),
    ]
    return spark.createDataFrame(rows, DOCS)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)


def related_texts(n: int, seed: int = 3) -> list[str]:
    """Texts of which many share passages or differ in a few words."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    bases = [[rng.choice(words) for _ in range(rng.randint(5, 90))] for _ in range(max(2, n // 5))]
    texts = []
    for _ in range(n):
        made = list(rng.choice(bases)) + (rng.choice(bases) if rng.random() < 0.3 else [])
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            made[rng.randrange(len(made))] = rng.choice(words)
        texts.append(rng.choice([" ", "  ", "\n"]).join(made))
    return texts
