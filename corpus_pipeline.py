"""Turn raw documents into packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept.  Results are
written to the shared scratch folder between stages, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import decontaminate, langid, linededup, nearcopies, packing
from reelpulse.llm.groups import stored
from reelpulse.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter.

    Texts with a letter also stay if no document has a language to learn from.
    """
    trees = langid.train(docs.where(~langid.is_held_out()))
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identify = langid.identified(spark, trees)
    return docs.where(identify("text")["lang_pred"] != langid.UNDETERMINED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that occurred earlier out of the texts; documents that lose all their words go."""
    found = linededup.without_repeated_lines(docs)
    return found.where(r"n_removed = 0 or row.text rlike '\\S'").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one of fully repeated rows."""
    return nearcopies.without_near_copies(spark, docs, words=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(spark, docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every remaining document its place in a training sequence."""
    return packing.pack(spark, docs)


STAGES = [
    ("language ID", keep_identified),
    ("line dedup", drop_repeated_lines),
    ("near-copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-stage")
    return docs
