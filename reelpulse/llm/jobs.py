"""The corpus operators applied to whole tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.llm import decontaminate, langid, licences, linededup, nearcopies, neighbours, packing, quality, repeats
from reelpulse.llm import spellings, toxicity, vectorcodes, warc
from reelpulse.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that is there."""
    return decontaminate.find_leaks(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_quality(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return langid.identify_languages(spark, read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return packing.pack(spark, read_table(spark, root, "documents"))


def licence_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in every document."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among the documents, and which one of each to keep."""
    return nearcopies.near_copies(spark, read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words without passages that occurred earlier, as counts and a digest."""
    return repeats.remove_repeats(spark, read_table(spark, root, "documents")).drop("kept_text")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without lines that occurred earlier, exactly or nearly."""
    found = linededup.without_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_removed", "row.text")


def capture_histories(spark: SparkSession, root: str) -> DataFrame:
    """The pages written to WARC archives, read back and indexed by URL and time."""
    index = warc.capture_index(spark, read_table(spark, root, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, "url_key", "captured_at", "archive")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(spark, vectors, vectors.where("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a grammar of insults and threats."""
    return toxicity.score_toxicity(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of eight codebook entries, with the error it leaves."""
    return vectorcodes.encode_vectors(spark, read_table(spark, root, "embeddings"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents with the frequent word that each rare variant stands for."""
    return spellings.group_spellings(spark, read_table(spark, root, "documents"))
