"""Archives by an exact round trip, neighbours by recall, and the pipeline."""

from __future__ import annotations

import hashlib
import random

import numpy as np

import corpus_pipeline
from reelpulse.llm import neighbours, warc
from reelpulse.sources.tables import read_table


def test_archives_give_back_what_was_written(spark):
    tricky = "WARC/1.1\r\n\r\nline\r\n\r\nContent-Length: 3\r\n\r\n" * 4
    pages = [(i, f"http://www.site{i % 3}.example/{i % 5}?q=ü", f"<p>{'ä' * (i % 7) * 30}</p>") for i in range(40)]
    pages += [(100, None, None), (101, "https://a.example", tricky), (102, "b.example/x\r\ny", tricky), (103, "", ""), (None, "c", "x")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    first = {}
    for page_id, _, html in pages:
        first.setdefault(html, page_id)
    found = warc.capture_index(spark, frame).collect()
    assert len(found) == len(pages)
    by_id = {r["page_id"]: r for r in found}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), by_id[page_id]
        revisit = len(payload) >= warc.MIN_SHARED_BYTES and first[html] != page_id
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", first[html]) if revisit else ("response", None))
    keys = [(r["url_key"], r["captured_at"]) for r in found]
    assert keys == sorted(keys)
    assert warc.capture_index(spark, frame.limit(0)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for n in (0, 1, 2, 3, 7, 16):
        runs = [sorted((str(rng.randrange(50)), "", rng.randrange(9)) for _ in range(rng.randrange(20))) for _ in range(n)]
        assert list(warc.LoserTree(runs)) == sorted(c for run in runs for c in run)


def test_neighbours_reach_the_true_ones(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[100:150] = vectors[100]  # more copies than a query returns
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] * 24), (9080, [1.0, 2.0]), (None, [1.0] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(spark, frame, frame.where("vec_id % 20 = 0"), shard_vectors=1000).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for query, ids in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(ids))
        assert len(ids) == 20 and query not in ids
    assert hits / (20 * len(got)) >= 0.9
    assert got[100] == list(range(101, 121))


def test_pipeline_stages_hand_on_documents(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents")
    packed = corpus_pipeline.run(spark, sf_tiny)
    kept = {r["doc_id"] for r in packed.select("doc_id").collect()}
    assert 0.7 * docs.count() < len(kept) < docs.count()


def _packed_ids(spark, folder, docs):
    """The ids that reach packing, of made-up documents (doc_id, text, lang)."""
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r["doc_id"] for r in corpus_pipeline.run(spark, str(folder)).select("doc_id").collect()}


def _page(i):
    name = "abcdefghij"[i] * 4
    return f"{name} menu\n\n{name} is the subject of this longer line about {name}\nback to {name}"


def test_no_exact_copy_reaches_packing(spark, tmp_path):
    docs = [(i + 10 * copy, _page(i), "en") for i in range(10) for copy in range(3)]
    assert _packed_ids(spark, tmp_path, docs) == set(range(10))


def test_documents_without_languages_reach_packing(spark, tmp_path):
    docs = [(i, _page(i), None) for i in range(10)] + [(10, None, None), (11, "12 + 3", None)]
    assert _packed_ids(spark, tmp_path, docs) == set(range(10))
