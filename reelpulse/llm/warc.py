"""Write web pages as WARC archives, read them back, and index the captures.

A page whose payload was already stored becomes a revisit record that names
the first one.  Every archive yields a run of captures sorted by URL key and
time; the runs are merged with a loser tree inside ranges of the key, so the
index as a whole is in order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.groups import stored
from reelpulse.session import scratch_path

MIN_SHARED_BYTES = 100
RECORDS_PER_ARCHIVE = 10_000
CAPTURES_PER_RANGE = 500_000
FIRST_CAPTURE = 1767225600  # 2026-01-01 00:00 UTC, where pages carry no time of their own

CAPTURE_FIELDS = ["url_key", "captured_at", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive"]
_CAPTURES = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("archive", pa.string()),
    ]
)
_CAPTURES_DDL = (
    "url_key string, captured_at string, page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, archive string"
)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in the value would end it early."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value, "\r\n", ""), F.lit("\r\n")), F.lit(""))


def records(pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """One WARC record, as text without its closing blank lines, for each page.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES``, the one
    with the smallest id is stored and the others refer to it.  A null html
    is an empty payload.  Without ``captured_at``, ids stand for seconds.
    """
    captured_at = captured_at if captured_at is not None else F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) + FIRST_CAPTURE)
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        captured_at.alias("captured_at"),
    )
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html"))
    shared = pages.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(shared, "digest", "left")

    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    page_uri = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    return pages.withColumn("block", http).select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            _header("WARC-Record-ID", F.coalesce(page_uri(F.col("page_id")), F.lit("<urn:page:>"))),
            _header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            _header("WARC-Target-URI", F.col("url")),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            _header("WARC-Refers-To", F.when(revisit, page_uri(F.col("original")))),
            _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
            _header("Content-Length", F.octet_length("block").cast("string")),
            F.lit("\r\n"),
            F.col("block"),
        ).alias("record")
    )


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write gzip-compressed archives; each record ends with the two blank lines the format asks for."""
    writer = records(pages, captured_at).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def url_key(url: str | None) -> str:
    """The URL with its host turned round, so that a site's pages sort together."""
    rest = (url or "").partition("://")[2] or (url or "")
    rest = rest.partition("#")[0]
    end = min((i for i in (rest.find("/"), rest.find("?")) if i >= 0), default=len(rest))
    host = rest[:end].rpartition("@")[2].partition(":")[0].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (rest[end:] or "/")


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the next blank line; the first line is left out."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, colon, value = line.decode().partition(": ")
        if colon:
            fields[name.lower()] = value
    return fields


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def captures_in(archive: bytes, name: str) -> Iterator[tuple]:
    """The captures of one archive, read record by record."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while stream.peek(1):
            fields = _headers(stream)
            block = io.BytesIO(stream.read(int(fields["content-length"])))
            http, payload = _headers(block), block.read()
            stream.read(4)
            if fields["warc-type"] == "response":
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            else:
                size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
            key, page = url_key(fields.get("warc-target-uri")), _page_of(fields["warc-record-id"])
            yield key, fields.get("warc-date"), page, size, digest, fields["warc-type"], _page_of(fields.get("warc-refers-to")), name


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1] or "", -1 if capture[2] is None else capture[2]


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives under ``path``, those of each archive in order."""

    def run_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                run = sorted(captures_in(content.as_py(), name.as_py().rpartition("/")[2]), key=_order)
                yield _batch(run)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run_of, _CAPTURES_DDL)


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    columns = zip(*captures) if captures else [[]] * len(_CAPTURES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CAPTURES)], schema=_CAPTURES)


class LoserTree:
    """Merge sorted runs.  Each inner node keeps the run that lost there, so
    the next capture costs one comparison for each level of the tree."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.losers = [-1] * len(runs)
        self.winner = self._play(1) if runs else -1

    def _before(self, one: int, other: int) -> bool:
        a, b = self.heads[one], self.heads[other]
        return b is None or (a is not None and _order(a) <= _order(b))

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        left, right = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (left, right) if self._before(left, right) else (right, left)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.winner >= 0 and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and page across the whole result.

    Spark deals ranges of the key to tasks, also within one URL; a task holds
    the index entries of its range, never payloads.  A large index gets more
    ranges than the session's partitions, so that each stays short.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_archive: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*(column.to_pylist() for column in batch.columns)):
                by_archive.setdefault(capture[-1], []).append(capture)
        for run in by_archive.values():
            run.sort(key=_order)  # in order already, unless the shuffle fetched its parts out of turn
        ready = []
        for capture in LoserTree(list(by_archive.values())):
            ready.append(capture)
            if len(ready) == 10_000:
                yield _batch(ready)
                ready = []
        yield _batch(ready)

    needed = ceil(runs.count() / CAPTURES_PER_RANGE)
    more = [needed] if needed > int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    ranges = runs.repartitionByRange(*more, "url_key", "captured_at", "page_id")
    return ranges.select(CAPTURE_FIELDS).mapInArrow(merged, _CAPTURES_DDL)


def capture_index(spark: SparkSession, pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Archive ``pages`` and return the merged index of what the archives hold."""
    path = scratch_path(spark, "archives")
    write_archives(pages, path, captured_at)
    return merge_runs(stored(read_runs(spark, path), "capture-runs"))
