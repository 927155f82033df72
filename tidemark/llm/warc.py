"""Write web pages to WARC archives, read them back and index the captures.

Spark's text writer ends each record with the blank lines that WARC asks for,
so archives land on any storage that Spark writes to, under its commit
protocol. Pages with equal payloads are stored once: the latest is the
response, the others are revisits that refer to it.

Each archive gives one run of index entries, sorted by URL key and time. Runs
are range-partitioned by that order, and every task merges its slices of the
runs with a loser tree, which yields capture histories in global order.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir, cut_lineage

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 1000
_END = "\r\n\r\n"
_CAPTURE = ("page_id long, url string, url_key string, captured_at string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, payload binary, file string, position long")
_ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: Column) -> Column:
    """Sort key that puts the pages of a site together: host parts in reverse,
    then path and query; lower case, without scheme, ``www.`` and fragment."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\d*\.)?|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.substring(bare, F.length(host) + 1, F.length(bare)))


def records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """One WARC record per page as text, without its closing blank lines.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``captured_at`` (text,
    ISO 8601). Of pages with equal payloads of at least ``revisit_bytes``
    bytes, the one with the largest id is the response.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"), "captured_at",
                        payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    latest = page.filter(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("latest"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    page = page.join(latest, "digest", "left")
    again = F.coalesce((F.col("page_id") < F.col("latest")) & (F.col("size") >= revisit_bytes), F.lit(False))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    return page.select(F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Target-URI", F.col("url")), field("WARC-Date", F.coalesce("captured_at", F.lit(""))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), field("WARC-Payload-Length", F.col("size")),
        F.when(again, field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("latest"), F.lit(">")))).otherwise(""),
        field("Content-Length", F.when(again, F.lit(0)).otherwise(F.col("size"))), F.lit("\r\n"),
        F.when(again, "").otherwise(F.col("payload"))).alias("value"))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write the records of ``pages`` to new gzip-compressed archives in ``folder``."""
    records(pages, revisit_bytes).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


_HEADER = re.compile(rb"([A-Za-z-]+): ([^\r\n]*)\r\n")


def _parse(name: str, data: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = {k.decode(): v.decode() for k, v in _HEADER.findall(data, at, body)}
        end = body + int(head["Content-Length"])
        payload, digest = data[body:end], head["WARC-Payload-Digest"].removeprefix("sha1:")
        number = lambda field: int(v) if (v := head.get(field, "").removeprefix("<urn:page:").rstrip(">")) else None
        if head["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{name}: record at byte {at} does not match its digest")
        yield (number("WARC-Record-ID"), head["WARC-Target-URI"], None, head["WARC-Date"], head["WARC-Type"],
               number("WARC-Refers-To"), int(head["WARC-Payload-Length"]), digest, payload, name, at)
        at = end + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _CAPTURE.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    kinds = [types[c.split()[1]] for c in _CAPTURE.split(", ")]
    for batch in batches:
        for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows = list(_parse(name.as_py().rpartition("/")[2], zlib.decompress(content.as_py(), 31)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, with the payload and
    where it lies. Payloads are checked against their digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(_read, _CAPTURE).withColumn("url_key", url_key(F.col("url")))


class LoserTree:
    """Merge sorted iterators: each inner node keeps the loser of its match,
    so the next row costs one comparison per level."""

    def __init__(self, runs: list[Iterator]):
        self.runs, self.size = runs, max(1, len(runs))
        self.heads = [next(r, None) for r in runs] or [None]
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            left, right = winners[2 * node], winners[2 * node + 1]
            first = self._first(left, right)
            winners[node], self.losers[node] = first, left + right - first
        self.top = winners[1] if self.size > 1 else 0

    def _first(self, a: int, b: int) -> int:
        x, y = self.heads[a], self.heads[b]
        return b if x is None or (y is not None and y < x) else a

    def __iter__(self) -> Iterator:
        while (row := self.heads[self.top]) is not None:
            yield row
            leaf = self.top
            self.heads[leaf] = next(self.runs[leaf], None)
            node = (leaf + self.size) // 2
            while node:
                first = self._first(self.losers[node], leaf)
                if first != leaf:
                    self.losers[node], leaf = leaf, first
                node //= 2
            self.top = leaf


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = list(batches)
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    runs: dict[str, list] = {}
    keys = [table.column(c).to_pylist() for c in _ORDER]
    for i, (name, url, time, page) in enumerate(zip(table.column("file").to_pylist(), *keys, strict=True)):
        runs.setdefault(name, []).append((url, time, -1 if page is None else page, i))
    for run in runs.values():
        run.sort()  # a shuffle may deliver a run's blocks out of turn; sorted input costs one pass
    order = pa.array([row[-1] for row in LoserTree([iter(r) for r in runs.values()])], pa.int64())
    yield from table.take(order).to_batches(max_chunksize=10_000)


def merge_index(captures: DataFrame) -> DataFrame:
    """The entries of all archives in global order of URL key, time and page.

    Memory follows one range of the order, which also splits a URL with many
    captures. Partitions of the result are consecutive ranges.
    """
    runs = captures.sortWithinPartitions("file", *_ORDER)
    return runs.repartitionByRange(*_ORDER).mapInArrow(_merge, captures.schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return every capture in
    index order. Pages carry no capture time, so their ids, which follow the
    crawl, stand for it: one second each."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").withColumn(
        "captured_at", F.date_format(F.timestamp_seconds("page_id"), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    captures = cut_lineage(read_archives(spark, folder).drop("payload"))
    return merge_index(captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "position")
