"""Join documents whose word n-gram sets overlap by a given Jaccard similarity.

Texts with the same words in the same order are merged first. MinHash
signatures are cut into bands; texts that agree on a whole band meet in its
bucket, and their full n-gram sets decide. The number of bands follows from
the wished recall at the threshold. Buckets with the same members are searched
once, a pair is judged only in the first bucket that it shares, and a crowded
bucket is cut into tiles. A task returns per text its number of links and the
component it lies in, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import SubstringHash, alphanumeric, lower, map_texts, mix, per_text, word_spans
from tidemark.session import cut_lineage

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 128
TILE = 512
_COLUMNS = 2048


def band_plan(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at the threshold
    shares one with probability ``recall``, within ``max_hashes`` hashes."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        chance = threshold**rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def ngrams(data: np.ndarray, borders: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``n``-word sequences, in order, and their n + 1
    borders; a text of fewer words, but not none, has one of all its words."""
    data = lower(data)
    starts, ends = word_spans(data, borders, alphanumeric())
    words, of_text = SubstringHash(data)(starts, ends), per_text(starts, borders)
    size = np.diff(of_text)
    count = np.where(size >= n, size - n + 1, np.minimum(size, 1))
    cut = np.append(0, np.cumsum(count))
    at = np.arange(cut[-1]) + np.repeat(of_text[:-1] - cut[:-1], count)
    end = np.repeat(of_text[1:], count)
    grams = np.zeros(len(at), np.uint64)
    for i in range(n):
        word = words[np.minimum(at + i, max(len(words) - 1, 0))] if len(words) else grams
        grams = np.where(at + i < end, mix(grams * np.uint64(31) + word), grams)
    return grams, cut


def _signatures(bands: int, rows: int, n: int):
    rng = np.random.default_rng(97)
    factors, shifts = (rng.integers(1, 1 << 32, bands * rows, dtype=np.uint64).astype(np.uint32) for _ in range(2))
    factors |= np.uint32(1)

    def compute(data: np.ndarray, borders: np.ndarray) -> list[dict | None]:
        grams, cut = ngrams(data, borders, n)
        has = np.flatnonzero(np.diff(cut))
        out: list[dict | None] = [None] * (len(borders) - 1)
        if not len(has):
            return out
        first = cut[has]
        place = np.arange(len(grams)) - np.repeat(first, np.diff(cut)[has])
        text = np.add.reduceat(mix(grams + mix(place.astype(np.uint64) + np.uint64(1))), first)
        short = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat((short ^ s) * f, first) for f, s in zip(factors, shifts, strict=True)], axis=1)
        band = np.zeros((len(has), bands), np.uint64)
        for r in range(rows):
            band = mix(band * np.uint64(31) + least.reshape(len(has), bands, rows)[:, :, r] + np.arange(bands, dtype=np.uint64))
        for i, t, b in zip(has, text.view(np.int64).tolist(), band.view(np.int64).tolist(), strict=True):
            out[i] = {"node": t, "bands": b}
        return out

    return compute


def _sets(n: int):
    def compute(data: np.ndarray, borders: np.ndarray) -> pa.Array:
        grams, cut = ngrams(data, borders, n)
        return pa.array([np.unique(grams[a:b]).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary())

    return compute


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections."""
    size = np.array([len(s) for s in sets])
    grams, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(grams)
    grams, row = grams[order], row[order]
    new = np.append(True, grams[1:] != grams[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # an n-gram of one text meets no other
    row, column = row[shared], (np.cumsum(new & shared) - 1)[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    last = int(column[-1]) + 1 if len(column) else 0
    for a in range(0, last, _COLUMNS):
        part = slice(*np.searchsorted(column, (a, a + _COLUMNS)))
        held = np.zeros((len(sets), min(_COLUMNS, last - a)), np.float32)
        held[row[part], column[part] - a] = 1
        both += held @ held.T
    np.fill_diagonal(both, size)
    return both


def linked(sets: list[np.ndarray], bands: np.ndarray, band: int, threshold: float, side: np.ndarray) -> np.ndarray:
    """Which pairs of a bucket are similar enough, of those that share no band
    before ``band`` and, in a tile of two sides, lie on different ones."""
    both, size = _overlaps(sets), np.array([len(s) for s in sets])
    links = both >= threshold * (size[:, None] + size - both) - 1e-6
    for b in range(band):
        links &= bands[:, b][:, None] != bands[:, b]
    if side.any() and not side.all():
        links &= side[:, None] != side
    np.fill_diagonal(links, False)
    return links


def _verify(threshold: float):
    names = ("tile", "band", "right", "node", "copies", "bands", "grams")

    def solve(rows: list[tuple]) -> list[tuple]:
        _, band, right, node, copies, bands, grams = zip(*rows, strict=True)
        links = linked([np.frombuffer(g, np.uint64) for g in grams], np.array(bands), band[0], threshold, np.array(right))
        count = links @ np.array(copies)
        root, old = np.arange(len(node)), None
        while old is None or (root != old).any():
            old = root
            root = np.minimum(root, np.where(links, root, len(node)).min(axis=1))
            root = root[root]
        return [(node[i], node[root[i]], int(count[i])) for i in np.flatnonzero(count)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for part in range(0, b.num_rows, 256)
                for row in zip(*(b.column(c)[part : part + 256].to_pylist() for c in names), strict=True))
        out: list[tuple] = []
        for _, group in groupby(rows, lambda r: r[0]):
            group = list(group)
            if len(group) > 1:
                out += solve(group)
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["node", "root", "links"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["node", "root", "links"])

    return run


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for all nodes of undirected ``edges`` (node, root): the
    smallest node that can be reached. Labels spread to neighbours and then
    jump to their own label, so chains shorten fast."""
    both = cut_lineage(edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root"))).distinct())
    labels = cut_lineage(both.groupBy("node").agg(F.least("node", F.min("root")).alias("label")))
    total = None
    while True:
        near = both.join(labels.withColumnRenamed("node", "root"), "root").groupBy("node").agg(F.min("label").alias("near"))
        moved = labels.join(near, "node").select("node", F.least("label", "near").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = cut_lineage(moved.join(ahead, "label", "left").select("node", F.least("label", "next").alias("label")))
        before, total = total, labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                       n: int = NGRAM_WORDS, recall: float = RECALL, tile: int = TILE) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``row`` (hash of id and text),
    ``class_id`` (smallest id that can be reached over links), ``first`` (the
    ``row`` of that document) and ``n_links`` (other rows at least
    ``threshold`` similar).

    Texts without a word, NULL ones included, are alone. Repeated rows are
    copies of each other. Rows without an id take part; a class has a NULL id
    only if none of its rows has one. ``tile`` bounds the texts of a bucket
    that one task compares with each other, not the result.
    """
    bands, rows = band_plan(threshold, recall)
    src = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    src = src.withColumn("row", F.xxhash64("id", "text"))
    signed = cut_lineage(map_texts(src, "text", "s", "struct<node:long,bands:array<long>>", _signatures(bands, rows, n), ["id", "row"])
                         .select("id", "row", "s.*"))
    named = F.struct(F.isnull("id").alias("unnamed"), F.col("id"), F.col("row"))
    nodes = cut_lineage(signed.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("bands").alias("bands"), F.min(named).alias("first")))

    met = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    crowd = met.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("members")).filter("size > 1")
    kept = crowd.groupBy("size", "least", "members").agg(F.min(F.struct("band", "bucket")).alias("b")).select("b.*", "size")
    placed = met.join(kept, ["band", "bucket"]).groupBy("node").agg(F.collect_list(F.struct("band", "bucket", "size")).alias("buckets"))

    chosen = nodes.join(placed, "node").select("node", "copies", "bands", "buckets", F.col("first.row").alias("row"))
    texts = src.select("row", "text").join(chosen, "row")
    sets = map_texts(texts, "text", "grams", "binary", _sets(n), ["node", "copies", "bands", "buckets"]).dropDuplicates(["node"])
    parts = F.ceil(F.col("b.size") / tile).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    tiles = sets.withColumn("b", F.explode("buckets")).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        F.xxhash64("b.bucket", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
        F.col("b.band").alias("band"), (F.col("own") > F.col("other")).alias("right"), "node", "copies", "bands", "grams")
    found = cut_lineage(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        _verify(threshold), "node long, root long, links long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = components(found.filter("node != root").select("node", "root"))
    grouped = nodes.join(links, "node", "left").join(labels, "node", "left").select(
        "node", "copies", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("label", "node").alias("label"))
    heads = grouped.groupBy("label").agg(F.min("first").alias("head"))
    classes = grouped.filter("n_links > 0").join(heads, "label").select("node", "n_links", "head")
    return signed.select("id", "row", "node").join(classes, "node", "left").select(
        "id", "row", F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        F.coalesce("head.row", "row").alias("first"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each similarity class, that of the smallest id."""
    others = similarity_classes(docs, id_col, text_col, threshold).filter("row = first").select(F.col("row").alias("__row")).distinct()
    marked = docs.withColumn("__row", F.xxhash64(F.col(id_col), F.col(text_col).cast("string")))
    return marked.join(others, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document at a Jaccard similarity of
    0.8 over five-word sequences."""
    found = similarity_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links")
