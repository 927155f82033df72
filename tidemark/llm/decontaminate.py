"""Find benchmark passages in training documents and drop those documents.

Each slice of documents is one shard with its own word-level suffix array.
Every suffix of every benchmark item is looked up in it by binary search, cut
to the window length, which gives the interval of all places where the shard
repeats it. Neighbouring matches join into the longest verbatim stretches.
A shard only lists suffixes whose first two words start some benchmark suffix;
no other can match.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import SubstringHash, alphanumeric, lower, map_texts, mix, per_text, text_bytes, word_spans

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22
_FOUND = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


def _word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the n + 1 borders of each text's words."""
    data = lower(data)
    starts, ends = word_spans(data, borders, alphanumeric())
    return SubstringHash(data)(starts, ends) | np.uint64(1), per_text(starts, borders)


def _suffixes(words: np.ndarray, at: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Suffixes starting ``at``, cut to ``length`` words, as sortable strings;
    0 stands beyond ``end``."""
    columns = at[:, None] + np.arange(length)
    cut = np.where(columns < end[:, None], words[np.minimum(columns, max(len(words) - 1, 0))], np.uint64(0))
    return np.ascontiguousarray(cut.astype(">u8")).view(f"S{8 * length}").ravel()


def _slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (mix(first * np.uint64(3) + second) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class _Windows:
    """All distinct windows of a block of benchmark items, and who has them."""

    def __init__(self, items: pa.Table, length: int):
        ids = items.column("item").to_pylist()
        words, borders = _word_hashes(*text_bytes(items.column("text").combine_chunks()))
        at, size, owner = [], [], []
        for i, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
            starts = np.arange(a, b - length + 1) if b - a >= length else np.arange(a, min(a + 1, b))
            at.append(starts)
            size.append(np.full(len(starts), min(length, b - a)))
            owner.append(np.full(len(starts), i))
        at, size, owner = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (at, size, owner))
        low = _suffixes(words, at, at + size, length)
        self.low, first, same = np.unique(low, return_index=True, return_inverse=True)
        self.size = size[first]
        order = np.argsort(same, kind="stable")
        self.ids, self.owner = ids, owner[order]
        self.owners = np.searchsorted(same[order], np.arange(len(self.low) + 1))
        high = self.low.view(">u8").reshape(len(self.low), length).copy()
        high[np.arange(length) >= self.size[:, None]] = np.iinfo(np.uint64).max
        self.high = high.view(f"S{8 * length}").ravel()
        one = self.size == 1
        start = words[at[first]]
        self.single = np.zeros(1 << _FILTER_BITS, bool)
        self.single[_slot(start[one], np.uint64(0))] = True
        self.pair = np.zeros(1 << _FILTER_BITS, bool)
        self.pair[_slot(start[~one], words[at[first][~one] + 1])] = True
        self.any_single = bool(one.any())


def _search(windows: _Windows, length: int):
    def compute(data: np.ndarray, borders: np.ndarray) -> list[dict]:
        words, of_text = _word_hashes(data, borders)
        text_end = np.repeat(of_text[1:], np.diff(of_text))
        may = np.zeros(len(words), bool)
        if len(words) > 1:
            may[:-1] = windows.pair[_slot(words[:-1], words[1:])]
        if windows.any_single:
            may |= windows.single[_slot(words, np.uint64(0))]
        at = np.flatnonzero(may)
        keys = _suffixes(words, at, text_end[at], length)
        order = np.argsort(keys)
        keys, at = keys[order], at[order]
        low, high = np.searchsorted(keys, windows.low, "left"), np.searchsorted(keys, windows.high, "right")
        window = np.repeat(np.arange(len(low)), high - low)
        place = at[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[window]]
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + windows.size[window], -1)
        hit = np.zeros(len(words) + 2, np.int8)
        hit[1:-1] = np.cumsum(cover)[:-1] > 0
        text_of = np.searchsorted(of_text, place, side="right") - 1
        found = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(of_text)]
        seen = np.unique(np.stack([text_of, window]), axis=1) if len(window) else np.zeros((2, 0), np.int64)
        for i in np.unique(seen[0]):
            a, b = of_text[i], of_text[i + 1]
            own = np.append(np.append(0, hit[a + 1 : b + 1]), 0)
            edges = np.flatnonzero(np.diff(own))
            found[i]["spans"] = [{"start": int(s), "end": int(e)} for s, e in zip(edges[::2], edges[1::2], strict=True)]
            owners = {windows.ids[o] for w in seen[1][seen[0] == i]
                      for o in windows.owner[windows.owners[w] : windows.owners[w + 1]]}
            found[i]["items"] = sorted(x for x in owners if x is not None)
        return found

    return compute


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, keep: list[str] | None = None,
                  out: str = "passages") -> DataFrame:
    """Add to ``docs`` a struct ``out``: ``n_words``, ``spans`` (maximal runs of
    words, end exclusive, that repeat benchmark passages) and ``items`` (sorted
    ids, as strings, of the items they come from).

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter item. NULL and empty texts have no words and never match; an item
    without an id still marks words. The benchmark is searched in blocks of
    ``BLOCK_BYTES`` of text, each small enough for every task to hold.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    names = [f"{out}__{i}" for i in range(blocks)]
    keep = [c for c in (keep or docs.columns) if c != out]
    for i, name in enumerate(names):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).toArrow()
        windows = _Windows(part, window)
        carried = keep + names[:i] + ([text_col] if i + 1 < blocks and text_col not in keep else [])
        docs = map_texts(docs, text_col, name, _FOUND, _search(windows, window), carried)
    if blocks == 1:
        return docs.withColumnRenamed(names[0], out)
    spans = F.array_sort(F.flatten(F.array(*[F.col(f"{n}.spans") for n in names])))
    joined = F.aggregate(spans, F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(s))))
    found = F.struct(F.col(f"{names[0]}.n_words").alias("n_words"), joined.alias("spans"),
                     F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{n}.items") for n in names])))).alias("items"))
    return docs.withColumn(out, found).select(*keep, out)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark passage, unchanged."""
    found = find_passages(docs, benchmark, text_col, out="__passages")
    return found.filter(F.size("__passages.spans") == 0).drop("__passages")


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of
    which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    hits = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "passages.n_words", hits.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
        "passages.spans")
