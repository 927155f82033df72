"""Remove passages that occur more than once in a corpus.

A byte is removed when some string of ``min_bytes`` bytes covers it and starts
at another place too, in the same text or another. Every window of
``min_bytes`` bytes is filed under its smallest 32-byte substring hash, so equal
windows share a key, and neighbouring windows with one key form a run. The
runs, not the texts, are shuffled:

1. Equal runs are merged and counted by hash; runs with copies repeat wholly.
2. Different runs with one key may still share windows. One text piece for
   each goes to the task of its key, which builds the Burrows-Wheeler transform
   of a bundle of pieces. Breadth-first backward extension from the empty
   string then fixes common prefix lengths in increasing order and stops at
   ``min_bytes``: borders still open separate suffixes that share the window.
3. A key with more pieces than a task should hold has its windows counted one
   by one instead, which spreads any group over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import SLICE_BYTES, SubstringHash, slices, text_bytes
from tidemark.session import cut_lineage

ANCHOR_BYTES = 32
BUNDLE_BYTES = 1 << 20
MAX_PIECES = 20_000
_SEPARATOR = 255  # never occurs in UTF-8


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        h = np.minimum(h[:-step], h[step:])
        step *= 2
    rest = width - step
    return np.minimum(h[:-rest], h[rest:]) if rest else h


def _runs(data: np.ndarray, borders: np.ndarray, size: int):
    """Runs of windows with one key: (text number, start, windows, key, hash,
    whether the key's substring recurs, so that windows of the run may be equal)."""
    n = len(data) - size + 1
    if n <= 0:
        return None
    anchor = min(ANCHOR_BYTES, size)
    hashed = SubstringHash(data)
    every = hashed.every(anchor)
    key = _sliding_min(every, size - anchor + 1)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    new = np.ones(n, bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:n] != text[: n - 1])
    start = np.flatnonzero(new)
    end = np.minimum(np.append(start[1:], n), borders[text[start] + 1] - size + 1)
    whole = end > start
    start, end = start[whole], end[whole]
    content = hashed(start, end + size - 1)
    # equal windows within a run mean a period, and so the key's substring
    # starts before the run's last window
    seen = np.append(0, np.cumsum(every[:n] == key))
    return text[start], start - borders[text[start]], end - start, key[start], content, seen[end - 1] > seen[start]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` bytes."""
    n = len(data)
    index_bits = max(1, int(n).bit_length())
    rank, known = data.astype(np.uint64) + np.uint64(1), 1
    while True:
        step = min(known, depth - known)
        after = np.zeros(n, np.uint64)
        if step < n:
            after[: n - step] = rank[step:]
        pair = (rank << np.uint64(max(index_bits, 9))) | after
        if max(index_bits, 9) * 2 + index_bits <= 64:
            packed = np.sort((pair << np.uint64(index_bits)) | np.arange(n, dtype=np.uint64))
            order = (packed & np.uint64((1 << index_bits) - 1)).astype(np.int64)
            pair = packed >> np.uint64(index_bits)
        else:
            order = np.argsort(pair, kind="stable")
            pair = pair[order]
        known += step
        new = np.ones(n, bool)
        new[1:] = pair[1:] != pair[:-1]
        if known >= depth or new.all():
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64)


def open_borders(bwt: np.ndarray, depth: int) -> np.ndarray:
    """For each pair of neighbours in suffix order (border i lies before
    suffix i) whether they share at least ``depth`` bytes.

    The queue holds the suffix intervals of strings whose end border was just
    fixed. Extending a string to the left by each byte found in its interval
    gives the intervals of the next length; a border reached for the first
    time gets that length as its common prefix and is queued, others are not.
    """
    n = len(bwt)
    is_open = np.ones(n + 1, bool)
    is_open[0] = is_open[n] = False
    back = np.empty(n, np.int64)  # suffix number after extending by the byte before it
    back[np.argsort(bwt, kind="stable")] = np.arange(n)
    change = np.ones(n, bool)
    change[1:] = bwt[1:] != bwt[:-1]
    run_start = np.append(np.flatnonzero(change), n)
    run_of = np.cumsum(change) - 1
    low, high = np.array([0]), np.array([n])
    for _ in range(depth):
        first, last = run_of[low], run_of[high - 1]
        count = last - first + 1
        interval = np.repeat(np.arange(len(low)), count)
        run = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[interval]
        begin = np.maximum(run_start[run], low[interval])
        end = np.minimum(run_start[run + 1], high[interval]) - 1
        begin_at, end_at = back[begin], back[end] + 1
        if len(run) > len(low):  # join the runs of one byte within an interval
            order = np.argsort(interval * 256 + bwt[begin], kind="stable")
            group = (interval * 256 + bwt[begin])[order]
            new = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            begin_at = np.minimum.reduceat(begin_at[order], new)
            end_at = np.maximum.reduceat(end_at[order], new)
        fresh = is_open[end_at]
        low, high = begin_at[fresh], end_at[fresh]
        if not len(low):
            break
        is_open[high] = False
        # several strings can reach one border at the same length: keep one
        high, once = np.unique(high, return_index=True)
        low = low[once]
    return is_open


def repeated_starts(pieces: list[np.ndarray], size: int) -> list[np.ndarray]:
    """For each piece the starts of its windows of ``size`` bytes that occur
    at another place in any of the pieces."""
    lengths = np.array([len(p) for p in pieces])
    begins = np.cumsum(lengths + 1) - lengths - 1
    data = np.full(int((lengths + 1).sum()), _SEPARATOR, np.uint8)
    for at, piece in zip(begins, pieces, strict=True):
        data[at : at + len(piece)] = piece
    order = suffix_order(data, size)
    shared = open_borders(data[order - 1], size)
    starts = np.sort(order[shared[:-1] | shared[1:]])
    piece = np.searchsorted(begins, starts, side="right") - 1
    inside = starts - begins[piece] + size <= lengths[piece]
    starts, piece = starts[inside], piece[inside]
    cuts = np.searchsorted(piece, np.arange(len(pieces) + 1))
    return [starts[a:b] - begins[k] for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]


def _covered(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches covered by windows at ascending starts."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(np.diff(starts) > size)
    return starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + size


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text: shuffles move whole texts, and their own codec sees
    rows of mixed columns."""
    codec = pa.Codec("zstd", 1)
    for part in slices(batches, "text"):
        data, borders = text_bytes(part.column("text"))
        packed = [codec.compress(data[a:b], asbytes=True) for a, b in zip(borders[:-1], borders[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("uid"), pa.array(np.diff(borders)), pa.array(packed, pa.binary())],
            names=["id", "uid", "size", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``text`` again, a few texts at a time."""
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes, packed, start = batch.column("size").to_numpy(), batch.column("packed"), 0
        part = np.cumsum(sizes) // SLICE_BYTES
        for end in np.append(np.flatnonzero(np.diff(part)) + 1, batch.num_rows):
            texts = [codec.decompress(packed[i].as_buffer(), int(sizes[i]), asbytes=True) if sizes[i] else b"" for i in range(start, end)]
            yield batch.slice(start, end - start).append_column("text", pa.array(texts, pa.binary()))
            start = int(end)


def _cut_runs(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, borders = text_bytes(part.column("text"))
            found = _runs(data, borders, size)
            if found is not None:
                text, start, n, key, content, loops = found
                yield pa.RecordBatch.from_arrays(
                    [part.column("uid").take(pa.array(text)), pa.array(start), pa.array(n),
                     pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(loops)],
                    names=["uid", "start", "n", "key", "content", "loops"])

    return run


def _cut_pieces(size: int):
    """The texts of the listed runs; for a crowded key one hash per window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(_unpack(batches), "text"):
            data, borders = text_bytes(part.column("text"))
            hashed = None
            out = {k: [] for k in ("uid", "start", "key", "copies", "piece", "windows")}
            for i, (uid, runs) in enumerate(zip(part.column("uid").to_pylist(), part.column("runs").to_pylist(), strict=True)):
                for r in runs:
                    begin = int(borders[i]) + r["start"]
                    piece = windows = None
                    if r["crowded"]:
                        hashed = hashed or SubstringHash(data)
                        at = np.arange(begin, begin + r["n"])
                        windows = hashed(at, at + size).view(np.int64)
                    else:
                        piece = data[begin : begin + r["n"] + size - 1].tobytes()
                    for k, v in (("uid", uid), ("start", r["start"]), ("key", r["key"]), ("copies", r["copies"]),
                                 ("piece", piece), ("windows", windows)):
                        out[k].append(v)
            types = {"piece": pa.binary(), "windows": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in out.items()], names=list(out))

    return run


def _shared_spans(size: int):
    """Spans of the pieces' repeated windows; rows arrive sorted by key and a
    bundle never splits a key."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        pieces = [np.frombuffer(r[3], np.uint8) for r in rows]
        out: list[tuple[int, int, int]] = []
        for (uid, start, _, _), at in zip(rows, repeated_starts(pieces, size), strict=True):
            out += [(uid, start + int(a), start + int(b)) for a, b in zip(*_covered(at, size), strict=True)]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["uid", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("uid", "start", "key", "piece")), strict=True):
                if held >= BUNDLE_BYTES and row[2] != rows[-1][2]:
                    yield solve(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield solve(rows)

    return run


def _drop_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for part in slices(_unpack(batches), "text"):
        data, borders = text_bytes(part.column("text"))
        removed, kept = [], []
        for i, spans in enumerate(part.column("spans").to_pylist()):
            text = data[borders[i] : borders[i + 1]].tobytes()
            merged: list[dict] = []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if merged and s["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                else:
                    merged.append(dict(s))
            edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(merged)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(np.diff(borders)), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
            names=["id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400,
                   max_pieces: int = MAX_PIECES) -> DataFrame:
    """Return ``id_col``, ``n_bytes``, ``removed`` (maximal byte spans, end
    exclusive) and ``kept`` (the remaining bytes) for every row of ``docs``.

    A NULL text counts as empty; texts shorter than ``min_bytes`` stay whole.
    Rows repeated in the table are copies of each other and lose their text.
    Ids may be NULL or repeat; other columns are ignored. An empty table gives
    an empty result. ``max_pieces`` bounds the pieces of one key that one task
    compares; it changes how a window is counted, never the result.
    """
    src = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    src = src.withColumn("uid", F.xxhash64("id", "text"))
    id_type = src.schema["id"].dataType.simpleString()
    packed = src.mapInArrow(_pack, f"id {id_type}, uid long, size long, packed binary")
    runs = cut_lineage(src.select("uid", "text").filter(F.octet_length("text") >= min_bytes).mapInArrow(
        _cut_runs(min_bytes), "uid long, start long, n long, key long, content long, loops boolean"))

    merged = runs.groupBy("key", "content").agg(
        F.count("*").alias("copies"), F.max("loops").alias("loops"), F.min(F.struct("uid", "start", "n")).alias("at"))
    copied = runs.join(merged.filter("copies > 1").select("key", "content"), ["key", "content"], "left_semi")
    whole = copied.select("uid", "start", (F.col("start") + F.col("n") + (min_bytes - 1)).alias("end"))

    keys = merged.groupBy("key").agg(
        F.count("*").alias("pieces"), F.max("loops").alias("any_loops")).filter("pieces > 1 or any_loops")
    unclear = merged.join(keys, "key").select(
        "at.*", "key", "copies", (F.col("pieces") > max_pieces).alias("crowded"))
    listed = unclear.groupBy("uid").agg(F.collect_list(F.struct("start", "n", "key", "copies", "crowded")).alias("runs"))
    pieces = cut_lineage(packed.filter(F.col("size") >= min_bytes).select("uid", "size", "packed").join(listed, "uid").mapInArrow(
        _cut_pieces(min_bytes), "uid long, start long, key long, copies long, piece binary, windows array<long>"))
    shared = (
        pieces.filter("piece is not null").select("uid", "start", "key", "piece")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(_shared_spans(min_bytes), "uid long, start long, end long"))

    single = pieces.filter("windows is not null").select(
        "uid", "start", "copies", F.posexplode("windows").alias("i", "window"))
    again = single.groupBy("window").agg(F.sum("copies").alias("places")).filter("places > 1")
    counted = single.join(again, "window", "left_semi").select(
        "uid", (F.col("start") + F.col("i")).alias("start"), (F.col("start") + F.col("i") + min_bytes).alias("end"))

    spans = whole.unionByName(shared).unionByName(counted).groupBy("uid").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    return packed.join(spans, "uid", "left").select("id", "size", "packed", "spans").mapInArrow(
        _drop_spans, f"id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
    ).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after removing strings of 400 bytes that
    occur elsewhere in the corpus."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")
