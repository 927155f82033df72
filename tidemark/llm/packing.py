"""Pack tokenized documents into training sequences of bounded length.

Each task packs its own documents best fit, longest first, and emits the bins
that are nearly full. The others travel on as items of their own: fewer tasks
each gather the underfull bins of several and pack them again, until one task
can hold the rest or merging no longer helps.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import slices
from tidemark.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_ID = 1
FULL_SHARE = 0.998
BINS_PER_TASK = 50_000
_CACHED_WORDS = 300_000
_BIN = "fill int, members array<struct<id:{id},piece:int,start:long,length:long,ids_crc32:long>>"


class _Ids:
    """Token ids of texts, as little-endian 32-bit bytes. No token spans a
    blank, so each distinct word is encoded once and looked up after that."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(code.ids, "<u4").tobytes() for w, code in zip(words, found, strict=True)}

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """As ``_encode``, for words of letters only: they are encoded as one
        text and told apart by their end marks."""
        out: dict[str, bytes] = {}
        for i in range(0, len(words), 256):
            part = words[i : i + 256]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) != len(part):  # a letter whose lower case is no single letter
                out |= self._encode(part)
                continue
            code = ids.tobytes()
            out |= {w: code[a:b] for w, a, b in zip(part, [0, *ends[:-1].tolist()], ends.tolist(), strict=True)}
        return out

    def __call__(self, texts: list[str]) -> list[bytes]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        ids, letters, marked, other = self.known, [], [], []
        for word in set().union(*words):
            if word in ids:
                continue
            stem = word if word.isalpha() else word.rstrip(".,;:!?")
            if not stem.isalpha():
                other.append(word)
            elif stem is word or stem == word:
                letters.append(word)
            else:
                marked.append((word, stem, word[len(stem) :]))
        if letters or marked or other:
            if len(ids) > _CACHED_WORDS:  # frequent words came early and stay
                ids = dict(ids)
            needed = {part for _, stem, marks in marked for part in (stem, marks) if part not in ids}
            other += [w for w in needed if not w.isalpha()]
            ids |= self._encode(other)
            ids |= self._encode_letters(list({*letters, *(w for w in needed if w.isalpha())}))
            ids |= {word: ids[stem] + ids[marks] for word, stem, marks in marked}
        return [b"".join(map(ids.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _ids(path: str) -> _Ids:
    """Kept by a worker from task to task."""
    return _Ids(path)


def _pieces(tokenizer_path: str, size: int):
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _ids(tokenizer_path)
        for part in slices(batches, "text"):
            keys, rows = part.column("id"), []
            for i, ids in enumerate(encode([t or "" for t in part.column("text").to_pylist()])):
                ids += end
                for k in range(0, len(ids), 4 * size):
                    piece = ids[k : k + 4 * size]
                    rows.append((i, k // (4 * size), k // 4, len(piece) // 4, zlib.crc32(piece)))
            row, piece, start, length, crc = zip(*rows, strict=True)
            members = pa.StructArray.from_arrays(
                [keys.take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                names=["id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(length, pa.int32()), pa.ListArray.from_arrays(pa.array(range(len(rows) + 1), pa.int32()), members)],
                names=["fill", "members"])

    return run


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins as lists of item numbers: items go, longest first, to the fullest
    bin with room, else to a new one."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[place].append(item)
        else:
            room, place = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(place)
            open_rooms |= 1 << (room - size)
    return bins


def _pack(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        fill = table.column("fill").to_numpy()
        bins = best_fit(fill.tolist(), capacity)
        order = np.array([i for b in bins for i in b], np.int64)
        ends = np.cumsum([len(b) for b in bins])
        members = table.column("members").combine_chunks().take(pa.array(order))
        borders = members.offsets.to_numpy() - members.offsets[0].as_py()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.add.reduceat(fill[order], np.append(0, ends[:-1])), pa.int32()),
             pa.ListArray.from_arrays(pa.array(borders[np.append(0, ends)], pa.int32()), members.flatten())],
            names=["fill", "members"])

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``id_col``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` of the piece in its sequence.

    A document is its token ids and an end id; a NULL or empty text is the end
    id alone. Only documents beyond ``capacity`` tokens are cut. Repeated rows
    are packed each; an empty table gives no sequence. ``tokenizer_path`` must
    be readable on every worker.
    """
    src = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = _BIN.format(id=src.schema["id"].dataType.simpleString())
    full = int(capacity * FULL_SHARE)
    pieces, pack = _pieces(tokenizer_path, capacity), _pack(capacity)
    # one step for both, as each mapInArrow keeps a worker process of its own per task
    bins = cut_lineage(src.mapInArrow(lambda batches: pack(pieces(batches)), schema))
    done, rest = [bins.filter(F.col("fill") >= full)], bins.filter(F.col("fill") < full)
    left = rest.count()
    while left:
        tasks = -(-left // BINS_PER_TASK)
        bins = cut_lineage(rest.repartition(tasks).mapInArrow(_pack(capacity), schema))
        rest = bins.filter(F.col("fill") < full)
        before, left = left, rest.count()
        if tasks == 1 or left > 0.95 * before:
            done.append(bins)
            break
        done.append(bins.filter(F.col("fill") >= full))
    packed = reduce(DataFrame.unionAll, done).withColumn("sequence_id", F.monotonically_increasing_id())
    offsets = F.transform("members", lambda m, i: F.struct(m.alias("m"), F.aggregate(
        F.slice("members", 1, i), F.lit(0).cast("long"), lambda n, x: n + x["length"]).alias("offset")))
    return packed.select("sequence_id", F.explode(offsets).alias("p")).select(
        F.col("p.m.id").alias(id_col), "p.m.piece", "p.m.start", "p.m.length", "p.m.ids_crc32", "sequence_id", "p.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
