"""Columns of texts as flat byte arrays, and hashes of substrings and words.

Tasks that read whole texts work on slices of an Arrow batch: the texts of a
slice lie end to end in one byte array, so NumPy handles all of them at once
and memory follows the slice, not the partition. A text longer than the slice
size forms a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 text borders.
    NULL counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[borders[0] : borders[-1]], borders - borders[0]


def _release_memory() -> None:
    """Hand back freed memory that Arrow and the C library keep for reuse:
    later tasks run in the same worker process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU C library only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text each."""
    for batch in batches:
        _, borders = text_bytes(batch.column(text_col))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(borders, borders[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
    _release_memory()


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, _MASK, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class SubstringHash:
    """Hashes of any substrings ``data[start:end]`` from one running sum."""

    def __init__(self, data: np.ndarray):
        n = 1 << max(12, int(len(data)).bit_length())
        self.up, self.down = _powers(n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_codes()[data] * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_spans(data: np.ndarray, borders: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes marked in the 256-entry
    table ``in_word``; a text border ends a run."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = in_word[data]
    starts = np.flatnonzero((inside[1:-1] == 1) & (inside[:-2] == 0))
    ends = np.flatnonzero((inside[1:-1] == 1) & (inside[2:] == 0)) + 1
    cuts = np.unique(borders[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends


def per_text(starts: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """n + 1 borders of each text's share of ``starts`` (ascending positions)."""
    return np.searchsorted(starts, borders, side="left")


def alphanumeric() -> np.ndarray:
    """Digits, a-z and all bytes beyond ASCII, for lower-cased text."""
    table = np.zeros(256, np.int8)
    table[48:58] = table[97:123] = table[128:] = 1
    return table


def not_space() -> np.ndarray:
    """Everything but the space, tab, line and page breaks of ASCII."""
    table = np.ones(256, np.int8)
    table[[32, 9, 10, 11, 12, 13]] = 0
    return table


def map_texts(docs: DataFrame, text_col: str, out: str, out_type: str,
              compute: Callable[[np.ndarray, np.ndarray], pa.Array | list],
              keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with a column ``out`` that ``compute(data, borders)`` derives
    from each slice of texts. Only the columns in ``keep`` stay (default: all);
    a column already named ``out`` gives way."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != out]
    source = "_" * (1 + max(map(len, docs.columns)))  # longer than any name of ``docs``
    src = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").cast("string").alias(source))
    schema = T.StructType([*src.schema.fields[:-1], T.StructField(out, T._parse_datatype_string(out_type))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, source):
            made = compute(*text_bytes(part.column(source)))
            if not isinstance(made, pa.Array):  # rows or a NumPy array
                made = pa.array(made, arrow.field(out).type)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=schema.names)

    return src.mapInArrow(run, schema)
