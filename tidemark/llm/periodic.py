"""Periodic runs of words, found by matching blocks inside their own text.

Per slice of texts the words stand end to end, each numbered apart for every
text, and are put into a suffix array by prefix doubling. After the round for
``L`` words, all places of a block of ``L`` words form one interval of that
array. A run of period p holds a block of ``L`` words, aligned to multiples of
``L`` with p <= L <= 2 p, and the same block again p words before or after it.
Its places around the block form a progression whose difference is p. The
closest place on either side is the range successor or predecessor of the
block's own place in the interval, which a wavelet tree over the suffix array
answers. Hashes of word sequences then extend each candidate to both sides.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import SubstringHash, map_texts, mix, not_space, per_text, word_spans

MIN_WORDS = 6
MIN_REPEATS = 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_BASE = 0x9E3779B97F4A7C15


class WaveletTree:
    """Ranks and selections in any interval of an array of small integers."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            one = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(one) // 64 * 8 + 8, np.uint8)
            packed[: (len(one) + 7) // 8] = np.packbits(one, bitorder="little")
            bits = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((bit, bits, before, len(one) - int(before[-1])))
            values = np.concatenate([values[~one], values[one]])

    @staticmethod
    def _ones(bits: np.ndarray, before: np.ndarray, end: np.ndarray) -> np.ndarray:
        part = bits[end >> 6] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        return before[end >> 6] + np.bitwise_count(part)

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries of ``[low, high)`` are less than ``value``."""
        found = np.zeros(len(low), np.int64)
        for bit, bits, before, zeros in self.levels:
            low1, high1 = self._ones(bits, before, low), self._ones(bits, before, high)
            up = (value >> bit & 1).astype(bool)
            found += np.where(up, high - high1 - low + low1, 0)
            low, high = np.where(up, zeros + low1, low - low1), np.where(up, zeros + high1, high - high1)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The entry with ``nth`` smaller ones in ``[low, high)``."""
        value = np.zeros(len(low), np.int64)
        for bit, bits, before, zeros in self.levels:
            low1, high1 = self._ones(bits, before, low), self._ones(bits, before, high)
            less = high - high1 - low + low1
            up = nth >= less
            nth = np.where(up, nth - less, nth)
            value |= up.astype(np.int64) << bit
            low, high = np.where(up, zeros + low1, low - low1), np.where(up, zeros + high1, high - high1)
        return value


def repeated_blocks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``words``, and (start, length, low, high) of every
    aligned block of 2, 4, 8, ... words that occurs again: its places are the
    entries ``[low, high)`` of the array."""
    n = len(words)
    suffixes = np.argsort(words, kind="stable")
    first = np.concatenate([[True], np.diff(words[suffixes]) != 0])
    rank = np.empty(n, np.int64)
    rank[suffixes] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    size = np.bincount(rank, minlength=n)
    open_, width, blocks = np.flatnonzero(size[rank] > 1), 1, []
    equal = np.append(rank[1:] == rank[:-1], False)
    while len(open_):
        after = np.where(open_ + width < n, rank[np.minimum(open_ + width, n - 1)] + 1, 0)
        order = np.argsort(rank[open_] * (n + 1) + after, kind="stable")
        open_, after = open_[order], after[order]
        old = rank[open_]
        fresh = np.concatenate([[True], np.diff(old) != 0])
        at = np.arange(len(open_))
        slot = old + at - np.maximum.accumulate(np.where(fresh, at, 0))
        suffixes[slot] = open_
        rank[open_] = np.maximum.accumulate(np.where(fresh | np.append(True, np.diff(after) != 0), slot, 0))
        width *= 2
        size = np.bincount(rank[open_], minlength=n)
        open_ = open_[size[rank[open_]] > 1]
        aligned = open_[open_ % width == 0]
        if width == 2:  # only runs of one repeated word need blocks this short
            aligned = aligned[equal[aligned]]
        blocks.append(np.stack([aligned, np.full(len(aligned), width), rank[aligned], rank[aligned] + size[rank[aligned]]]))
    return suffixes, np.concatenate(blocks, axis=1) if blocks else np.zeros((4, 0), np.int64)


def _extend(equal, most: np.ndarray) -> np.ndarray:
    """The largest number up to ``most`` for which ``equal(number)`` holds."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = equal(middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def periodic_runs(words: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """(start, length, period) of all maximal runs by start and period. The
    hashes in ``words`` differ between texts, whose first words ``borders``
    lists, the end included."""
    if len(words) < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    suffixes, (start, width, low, high) = repeated_blocks(words)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    tree = WaveletTree(suffixes)
    own = tree.count_below(low, high, start)
    later, earlier = own + 1 < high - low, own > 0
    period = np.concatenate([
        tree.smallest(low[later], high[later], own[later] + 1) - start[later],
        start[earlier] - tree.smallest(low[earlier], high[earlier], own[earlier] - 1)])
    start, width = (np.concatenate([x[later], x[earlier]]) for x in (start, width))
    start, period = np.unique(np.stack([start, period])[:, period <= width], axis=1)
    powers = np.full(len(words), _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])

    def same(a: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` equal those one period later."""
        return (sums[a + length] - sums[a]) * powers[period] == sums[a + period + length] - sums[a + period]

    text = np.searchsorted(borders, start, side="right")
    right = _extend(lambda n: same(start, n), borders[text] - start - period)
    left = _extend(lambda n: same(start - n, n), start - borders[text - 1])
    runs = np.stack([start - left, left + right + period, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * period)], axis=0)


def _collapse(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """Runs and collapsed text of each text of a slice."""
    starts, ends = word_spans(data, borders, not_space())
    firsts = per_text(starts, borders)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(firsts))
    words = mix(SubstringHash(data)(starts, ends) + mix(text.astype(np.uint64) + np.uint64(1)))
    runs = periodic_runs(words, firsts)
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(gone)[:-1] == 0
    kept = []
    for i in range(len(borders) - 1):
        a, b = firsts[i], firsts[i + 1]
        parts = data[borders[i] : borders[i + 1]].tobytes().split()
        kept.append(b" ".join(parts if keep[a:b].all() else compress(parts, keep[a:b])))
    offsets = np.searchsorted(runs[:, 0], firsts).astype(np.int32)
    runs[:, 0] -= firsts[np.searchsorted(firsts, runs[:, 0], side="right") - 1]
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(_RUN)))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(firsts)), listed, pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])


def collapse_repetition(docs: DataFrame, text_col: str = "text", out: str = "repetition") -> DataFrame:
    """``docs`` with a struct ``out`` in place of the text: ``n_words``,
    ``runs`` and ``collapsed``.

    Words are separated by ASCII white space. A run is a longest stretch of
    words that repeats with its smallest period at least four times over and
    has six words or more; ``runs`` lists start (word number from 0), length
    and period by start, then period. ``collapsed`` joins by one space the words
    that no run holds after its first period. NULL and empty texts have no
    words and an empty collapsed text; repeated rows are treated alike. A
    column already named ``out`` gives way.
    """
    kind = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
    return map_texts(docs, text_col, out, kind, _collapse, [c for c in docs.columns if c != text_col])


def strongest(runs: Column) -> Column:
    """The run with the most repeats (length over period); ties go to the
    smallest start, then the smallest period. NULL without runs."""
    order = F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    return F.when(order.isNotNull(), F.struct(
        (-order["start"]).alias("start"), order["length"].alias("length"), (-order["period"]).alias("period")))
