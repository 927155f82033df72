"""Score texts with a word-pair language model held in blocks of a Bloom filter.

Texts are packed into parts. Each part sends its distinct words and
neighbouring pairs, with their counts in the training texts, to the block that
their hash names. A block adds up the counts, quantises them to powers of two,
and holds one entry for each level that an n-gram reaches. It answers every
part with the levels of the n-grams that the part sent. All n-grams are held:
the number of blocks grows with the texts, the size of a block does not.

The model mixes a pair's relative frequency with the smoothed frequency of the
word. The weight of the mixture depends on how often the first word was seen. A
token's probability so depends on three levels alone, and a text is scored from
the number of its tokens with each combination. The same numbers, summed over
all training texts, set the weights.

The blocks also answer with exact word counts, for the plain word model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text import SubstringHash, lower, mix, not_space, per_text, slices, text_bytes, word_spans
from tidemark.session import cut_lineage

BITS_PER_ENTRY = 24
PROBES = 6
LEVELS = 40
PART_BYTES = 12 << 20
BLOCK_BYTES = 16 << 20
_ROW_BYTES = 16
_SHIFT = 1 << 15  # codes are kept in two bytes
_END = np.uint64(0x5851F42D4C957F2D)
_LEVEL, _PROBE = 0xA24BAED4963EE407, 0x9FB21C651E98DF25


def tokens(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its closing end mark, and the n + 1
    borders of the texts' tokens."""
    data = lower(data)
    starts, ends = word_spans(data, borders, not_space())
    of_text = per_text(starts, borders)
    return np.insert(SubstringHash(data)(starts, ends), of_text[1:], _END), of_text + np.arange(len(of_text))


def pairs(words: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the first of a text follows
    an end mark. 48 bits tell billions of pairs apart, and zeros cost no room."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[of_text[:-1]] = _END
    return mix(before * np.uint64(3) + words) & ~np.uint64(0xFFFF)


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _bits(grams: np.ndarray, level: int, probe: int, sizes: np.ndarray) -> np.ndarray:
    h = mix(grams + np.uint64((level * _LEVEL + probe * _PROBE) % (1 << 64)))
    return ((h >> np.uint64(32)) * sizes >> np.uint64(32)).astype(np.int64)


def filter_part(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """One bucket's share of the filter: every n-gram at every level from 1 to
    1 + floor(log2(count))."""
    level = np.frexp(counts.astype(float))[1]
    size = max(64, -(-int(level.sum()) * BITS_PER_ENTRY // 8) * 8)
    held = np.zeros(size, bool)
    for j in range(1, int(level.max(initial=0)) + 1):
        for probe in range(PROBES):
            held[_bits(grams[level >= j], j, probe, np.uint64(size))] = True
    return np.packbits(held, bitorder="little").tobytes()


@dataclass
class CountFilter:
    """The filter's buckets end to end. ``sizes`` are in bits."""

    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, parts: list[bytes]) -> CountFilter:
        return cls(np.frombuffer(b"".join(parts), np.uint8), np.array([8 * memoryview(p).nbytes for p in parts], np.uint64))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level up to which each n-gram is held, 0 if none."""
        bucket = _bucket(grams, len(self.sizes))
        start, size = (np.cumsum(self.sizes) - self.sizes).astype(np.int64)[bucket], self.sizes[bucket]
        level, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
        for j in range(1, LEVELS):
            for probe in range(PROBES):
                at = start[left] + _bits(grams[left], j, probe, size[left])
                left = left[self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1]
            if not len(left):
                break
            level[left] = j
        return level


#: Middle of the counts that each level stands for.
_VALUE = np.append(0.0, (1.5 * 2.0 ** np.arange(LEVELS)) - 0.5)


@dataclass
class PairModel:
    """Probability of a token from three levels: of the word before it, of the
    pair and of the word, as one code. ``weights`` of the pair frequency, by
    level of the first word."""

    total: int
    distinct: int
    weights: np.ndarray

    def parts(self, codes: np.ndarray, own: float = 0.0):
        """Smoothed word frequency, pair frequency, and level of the first
        word for each code; ``own`` is taken off the counts of pairs."""
        before, pair, word = np.unravel_index(codes, (LEVELS,) * 3)
        word = (_VALUE[word] + 1) / (self.total + self.distinct + 1)
        pair = np.maximum(_VALUE[pair] - own, 0)
        return word, np.minimum(pair / np.maximum(_VALUE[before] - own, 1), 1), before

    def fit_weights(self, codes: np.ndarray, times: np.ndarray, steps: int = 30) -> None:
        """Deleted interpolation: on the training tokens, ``times`` of each
        code, with each token's own occurrence taken off, by
        expectation-maximisation."""
        word, pair, before = self.parts(codes, own=1.0)
        seen = np.bincount(before, times, len(self.weights))
        for _ in range(steps):
            share = self.weights[before] * pair
            share /= share + (1 - self.weights[before]) * word
            self.weights = (np.bincount(before, share * times, len(self.weights)) + 0.1) / (seen + 1)
        self.weights[0] = 0

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of a token of each code."""
        word, pair, before = self.parts(codes)
        weight = self.weights[before]
        return np.log10(weight * pair + (1 - weight) * word)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``PART_BYTES`` of text, each as one compressed
    Arrow stream."""

    def packed(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for part in held:
                stream.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([size], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["bytes", "rows"])

    held, size = [], 0
    for part in slices(batches, "__text"):
        held.append(part)
        size += int(text_bytes(part.column("__text"))[1][-1]) + _ROW_BYTES * part.num_rows
        if size >= PART_BYTES:
            yield packed(held, size)
            held, size = [], 0
    if held:
        yield packed(held, size)


def _distinct(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in order, and the sums of their counts."""
    order = np.argsort(grams)
    grams = grams[order]
    new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[new], np.add.reduceat(counts[order], new) if len(new) else counts[:0]


def _to_planes(grams: np.ndarray) -> bytes:
    """All first bytes, all second bytes and so on: the leading ones of sorted
    hashes hardly change, and compress well side by side."""
    return grams.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _send(blocks: int):
    """Each part's distinct n-grams by block, with their counts in its
    training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch.column("part"), batch.column("rows"), strict=True):
                held = []
                for texts in pa.ipc.open_stream(rows.as_buffer()):
                    words, of_text = tokens(*text_bytes(texts.column("__text")))
                    train = texts.column("__train").to_numpy(zero_copy_only=False)
                    held.append((words, pairs(words, of_text), np.repeat(train, np.diff(of_text))))
                train = np.concatenate([x[2] for x in held]).astype(np.int32)
                columns = [pa.array(range(blocks), pa.int32()), pa.array([part.as_py()] * blocks, pa.int64())]
                for n in (0, 1):
                    grams, counts = _distinct(np.concatenate([x[n] for x in held]), train)
                    cut = np.searchsorted(_bucket(grams, blocks), np.arange(blocks + 1))
                    for x, to_bytes in ((grams, _to_planes), (counts.astype("<i4"), np.ndarray.tobytes)):
                        columns.append(pa.array([to_bytes(x[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["block", "part", "words", "word_counts", "pairs", "pair_counts"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Build one block and look up what each part sent to it. The first answer
    carries the block's number of training tokens and of distinct words."""
    sent = {n: table.column(n).to_pylist() for n in ("words", "word_counts", "pairs", "pair_counts")}
    asked = [[_from_planes(x) for x in sent[n]] for n in ("words", "pairs")]
    (words, counts), (pair, pair_counts) = (
        _distinct(np.concatenate(grams), np.frombuffer(b"".join(sent[n]), "<i4").astype(np.int64))
        for grams, n in zip(asked, ("word_counts", "pair_counts"), strict=True))
    grams, all_counts = np.concatenate([words, pair]), np.concatenate([counts, pair_counts])
    held = CountFilter.of([filter_part(grams[all_counts > 0], all_counts[all_counts > 0])])
    levels = lambda x: held.levels(x).astype(np.uint8).tobytes()
    once = lambda x: pa.array([int(x)] + [0] * (table.num_rows - 1), pa.int64())
    return pa.table({
        "part": table.column("part"), "block": table.column("block"),
        "counts": pa.array([counts[np.searchsorted(words, x)].tobytes() for x in asked[0]], pa.binary()),
        "words": pa.array([levels(x) for x in asked[0]], pa.binary()), "pairs": pa.array([levels(x) for x in asked[1]], pa.binary()),
        "total": once(counts.sum()), "distinct": once((counts > 0).sum())})


def _combine(names: list[str]):
    """The rows of each part, with the sums of the plain word model and the
    number of tokens of each code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, answers in zip(batch.column("rows"), batch.column("answers"), strict=True):
                answers = sorted(answers.as_py(), key=lambda x: x["block"])
                found = lambda n, kind, answers=answers: np.frombuffer(b"".join(x[n] for x in answers), kind)
                texts = list(pa.ipc.open_stream(rows.as_buffer()))
                made = [tokens(*text_bytes(x.column("__text"))) for x in texts]
                ends = np.cumsum([len(words) for words, _ in made])[:-1]
                at = np.unique(np.concatenate([words for words, _ in made]), return_inverse=True)[1]
                counts, word = np.split(found("counts", np.int64)[at], ends), np.split(found("words", np.uint8)[at], ends)
                at = np.unique(np.concatenate([pairs(*x) for x in made]), return_inverse=True)[1]
                pair = np.split(found("pairs", np.uint8)[at], ends)
                for i, part in enumerate(texts):
                    sums = _sums(made[i][1], counts[i], word[i].astype(np.int64), pair[i])
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], sums], names=names)

    return run


def _sums(of_text: np.ndarray, counts: np.ndarray, word: np.ndarray, pair: np.ndarray) -> pa.StructArray:
    first, n = of_text[:-1], len(of_text) - 1
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[first] = word[-1]  # an end mark, as before every text
    key, times = np.unique(np.ravel_multi_index((np.repeat(np.arange(n), np.diff(of_text)), before, pair, word), (n, *(LEVELS,) * 3)), return_counts=True)
    again = -(-times // 127)  # a code with more tokens than a byte can tell stands several times
    key, times = np.repeat(key, again), np.repeat(times - 127 * (again - 1), again)
    times[np.diff(key, append=-1) == 0] = 127
    cut = pa.array(np.searchsorted(key, np.arange(n + 1) * LEVELS**3), pa.int32())
    lists = [pa.ListArray.from_arrays(cut, pa.array(x)) for x in ((key % LEVELS**3 - _SHIFT).astype(np.int16), times.astype(np.int8))]
    columns = [np.diff(of_text), np.add.reduceat((counts > 0).astype(np.int64), first), np.add.reduceat(np.log10(counts + 1.0), first)]
    return pa.StructArray.from_arrays([*map(pa.array, columns), *lists], names=["n_tokens", "n_known", "logs", "codes", "times"])


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(LEVELS**3)
    for batch in batches:
        codes, times = (batch.column(n).flatten().to_numpy() for n in ("codes", "times"))
        sums += np.bincount(codes.astype(np.int64) + _SHIFT, times, len(sums))
    codes = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(sums[codes].astype(np.int64))], names=["code", "times"])


def score_texts(docs: DataFrame, train_on: Column, text_col: str = "text", keep: list[str] | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (plain
    word model, add-one smoothing) and ``score`` (pair model), both as log10
    probability of the whole text, learned from the rows that ``train_on``
    selects.

    A NULL or empty text is its end mark alone. Without training rows every
    token is unknown. A block of the filter serves at most ``block_bytes`` of
    text on average.
    """
    spark = docs.sparkSession
    keep = list(keep or docs.columns)
    src = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(train_on, F.lit(False)).alias("__train"),
                      F.col(f"`{text_col}`").cast("string").alias("__text"))
    parts = cut_lineage(src.mapInArrow(_pack, "bytes long, rows binary").withColumn("part", F.monotonically_increasing_id()))
    size = parts.agg(F.sum("bytes")).first()[0] or 0
    blocks = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // block_bytes))
    sent = parts.select("part", "rows").mapInArrow(
        _send(blocks), "block int, part long, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = cut_lineage(sent.groupBy("block").applyInArrow(
        _answer, "part long, block int, counts binary, words binary, pairs binary, total long, distinct long"))
    total, distinct = (x or 0 for x in answers.agg(F.sum("total"), F.sum("distinct")).first())

    by_part = answers.groupBy("part").agg(F.collect_list(F.struct("block", "counts", "words", "pairs")).alias("answers"))
    sums = T._parse_datatype_string("struct<n_tokens:long,n_known:long,logs:double,codes:array<short>,times:array<byte>>")
    schema = T.StructType([*src.schema.fields[:-1], T.StructField("__lm", sums)])
    found = cut_lineage(parts.join(by_part, "part").select("rows", "answers").mapInArrow(_combine(schema.names), schema))

    model = PairModel(total, distinct, np.full(LEVELS, 0.3))
    seen = found.filter("__train").select("__lm.codes", "__lm.times").mapInArrow(_count_codes, "code int, times long").groupBy("code").agg(
        F.sum("times").alias("times")).orderBy("code").toArrow()
    model.fit_weights(seen.column("code").to_numpy(), seen.column("times").to_numpy())
    logs = model(np.arange(LEVELS**3))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, times = batch.column("codes"), batch.column("times")
                each = logs[codes.flatten().to_numpy().astype(np.int64) + _SHIFT] * times.flatten().to_numpy()
                first = codes.offsets.to_numpy()[:-1] - codes.offsets[0].as_py()
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(np.add.reduceat(each, first))], names=names)

    norm = float(np.log10(total + distinct + 1))
    known = found.select(
        *[F.col(f"`{c}`") for c in keep], "__lm.n_tokens", "__lm.n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("__lm.logs") - F.col("__lm.n_tokens") * norm).alias("base_score"), "__lm.codes", "__lm.times")
    schema = T.StructType([*known.schema.fields[:-2], T.StructField("score", T.DoubleType())])
    names = schema.names
    return known.mapInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_texts(docs, ~held_out, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
