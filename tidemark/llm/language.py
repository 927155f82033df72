"""Tell the language of a text with a small recurrent network over its bytes.

Two gated recurrent layers read chunks of a text, one forwards and one
backwards, and label every byte; a text's probabilities are the means over its
bytes. The network is trained in NumPy by backpropagation through time on
chunks of a bounded sample of labelled texts. Chunks of many texts advance
side by side, so one step is a few small matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import map_texts

CHUNK_BYTES = 64
HIDDEN = 8
SAMPLE_PER_LANGUAGE = 1500
CHUNKS_PER_TEXT = 4
TRAIN_STEPS = 240
UNKNOWN = "und"
_LANES = 2048


def _gate(x: np.ndarray) -> np.ndarray:
    """Piecewise linear sigmoid, in place."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


@dataclass
class Direction:
    """One recurrent layer. ``inputs`` maps a byte to the three gates' inputs,
    ``state`` multiplies the hidden state; rows are update, reset, candidate."""

    inputs: np.ndarray
    state: np.ndarray

    def forward(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, hidden, lanes) for bytes (time, lanes)."""
        n = self.state.shape[1]
        h = np.zeros((n, steps.shape[1]), np.float32)
        out = np.empty((len(steps), *h.shape), np.float32)
        for t, codes in enumerate(steps):
            x, s = self.inputs.take(codes, axis=1), self.state @ h
            gates = _gate(x[: 2 * n] + s[: 2 * n])
            update, reset = gates[:n], gates[n:]
            inner = x[2 * n :] + reset * s[2 * n :]
            new = inner / (1 + np.abs(inner))
            if keep is not None:
                keep.append((codes, h, update, reset, s[2 * n :], inner, new))
            h = h + update * (new - h)
            out[t] = h
        return out

    def backward(self, kept: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``state`` from those of the hidden states."""
        n = self.state.shape[1]
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        carry = np.zeros_like(slopes[0])
        for (codes, h, update, reset, s, inner, new), slope in zip(kept[::-1], slopes[::-1], strict=True):
            d_h = slope + carry
            d_inner = d_h * update / (1 + np.abs(inner)) ** 2
            d_update = d_h * (new - h) * 0.25 * ((update > 0) & (update < 1))
            d_reset = d_inner * s * 0.25 * ((reset > 0) & (reset < 1))
            by_state = np.concatenate([d_update, d_reset, d_inner * reset])
            by_input = np.concatenate([d_update, d_reset, d_inner])
            np.add.at(d_inputs.T, codes, by_input.T)
            d_state += by_state @ h.T
            carry = d_h * (1 - update) + self.state.T @ by_state
        return d_inputs, d_state


class ByteTagger:
    """The trained network: a language distribution for every byte."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.ways = [Direction(draw(3 * HIDDEN, 256), draw(3 * HIDDEN, HIDDEN)) for _ in range(2)]
        self.out = draw(len(languages), 2 * HIDDEN + 1)

    def _states(self, steps: np.ndarray, keep: tuple = (None, None)) -> np.ndarray:
        ahead = self.ways[0].forward(steps, keep[0])
        back = self.ways[1].forward(steps[::-1], keep[1])[::-1]
        return np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], axis=1)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = np.matmul(self.out, states)
        np.exp(logits - logits.max(axis=1, keepdims=True), out=logits)
        return logits / logits.sum(axis=1, keepdims=True)

    def train(self, chunks: np.ndarray, labels: np.ndarray, steps: int = TRAIN_STEPS, lanes: int = 256, rate: float = 0.02) -> None:
        """Adam on random batches; every byte of a chunk has its text's label."""
        rng = np.random.default_rng(11)
        weights = [w for way in self.ways for w in (way.inputs, way.state)] + [self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(chunks), lanes)
            codes, kept = chunks[pick].T, ([], [])
            states = self._states(codes, kept)
            error = self._probabilities(states)
            error[:, labels[pick], np.arange(lanes)] -= 1
            error *= (codes != 0)[:, None] / max(1, np.count_nonzero(codes))
            slopes = np.matmul(self.out.T, error)
            grads = [*self.ways[0].backward(kept[0], slopes[:, :HIDDEN]),
                     *self.ways[1].backward(kept[1], slopes[::-1, HIDDEN : 2 * HIDDEN]),
                     np.matmul(error, states.transpose(0, 2, 1)).sum(axis=0)]
            pace = rate * (1 - step / (steps + 1))
            for w, g, m, v in zip(weights, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def __call__(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Mean language distribution of each text (zeros for empty ones)."""
        sizes = np.diff(borders)
        chunks = -(-sizes // CHUNK_BYTES)
        text = np.repeat(np.arange(len(sizes)), chunks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start, end = borders[text] + number * CHUNK_BYTES, borders[text + 1]
        sums = np.zeros((len(sizes), len(self.languages)))
        for a in range(0, len(text), _LANES):
            at = start[a : a + _LANES] + np.arange(CHUNK_BYTES)[:, None]
            inside = at < end[a : a + _LANES]
            codes = np.where(inside, data[np.minimum(at, len(data) - 1)], 0)
            tags = self._probabilities(self._states(codes)) * inside[:, None]
            np.add.at(sums, text[a : a + _LANES], tags.sum(axis=0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def train_tagger(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 per_language: int = SAMPLE_PER_LANGUAGE) -> ByteTagger | None:
    """Train on about ``per_language`` texts of each value of ``lang_col``, with
    up to ``CHUNKS_PER_TEXT`` chunks from anywhere in each. The sample follows
    a hash of the text. Returns None if no labelled text has a letter."""
    text = F.col(text_col).cast("string")
    labelled = docs.filter(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}")).select(F.col(lang_col).alias("lang"), text.alias("text"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = lambda salt: F.pmod(F.xxhash64("text", F.lit(salt)), F.lit(1_000_003))
    start = lambda i: 1 + F.pmod(draw(i), F.greatest(F.length("text") - CHUNK_BYTES, F.lit(0)) + 1)
    rows = labelled.filter(draw(0) < F.element_at(share, F.col("lang")) * 1_000_003).select(
        "lang", *[F.substring(F.col("text"), start(i + 1), F.lit(CHUNK_BYTES)).alias(f"c{i}") for i in range(CHUNKS_PER_TEXT)]).collect()
    rows.sort()
    chunks = [(languages.index(r[0]), c.encode()[:CHUNK_BYTES]) for r in rows for c in r[1:]]
    # rare languages count as much as common ones
    seen = np.bincount([label for label, _ in chunks], minlength=len(languages))
    chunks = [c for c in chunks for _ in range(min(50, max(1, round(seen.max() / seen[c[0]]))))]
    tagger = ByteTagger(languages)
    tagger.train(np.array([np.frombuffer(c.ljust(CHUNK_BYTES, b"\0"), np.uint8) for _, c in chunks]), np.array([label for label, _ in chunks]))
    return tagger


def identify_languages(docs: DataFrame, train_on: Column, text_col: str = "text", lang_col: str = "lang",
                       keep: list[str] | None = None, out: str = "language") -> DataFrame:
    """Add ``out``, a struct ``lang`` and ``score`` (mean probability of that
    language), read from the whole text by a network trained on the rows that
    ``train_on`` selects.

    Texts that are NULL or have no letter get ``und`` with score 1, as do all
    texts if the training rows hold no labelled text. Ties go to the first
    language in sorting order.
    """
    keep = [c for c in (keep or docs.columns) if c != out]
    letters = F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(1.0).alias("score"))
    tagger = train_tagger(docs.filter(train_on), text_col, lang_col)
    if tagger is None:
        return docs.select(*keep, unknown.alias(out))
    names = np.array(tagger.languages)

    def compute(data: np.ndarray, borders: np.ndarray) -> list[dict]:
        chance = tagger(data, borders)
        best = chance.argmax(axis=1)
        return [{"lang": str(n), "score": min(1.0, float(p))} for n, p in zip(names[best], chance.max(axis=1), strict=True)]

    marked = docs.withColumn("__letters", letters)
    found = map_texts(marked, text_col, out, "struct<lang:string,score:double>", compute, [*keep, "__letters"])
    return found.withColumn(out, F.when(F.col("__letters"), F.col(out)).otherwise(unknown)).drop("__letters")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))
    found = identify_languages(docs, fold != 2, keep=["doc_id"])
    return found.select("doc_id", (fold == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
