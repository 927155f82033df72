"""Score texts for toxicity with a factorization machine over hashed words.

Besides a weight each word has a short vector, and the dot product of two
words' vectors weighs their meeting in one text: an insult and the mention of
a group can matter together where neither does alone. The machine is fitted in
NumPy on a bounded, class-balanced sample of labelled texts; words whose class
shares do not clearly differ there carry no weight and cost nothing later.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import SubstringHash, alphanumeric, lower, map_texts, per_text, slices, text_bytes, word_spans

HASH_BITS = 20
SAMPLE_PER_CLASS = 5000
MAX_TERMS = 512
FACTORS = 4
THRESHOLD = 0.3


def terms(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash slot of every word, in lower case, and its text's number."""
    data = lower(data)
    starts, ends = word_spans(data, borders, alphanumeric())
    slot = (SubstringHash(data)(starts, ends) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    return slot, np.repeat(np.arange(len(borders) - 1), np.diff(per_text(starts, borders)))


@dataclass
class FactorizationMachine:
    """``slots`` lists the hash slots with weight, in feature order."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        """``x`` has a row per text and a 0/1 column per feature."""
        pairs = (x @ self.factors) ** 2 - x @ self.factors**2
        return self.bias + x @ self.weights + pairs.sum(axis=1) / 2

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> None:
        """Adam on the whole sample, both classes with equal total weight."""
        share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
        state = [np.array([self.bias]), self.weights, self.factors]
        first, second = ([np.zeros_like(s) for s in state] for _ in range(2))
        for step in range(1, steps + 1):
            self.bias = float(state[0][0])
            error = share * (1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30))) - y)
            by_term = x.T @ error
            grads = [np.array([error.sum()]), by_term + ridge * self.weights,
                     x.T @ (error[:, None] * (x @ self.factors)) - by_term[:, None] * self.factors + ridge * self.factors]
            for s, g, m, v in zip(state, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                s -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        self.bias = float(state[0][0])

    def __call__(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        feature = np.full(1 << HASH_BITS, -1, np.int64)
        feature[self.slots] = np.arange(len(self.slots))
        slot, text = terms(data, borders)
        known = feature[slot]
        x = np.zeros((len(borders) - 1, len(self.slots)))
        x[text[known >= 0], known[known >= 0]] = 1
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        slot, text = terms(*text_bytes(part.column("text")))
        pair = np.unique(text << HASH_BITS | slot)
        cut = np.searchsorted(pair >> HASH_BITS, np.arange(part.num_rows + 1))
        slots = (pair & ((1 << HASH_BITS) - 1)).astype("<i4")
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.array([slots[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary())],
            names=["label", "slots"])


def train(texts: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine:
    """Fit on about ``per_class`` texts of each class, chosen by a hash of
    their id. ``texts`` has ``id`` and ``text``, ``labels`` has ``id`` and
    ``label`` (0 or 1, else ignored). An id labelled both ways counts as 1; of
    several texts with one id the greatest counts. Without both classes the
    score is the known class's share."""
    labels = labels.filter("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    share = lambda c: min(1.0, per_class / max(1, sizes.get(c, 0)))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    drawn = labels.filter(draw < F.when(F.col("label") == 1, share(1)).otherwise(share(0)))
    # about 2 * per_class ids at any size of the corpus, so texts are not shuffled to find their labels
    sample = texts.join(F.broadcast(drawn), "id").groupBy("id", "label").agg(F.max("text").alias("text"))
    rows = sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(
        _distinct_terms, "label int, slots binary").collect()
    rows.sort()
    prior = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    odds = float(np.log(prior / (1 - prior)))
    y = np.array([r["label"] for r in rows], float)
    if len(np.unique(y)) < 2:
        return FactorizationMachine(np.zeros(0, np.int64), odds, np.zeros(0), np.zeros((0, FACTORS)))
    has = [np.frombuffer(r["slots"], "<i4") for r in rows]
    count = lambda c: np.bincount(np.concatenate([h for h, label in zip(has, y, strict=True) if label == c]), minlength=1 << HASH_BITS)
    n = [(y == c).sum() for c in (0, 1)]
    p = [count(c) / n[c] for c in (0, 1)]
    pooled = (p[0] * n[0] + p[1] * n[1] + 1) / (n[0] + n[1] + 2)
    score = np.abs(p[1] - p[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n[0] + 1 / n[1]))
    slots = np.sort(np.argsort(-score, kind="stable")[:MAX_TERMS])
    slots = slots[score[slots] > 4]
    feature = np.full(1 << HASH_BITS, -1, np.int64)
    feature[slots] = np.arange(len(slots))
    x = np.zeros((len(rows), len(slots)))
    for i, h in enumerate(has):
        x[i, feature[h][feature[h] >= 0]] = 1
    rng = np.random.default_rng(5)
    machine = FactorizationMachine(slots, 0.0, np.zeros(len(slots)), rng.standard_normal((len(slots), FACTORS)) * 0.05)
    machine.fit(x, y)
    machine.bias += odds  # the classes weighed the same in training
    return machine


def score_toxicity(docs: DataFrame, labels: DataFrame, train_on: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", keep: list[str] | None = None, out: str = "toxicity") -> DataFrame:
    """Add ``out``, the probability (0 to 1) that the whole text is toxic.

    Learns from the rows of ``labels`` that ``train_on`` (a condition on
    ``id_col``) selects; rows without a label of 0 or 1 are ignored. NULL and
    empty texts get the score of a text without telling words.
    """
    marked = labels.filter(train_on).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    machine = train(texts, marked)
    return map_texts(docs, text_col, out, "double", lambda data, borders: machine(data, borders), keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))
    found = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), fold != 2, keep=["doc_id"])
    return found.select("doc_id", (fold == 2).alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
