"""Periodic runs against brute force on small invented texts."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.periodic import collapse_repetition, strongest

SCHEMA = "doc_id long, text string, runs string, __text string"


def all_runs(words):
    """(start, length, period) of every maximal run with four repeats and six words."""
    out = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start : start + length]
            if end > start and length >= max(6, 4 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                out.add((start, length, period))
            start = max(end, start + 1)
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = []
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            base = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 9))]
            words += (base * 12)[: rng.randrange(1, 60)]
        made.append(rng.choice([" ", "\n", " \t "]).join(words))
    long = " ".join(["one two three"] * 9_000 + [f"w{i}" for i in range(9_000)])
    return [*made, made[3], long, "", None, "  ", "é é é é é é", "non breaking " * 8, "x " * 5, " y" * 6]


def test_runs_and_collapsed_texts_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in collapse_repetition(docs).withColumn("top", strongest(F.col("repetition.runs"))).collect()}
    assert len(found) == len(texts) and found[0].runs == "clash"
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words) if len(words) < 10_000 else [(0, 27_000, 3)]
        got = found[i].repetition
        assert got.n_words == len(words)
        assert [(r.start, r.length, r.period) for r in got.runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (found[i].top and tuple(found[i].top)) == best


def test_empty_table(spark):
    assert collapse_repetition(spark.createDataFrame([], SCHEMA)).collect() == []
