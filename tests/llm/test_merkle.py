"""Proofs of a dataset tree against a tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

SCHEMA = "doc_id long, grp string, text string, rank int, node string"
FIELDS = ["doc_id", "grp", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(nodes):
    """The top of a tree and the siblings of every leaf on the way to it."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        tops, below = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for at in range(len(run)):
                for i in held[start + at]:
                    paths[i].append(("".join(run[:at]), "".join(run[at + 1 :])))
            tops.append(digest(*run))
            below.append(sum(held[start : start + 16], []))
        nodes, held = tops, below
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        inner[name] = tree([leaf(r) for r in groups[name]])
    root, above = tree([inner[name][0] for name in names])
    return sorted((str(row[0]), leaf(row), inner[name][0], root, path + up)
                  for name, up in zip(names, above) for row, path in zip(groups[name], inner[name][1]))


@pytest.fixture(scope="module")
def rows():
    """One large group, many small ones, NULLs, repeated rows and ids, a long text."""
    rng = random.Random(5)
    rows = [(i, "hot", f"text {rng.random()}", 1, "clash") for i in range(1100)]
    rows += [(5000 + i, rng.choice(["a", "b", "é", "Z", f"own{i}"]), "x" * rng.randrange(9), 1, "clash") for i in range(60)]
    return [*rows, rows[3], (3, "hot", "another text", None, None), (None, None, None, None, None), (7, None, "", 1, ""),
            (8, "long", "é" * 300_000, 1, "")]


@pytest.mark.parametrize("digits", [1, 3])
def test_proofs_equal_a_plain_tree(spark, rows, digits, monkeypatch):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    found = merkle.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(7), "doc_id", "grp", FIELDS)
    assert found.columns == ["doc_id", "proof"]
    got = sorted((str(r.doc_id), r.proof.leaf, r.proof.subroot, r.proof.root, [tuple(x) for x in r.proof.path]) for r in found.collect())
    assert got == expected(rows)


def test_folding_tells_changed_rows(spark, rows):
    frame = spark.createDataFrame(rows[:40], SCHEMA).withColumn("copy", merkle.row_digest(
        [F.col("doc_id"), F.col("grp"), F.when(F.col("doc_id") == 9, F.lit("changed")).otherwise(F.col("text"))]))
    proved = merkle.prove_rows(frame, "doc_id", "grp", FIELDS, keep=["copy"])
    wrong = proved.filter(merkle.fold(F.col("copy"), F.col("proof.path")) != F.col("proof.root")).collect()
    assert [r.doc_id for r in wrong] == [9]


def test_single_row_and_empty_table(spark, rows):
    frame = spark.createDataFrame(rows[:1], SCHEMA)
    only = merkle.prove_rows(frame, "doc_id", "grp", FIELDS).first().proof
    assert only.leaf == only.subroot == only.root == leaf(rows[0]) and only.path == []
    assert merkle.prove_rows(frame.limit(0), "doc_id", "grp", FIELDS).collect() == []
