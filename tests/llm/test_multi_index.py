"""Approximate neighbours against brute force on small invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import multi_index

SCHEMA = "vec_id long, embedding array<double>, cell string, vector int"


def true_neighbours(rows, query, k):
    """Ids and distances by brute force; an id counts by its closest vector."""
    best = {}
    for mine in (np.array(v) for i, v in rows if i == query):
        for other, vector in rows:
            if other != query:
                far = float(np.sqrt(((np.array(vector) - mine) ** 2).sum()))
                best[other] = min(far, best.get(other, np.inf))
    return sorted((far, other) for other, far in best.items())[:k]


@pytest.fixture(scope="module")
def vectors():
    """Five groups of points, one point held by many ids, repeated rows and ids."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6)) * 4
    rows = [(i, (centres[i % 5] + rng.normal(size=6)).tolist()) for i in range(400)]
    rows += [(1000 + i, [1.0] * 6) for i in range(60)]
    return [*rows, rows[7], (20, [0.5] * 6)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    unusable = [(None, [1.0] * 6), (9001, None), (9002, [0.0] * 6), (9003, [1.0] * 5 + [None]), (9004, [1.0] * 5 + [float("nan")]),
                (9005, [1.0] * 5 + [float("inf")]), (9006, []), (9007, [1.0, 2.0])]
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in [*vectors, *unusable]], SCHEMA)


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_whole_tables_give_the_true_neighbours(table, vectors):
    got = found(multi_index.nearest(table, F.col("vec_id") % 20 == 0, k=5))
    assert set(got) == {i for i, _ in vectors if i % 20 == 0}
    for query, ranked in got.items():
        expected = true_neighbours(vectors, query, 5)
        assert [r[0] for r in ranked] == [1, 2, 3, 4, 5]
        assert [r[1] for r in ranked] == [i for _, i in expected]
        assert [r[2] for r in ranked] == pytest.approx([far for far, _ in expected], abs=1e-12)


def test_short_searches_in_small_blocks_meet_most_neighbours(table, vectors, monkeypatch):
    for name, value in {"LEAST_READ": 6, "BLOCK_ROWS": 16, "BLOCK_QUERIES": 4, "PROBES": 64}.items():
        monkeypatch.setattr(multi_index, name, value)
    got = found(multi_index.nearest(table, F.col("vec_id") % 5 == 0, k=5))
    met = [len({i for _, i in true_neighbours(vectors, q, 5)} & {r[1] for r in ranked}) for q, ranked in got.items()]
    assert np.mean(met) / 5 > 0.9


def test_cells_come_by_ascending_distance():
    rng = np.random.default_rng(0)
    index = multi_index.MultiIndex(rng.normal(size=(300, 4)), 1600)
    index.rows[:] = 1
    left, right = (d[0] for d in index.distances(rng.normal(size=(1, 4))))
    visited = list(index.visit(left, right))
    assert sorted(visited) == list(range(index.size**2))
    far = [left[c // index.size] + right[c % index.size] for c in visited]
    assert far == sorted(far)


def test_crowded_cells_take_several_blocks(monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK_ROWS", 10)
    index = multi_index.MultiIndex(np.random.default_rng(0).normal(size=(50, 4)), 64)
    index.rows[:4] = [6, 35, 4, 7]
    index.deal()
    held = {}
    for cell in range(4):
        for part in range(index.parts[cell]):
            held.setdefault(int(index.first[cell]) + part, []).append(index.rows[cell] / index.parts[cell])
    assert max(held) < index.blocks and all(sum(rows) <= 10 for rows in held.values())


def test_few_or_no_rows(spark, table):
    assert multi_index.nearest(table.limit(0), F.lit(True)).collect() == []
    assert multi_index.nearest(table.filter("vec_id > 9000"), F.lit(False)).collect() == []
    assert found(multi_index.nearest(table.filter("vec_id in (1, 2, 3)"), F.col("vec_id") == 1)).keys() == {1}
    one = spark.createDataFrame([(5, [1.0], "a", 1)], SCHEMA)
    assert multi_index.nearest(one, F.lit(True)).collect() == []
