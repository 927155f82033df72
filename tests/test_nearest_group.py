"""Filling with the category of the nearest group mean, by brute force."""

import numpy as np
import pytest

from tidemark.operators.impute import impute_nearest_group


@pytest.mark.parametrize("categories", [3, 400])
def test_equals_brute_force(spark, categories):
    rng = np.random.default_rng(categories)
    rows = [(i, int(rng.integers(0, 3)), f"c{rng.integers(0, categories)}" if rng.random() < 0.7 else None,
             round(float(rng.exponential(20)), 1)) for i in range(3000)]
    rows += [(9001, None, None, 3.0), (9002, 1, None, None), (9003, 7, None, 3.0), (9004, 2, "c0", None), (9005, 0, None, 1e9)]
    df = spark.createDataFrame(rows, "id long, grp int, cat string, fare double")
    found = {r.id: r.cat for r in impute_nearest_group(df, "cat", "grp", "fare").collect()}
    fares = {}
    for _, grp, cat, fare in rows:
        if grp is not None and cat is not None and fare is not None:
            fares.setdefault(grp, {}).setdefault(cat, []).append(fare)
    assert len(found) == len(rows)
    for key, grp, cat, fare in rows:
        if cat is None and fare is not None and grp in fares:
            far = {c: abs(np.mean(v) - fare) for c, v in fares[grp].items()}
            nearest = min(far.values())
            assert far[found[key]] == pytest.approx(nearest, abs=1e-9)
        else:
            assert found[key] == cat


def test_ties_go_to_the_lowest_category(spark):
    rows = [(1, 1, "b", 10.0), (2, 1, "c", 20.0), (3, 1, "a", 20.0), (4, 1, None, 15.0), (5, 1, None, 16.0), (6, 2, "z", 10.0)]
    df = spark.createDataFrame(rows, "id long, grp int, cat string, fare double")
    found = {r.id: r.cat for r in impute_nearest_group(df, "cat", "grp", "fare").collect()}
    assert found[4] == "a" and found[5] == "a" and len(found) == 6
