"""Comparing and calibrating scored runs, against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.calibrate import calibrate, fit_calibrations, load_calibration, save_calibrations, squared_errors
from tidemark.operators.compare import compare_runs, sign_test

SCHEMA = "score_id long, run_id long, passenger_id long, split string, survived int, score double, predicted int"


@pytest.fixture(scope="module")
def rows():
    """Three runs; some passengers scored twice, run 3 trained on all but one."""
    rng, rows = np.random.default_rng(2), []
    for run in (1, 2, 3):
        for passenger in rng.permutation(300)[:220]:
            for _ in range(1 + int(rng.random() < 0.1)):
                split = "train" if run == 3 else str(rng.choice(["train", "val", "test"], p=[0.2, 0.4, 0.4]))
                survived = int(passenger % 3 == 0)
                score = round(float(np.clip(rng.normal(0.4 + 0.2 * survived, 0.2), 0, 1)), 2)
                rows.append((len(rows), run, int(passenger), split, survived, score, int(score > 0.5)))
    return rows


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def area(pairs):
    ahead = [(a > b) + 0.5 * (a == b) for a, s in pairs if s for b, t in pairs if not t]
    return sum(ahead) / len(ahead)


def test_pairs_of_runs(frame, rows):
    found = {(r.run_a, r.run_b): r for r in compare_runs(frame).collect()}
    assert set(found) == {(1, 2), (1, 3), (2, 3)}
    latest = {run: {r[2]: r for r in rows if r[1] == run} for run in (1, 2, 3)}
    trained = {run: {r[2] for r in rows if r[1] == run and r[3] == "train"} for run in (1, 2, 3)}
    for (a, b), r in found.items():
        both = [p for p in latest[a] if p in latest[b] and p not in trained[a] | trained[b]]
        assert r.rows == len(both)
        if not both:
            assert r.p_value == 1.0 and r.accuracy_a is None and r.roc_auc_b is None and r.only_a == 0
            continue
        right = {run: np.array([latest[run][p][6] == latest[run][p][4] for p in both]) for run in (a, b)}
        assert (r.accuracy_a, r.accuracy_b) == pytest.approx((right[a].mean(), right[b].mean()))
        assert (r.only_a, r.only_b) == ((right[a] & ~right[b]).sum(), (~right[a] & right[b]).sum())
        assert r.roc_auc_a == pytest.approx(area([(latest[a][p][5], latest[a][p][4]) for p in both]))
        assert r.roc_auc_b == pytest.approx(area([(latest[b][p][5], latest[b][p][4]) for p in both]))


@pytest.mark.parametrize("a,b", [(0, 0), (3, 3), (0, 9), (12, 30), (480, 520)])
def test_sign_test_equals_the_binomial_sum(a, b):
    n = a + b
    exact = min(1.0, 2 * sum(math.comb(n, k) for k in range(min(a, b) + 1)) / 2**n)
    assert sign_test(a, b) == pytest.approx(exact, rel=1e-9)


def isotonic(scores, outcomes):
    """Rates per distinct score by pooling neighbours that fall."""
    blocks = []
    for s in sorted(set(scores)):
        own = [y for x, y in zip(scores, outcomes) if x == s]
        blocks.append([[s], sum(own), len(own)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            s_, y_, n_ = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s_, blocks[-1][1] + y_, blocks[-1][2] + n_]
    return {s: y / n for held, y, n in blocks for s in held}


def test_calibrated_rates(spark, frame, rows, tmp_path):
    models = fit_calibrations(frame.filter(F.col("split") == "val"), "run_id")
    tested = frame.filter(F.col("split") != "val")
    found = calibrate(tested, models, "run_id")
    got = {r.score_id: r.calibrated for r in found.collect()}
    assert len(got) == tested.count() and set(models) == {1, 2}
    for run in (1, 2):
        rates = isotonic([r[5] for r in rows if r[1] == run and r[3] == "val"], [r[4] for r in rows if r[1] == run and r[3] == "val"])
        for r in rows:
            if r[1] == run and r[3] != "val":
                assert got[r[0]] == pytest.approx(np.interp(r[5], list(rates), list(rates.values())), abs=1e-9)
    assert all(got[r[0]] is None for r in rows if r[1] == 3)
    errors = {r.run_id: r for r in squared_errors(found.filter("split = 'test'"), "run_id").collect()}
    assert errors[1].error_after < errors[1].error_before
    save_calibrations(models, str(tmp_path / "saved"))
    assert load_calibration(spark, str(tmp_path / "saved"), 2).boundaries == models[2].boundaries
