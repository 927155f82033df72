"""Drift against hand-worked shares, and W over more rows than p allows."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.cumulative import hash_rank
from tidemark.operators.drift import feature_drift
from tidemark.operators.normality import _lowest_hashes, normal_quantile, normality_test, shapiro_wilk
from tidemark.session import store_rows


def test_drift_of_numbers_and_categories(spark):
    schema = "age double, port string, empty double"
    known = spark.createDataFrame([(1.0, "S", None), (2.0, "S", None), (3.0, "C", None), (None, None, None)], schema)
    arrived = spark.createDataFrame([(3.0, "S", 1.0), (9.0, "Q", 1.0)], schema)
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(known, arrived, ["age", "empty"], ["port"]).collect()}
    assert got["age"] == (0.25, 0.0, pytest.approx(2 / 3), None)
    assert got["port"] == (0.25, 0.0, pytest.approx(0.5), 1)
    assert got["empty"] == (1.0, 0.0, None, None)
    same = {r["feature"]: r for r in feature_drift(known, known, ["age"], ["port"]).collect()}
    assert same["age"]["distance"] == same["port"]["distance"] == 0


def test_w_uses_every_row(spark):
    rng = np.random.default_rng(3)
    skewed = np.exp(rng.normal(size=12_001))
    tied = np.where(rng.random(12_001) < 0.9, 1.0, np.round(rng.normal(size=12_001), 1))
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(skewed, tied, strict=True))]
    got = {r["feature"]: r for r in normality_test(
        spark.createDataFrame(rows, "id long, skewed double, tied double"), ["skewed", "tied"], "id").collect()}
    for name, values in (("skewed", skewed), ("tied", tied)):
        assert got[name]["n"] == 12_001 and got[name]["n_tested"] == 5000
        assert got[name]["w"] == pytest.approx(shapiro_wilk(values)[0], rel=1e-9)
        assert got[name]["not_normal"]


def test_normal_quantiles_equal_the_standard_library():
    p = np.concatenate([np.linspace(0.0005, 0.9995, 999), [1e-300, 1e-20, 1e-9, 0.075, 0.925, 1 - 1e-9]])
    assert normal_quantile(p) == pytest.approx([NormalDist().inv_cdf(x) for x in p], rel=1e-12)


def test_only_rows_near_the_sample_are_ranked(spark):
    df = spark.range(20_000).select("id", F.when(F.col("id") % 4 == 0, F.col("id")).alias("x"), F.lit(1.0).alias("y"))
    few = _lowest_hashes(df, ["x", "y"], "id", 100, 42)
    drawn = lambda rows: {r["id"] for r in hash_rank(rows.filter("x is not null"), [], "id", 42, "shapiro").filter("rank <= 100").collect()}
    assert few.count() < 2000
    assert drawn(few) == drawn(df)


def test_stored_rows_are_the_same_rows(spark):
    df = spark.createDataFrame([(1, "a", [1.0, None]), (None, None, None), (1, "a", [1.0, None])], "`a, b` long, c string, d array<double>")
    kept = store_rows(df)
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.collect()))
    assert [(f.name, f.dataType) for f in kept.schema] == [(f.name, f.dataType) for f in df.schema]
