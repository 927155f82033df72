"""Hand-worked cases for the operators, on small frames built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators.derive import extract_prefix, extract_title, key_frequency
from tidemark.operators.encode import OneHot, Scaler
from tidemark.operators.impute import CohortMeanImputer, GroupMedianImputer, impute_from_key
from tidemark.operators.outliers import Clipper, iqr_fences, iqr_outliers
from tidemark.operators.split import assign_folds, stratified_split


def test_title_grouping(spark):
    df = spark.createDataFrame([(1, "A, Mr. B"), (2, "A, Dr. B"), (3, "A"), (4, None)], "id long, name string")
    got = {r["id"]: r["title"] for r in extract_title(df).collect()}
    assert got == {1: "Mr", 2: "Rare", 3: "Rare", 4: "Rare"}


def test_key_frequency_never_pools_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)], "id long, t string")
    got = {r["id"]: r["n"] for r in key_frequency(df, "t", "n").collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1}


def test_key_frequency_hot_key_path(spark):
    rows = [(i, "hot") for i in range(50)] + [(100 + i, f"k{i % 3}") for i in range(9)] + [(999, None)]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r["id"]: r["n"] for r in key_frequency(df, "t", "n", hot_rows=10).collect()}
    assert got[0] == 50 and got[100] == 3 and got[999] == 1 and len(got) == len(rows)


def test_deck_prefix(spark):
    df = spark.createDataFrame([(1, "C23 C25"), (2, None), (3, "")], "id long, cabin string")
    out = extract_prefix(df, "cabin", "deck")
    assert "cabin" not in out.columns
    assert {r["id"]: r["deck"] for r in out.collect()} == {1: "C", 2: None, 3: None}


def test_fill_from_key(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", "Y"), (3, "a", "X"), (4, "b", None)],
                               "id long, key string, v string")
    got = {r["id"]: r["v"] for r in impute_from_key(df, "v", "key", "id", "Unknown").collect()}
    assert got == {1: "Y", 2: "Y", 3: "X", 4: "Unknown"}


def test_group_median_fallback_uses_filled_column(spark):
    rows = [(1, "a", 10.0), (2, "a", None), (3, "a", None), (4, "b", 40.0), (5, "c", None)]
    df = spark.createDataFrame(rows, "id long, g string, age double").withColumn("split", F.lit("train"))
    model = GroupMedianImputer("age", ["g"], "per_split").fit(df)
    got = {r["id"]: r["age"] for r in model.transform(df).collect()}
    assert got == {1: 10.0, 2: 10.0, 3: 10.0, 4: 40.0, 5: 10.0}


def test_cohort_mean_fills_every_null(spark):
    df = spark.createDataFrame([(1, True, 10.0), (2, False, 30.0), (3, False, None)], "id long, c boolean, fare double")
    df = df.withColumn("split", F.lit("train"))
    got = {r["id"]: r["fare"] for r in CohortMeanImputer("fare", F.col("c")).fit(df).transform(df).collect()}
    assert got[3] == 10.0
    empty = df.withColumn("c", F.lit(False))
    got = {r["id"]: r["fare"] for r in CohortMeanImputer("fare", F.col("c")).fit(empty).transform(empty).collect()}
    assert got[3] == 20.0


def test_iqr_fences_and_clip(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])], "id long, x double")
    f = iqr_fences(df, "x")
    assert (f["lower"], f["upper"]) == (-1.0, 7.0)
    assert [r["id"] for r in iqr_outliers(df, "x", "id").collect()] == [4]
    clipped = Clipper("x", "iqr", split_col=None).fit_transform(df, "c")
    assert [r["c"] for r in clipped.orderBy("id").collect()] == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_one_hot_unseen_values(spark):
    df = spark.createDataFrame([("train", "C"), ("train", "Q"), ("train", "S"), ("val", "C"), ("val", "Z")],
                               "split string, embarked string")
    out = OneHot(["embarked"]).fit(df).transform(df)
    assert [c for c in out.columns if c.startswith("embarked_")] == ["embarked_Q", "embarked_S"]
    for r in out.filter(F.col("split") == "val").collect():
        assert (r["embarked_Q"], r["embarked_S"]) == (0.0, 0.0)


def test_one_hot_dotted_name(spark):
    df = spark.createDataFrame([("train", "London"), ("train", "Montreal, PQ")], "split string, `home.dest` string")
    out = OneHot(["home.dest"]).fit(df).transform(df)
    assert "home.dest_Montreal, PQ" in out.columns


def test_scalers(spark):
    df = spark.createDataFrame([("train", 1.0, 5.0, 0.0), ("train", 3.0, 5.0, 10.0), ("val", 2.0, 5.0, 20.0)],
                               "split string, a double, b double, m double")
    out = Scaler(["a", "b"], "standard").fit(df).transform(df).orderBy("a").collect()
    assert [r["a"] for r in out] == [-1.0, 0.0, 1.0] and {r["b"] for r in out} == {0.0}
    out = Scaler(["m"], "minmax").fit(df).transform(df).collect()
    assert sorted(r["m"] for r in out) == [0.0, 1.0, 2.0]


def test_split_sizes_and_repeatability(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "passenger_id long, survived int")
    a = stratified_split(df).collect()
    b = stratified_split(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for cls in (0, 1):
        n = sum(1 for r in rows if r[1] == cls)
        hold = -(-3 * n // 10)
        test = -(-hold // 2)
        counts = {s: sum(1 for r in a if r["survived"] == cls and r["split"] == s) for s in ("train", "val", "test")}
        assert counts == {"test": test, "val": hold - test, "train": n - hold}


def test_folds_balanced(spark):
    df = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 503)], "passenger_id long, survived int")
    rows = assign_folds(df).collect()
    for cls in (0, 1):
        sizes = [sum(1 for r in rows if r["survived"] == cls and r["fold_stratified"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    sizes = [sum(1 for r in rows if r["fold_plain"] == f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1


def test_loader_rejects_wrong_types(spark, tmp_path):
    from tidemark.sources.tables import SchemaMismatch, load_manifest
    path = str(tmp_path / "bad")
    # a made-up table whose columns have the wrong types, to check the loader refuses it
    spark.createDataFrame([(1, "x")], "passenger_id string, survived string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_manifest(spark, path)
