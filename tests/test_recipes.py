"""Recipes built from one description: encoding, treatments and their metrics."""

from dataclasses import replace

import pytest

from tidemark.operators.encode import OneHot
from tidemark.plans import base, jobs, notebook, recipe


def test_indicator_array_equals_indicator_columns(spark):
    rows = [("train", "b", None), ("train", "a", "x"), ("train", "c", "y"), ("test", "new", "z"), ("test", None, None), ("val", "c", "y")]
    df = spark.createDataFrame(rows, "split string, `p.q` string, r string")
    model = OneHot(["p.q", "r"]).fit(df)
    columns = model.transform(df).select(*[f"`{c}`" for c in model.output_cols]).collect()
    assert model.output_cols == ["p.q_b", "p.q_c", "r_y", "r_nan"]
    assert [list(r) for r in columns] == [r[0] for r in df.select(model.vector()).collect()]


@pytest.fixture(scope="module")
def filled(spark, small_dir):
    return recipe.FilledRows.of_manifest(spark, small_dir)


@pytest.mark.parametrize("name", list(notebook.TRIALS))
def test_every_treatment_keeps_the_holdout_rows(filled, name):
    chosen = notebook.TRIALS[name]
    prep = recipe.Preparation(chosen)
    x = prep.fit(filled)
    before = {r["split"]: r["count"] for r in filled.rows.groupBy("split").count().collect()}
    after = {r["split"]: r["count"] for r in x.groupBy("split").count().collect()}
    assert after["val"] == before["val"] and after["test"] == before["test"]
    assert (after["train"] < before["train"]) == (name == "remove_fare_outliers")
    row = x.first()
    assert len(row.features) == len(prep.feature_cols) and all(v is not None for v in row.features)
    assert ("fare" in prep.feature_cols) == (name != "fare_quartile_bins")


def test_prepared_numbers_equal_the_single_steps(spark, small_dir, filled):
    """Scaled class, family and ticket counts agree with the job that only scales."""
    prep = recipe.Preparation(recipe.STAGED)
    found = recipe.feature_columns(prep.fit(filled), prep.feature_cols, recipe.MINMAX, ["passenger_id"])
    alone = jobs.minmax_scale(spark, small_dir).select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, alone.collect()))


def test_trials_report_the_change_from_the_baseline(spark, small_dir):
    trials = {"baseline": recipe.NOTEBOOK, "same": replace(recipe.NOTEBOOK), "log_fare": notebook.TRIALS["log_fare"]}
    found = {(r.recipe, r.split): r for r in notebook.compare_treatments(spark, small_dir, trials).collect()}
    sizes = {r["split"]: r["count"] for r in base.split_manifest(spark, small_dir).groupBy("split").count().collect()}
    assert len(found) == 6
    for (name, split), r in found.items():
        plain = found["baseline", split]
        assert r.rows == sizes[split] and r.accuracy_change == r.accuracy - plain.accuracy
        if name == "same":
            assert r[2:5] == plain[2:5]
