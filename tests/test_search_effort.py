"""Neighbour searches and jobs do no more work than their tables need."""

import datetime

import numpy as np
import pytest
from tidemark.plans import jobs
from tidemark.sources.tables import MANIFEST_SCHEMA


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A folder with a manifest of passengers made up for these tests."""
    rng, when = np.random.default_rng(4), datetime.datetime(2026, 1, 5)
    rows = [(i, int(rng.random() < 0.4), int(rng.integers(1, 4)), f"Doe, Mr. {i}", "male" if i % 3 else "female", float(rng.integers(1, 80)) if i % 5 else None,
             int(rng.integers(0, 3)), 0, f"T {i // 2}", float(np.round(rng.gamma(2, 20), 2)), "ABC"[i % 3] + "1" if i % 4 == 0 else None,
             "S", None, None, None, when) for i in range(1, 301)]
    folder = str(tmp_path_factory.mktemp("made_up"))
    spark.createDataFrame(rows, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest.parquet")
    return folder


@pytest.mark.parametrize("name", ["remaining_nulls_by_split", "adasyn_oversample"])
def test_rows_are_prepared_once(spark, made_up, name):
    """The result comes from prepared rows, not from the raw table again."""
    found = getattr(jobs, name)(spark, made_up)
    assert found.inputFiles() == [] and found.count() >= 36
