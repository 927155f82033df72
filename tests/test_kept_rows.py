"""Rows that several steps read are prepared once, and independent steps overlap."""

from threading import Barrier

import pytest

from tidemark.plans import base, recipe
from tidemark.session import side_by_side


@pytest.mark.parametrize("prepare", [base.nine_features_of_manifest, recipe.derived_rows])
def test_manifest_is_deduplicated_once(spark, small_dir, monkeypatch, prepare):
    load, seen = base.manifest, spark.sparkContext.accumulator(0)

    def counted(spark, data_dir):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        rows = load(spark, data_dir)
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(base, "manifest", counted)
    assert prepare(spark, small_dir).count() == load(spark, small_dir).count() == seen.value


def test_steps_run_at_the_same_time_and_keep_their_order(spark):
    both = Barrier(2, timeout=60)

    def step(n):
        both.wait()
        return spark.range(n).count()

    assert side_by_side(spark, [lambda: step(3), lambda: step(5)], at_once=2) == [3, 5]
