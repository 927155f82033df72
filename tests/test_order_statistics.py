"""Quantiles, running totals and neighbouring rows on skewed values: one
extreme outlier, one hot value, several groups and NULLs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions import cumulative, stats

PROBS = [0.0, 0.05, 0.25, 0.5, 0.9, 1.0]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    x = np.round(rng.exponential(5, 3000), 2)
    x[:5], x[5:900] = 1e12, 7.9
    return [(int(i % 3), float(v), int(rng.integers(1, 4))) for i, v in enumerate(x)] + [(0, None, 5), (9, None, 1)]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "g int, `x.y` double, n int").cache()


@pytest.mark.parametrize("most", [500_000, 10])
def test_quantiles_equal_numpy(frame, rows, most, monkeypatch):
    monkeypatch.setattr(stats, "MAX_VALUES", most)
    known = [r for r in rows if r[1] is not None]
    whole = stats.quantiles(frame, ["x.y", "n"], PROBS)
    assert whole["x.y"] == pytest.approx(list(np.quantile([r[1] for r in known], PROBS)), rel=1e-12)
    assert whole["n"] == pytest.approx(list(np.quantile([r[2] for r in rows], PROBS)))
    groups = {r["g"]: r["x.y"] for r in stats.quantile_table(frame, ["x.y"], PROBS, ["g"], "n").collect()}
    assert groups[9] is None
    for g in range(3):
        values = np.repeat([r[1] for r in known if r[0] == g], [r[2] for r in known if r[0] == g])
        assert groups[g] == pytest.approx(list(np.quantile(values, PROBS)), rel=1e-12)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_of_skewed_values(frame, rows, descending):
    found = cumulative.running_totals(frame.withColumnRenamed("x.y", "x"), ["g"], "x", ["n"], descending, "place").collect()
    for g in range(3):
        values = sorted({r[1] for r in rows if r[0] == g and r[1] is not None}, reverse=descending)
        got = sorted((r for r in found if r["g"] == g), key=lambda r: r["place"])
        assert [r["x"] for r in got] == values and [r["place"] for r in got] == list(range(1, len(values) + 1))
        at = [sum(r[2] for r in rows if r[0] == g and r[1] == v) for v in values]
        assert [r["cum_n"] for r in got] == list(np.cumsum(at)) and {r["total_n"] for r in got} == {sum(at)}


def test_an_outlier_does_not_crowd_the_range_partitions(spark):
    """Nearly all distinct values share one of many equal-width bins here."""
    df = spark.range(20_000).select(F.when(F.col("id") == 0, 1e15).otherwise(F.col("id") / 7).alias("x"))
    sizes = df.repartitionByRange(8, "x").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 2 * 20_000 / 8


def test_neighbouring_rows_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(cumulative, "BLOCK_PLACES", 7)
    df = spark.range(1, 24).select((F.col("id") % 1).alias("g"), F.col("id").alias("place"), (F.col("id") * 10).alias("v"))
    near = cumulative.with_neighbours(df, ["g"], "place", ["v"], 6)
    for r in near.collect():
        assert [x.v for x in r._before] == [10 * p for p in range(max(1, r.place - 6), r.place)]
        assert [x.v for x in r._after] == [10 * p for p in range(r.place + 1, min(23, r.place + 6) + 1)]
    odd = cumulative.renumber(near.filter("place % 2 = 1"), ["g"], "_block", "place", "new")
    assert sorted((r["place"], r["new"]) for r in odd.collect()) == [(p, (p + 1) // 2) for p in range(1, 24, 2)]
