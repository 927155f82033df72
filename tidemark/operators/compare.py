"""Pairs of scored model runs compared on the rows that both held out."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tables import collect_small
from tidemark.operators.metrics import roc_auc


def sign_test(only_a: int, only_b: int) -> float:
    """Two-sided chance that a fair coin splits ``only_a + only_b`` tosses at
    least as unevenly."""
    n, k = only_a + only_b, min(only_a, only_b)
    if 2 * k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    total = 0.0
    while k >= 0 and term > total * 1e-18:
        total += term
        term *= k / (n - k + 1)
        k -= 1
    return min(1.0, 2 * total)


def compare_runs(scores: DataFrame) -> DataFrame:
    """Per pair of runs: the rows that neither trained on, accuracy and ROC AUC
    of both, rows where only one is right, and the sign test of those.

    Of several rows of a run for one passenger the latest counts. Runs are
    paired within each passenger, so no table is joined with itself.
    """
    right = (F.col("predicted") == F.col("survived")).cast("int")
    latest = scores.groupBy("passenger_id", "run_id").agg(
        F.max_by(F.struct("survived", "score", right.alias("right")), "score_id").alias("row"),
        F.max(F.col("split") == "train").alias("trained")).filter(~F.col("trained"))
    runs = latest.groupBy("passenger_id").agg(F.array_sort(F.collect_list(F.struct("run_id", "row"))).alias("runs"))
    later = lambda a, i: F.transform(F.slice("runs", i + 2, F.size("runs")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = runs.select(F.explode(F.flatten(F.transform("runs", later))).alias("pair")).select(
        F.col("pair.a.run_id").alias("run_a"), F.col("pair.b.run_id").alias("run_b"),
        F.col("pair.a.row").alias("a"), F.col("pair.b.row").alias("b")).cache()
    keys = ["run_a", "run_b"]
    counts = pairs.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.avg("a.right").alias("accuracy_a"), F.avg("b.right").alias("accuracy_b"),
        F.count_if(F.col("a.right") > F.col("b.right")).alias("only_a"), F.count_if(F.col("a.right") < F.col("b.right")).alias("only_b"))
    sides = pairs.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"{s}.survived").alias("survived"), F.col(f"{s}.score").alias("score")) for s in "ab"])))
    areas = roc_auc(sides, [*keys, "side"]).groupBy(*keys).agg(
        *[F.max(F.when(F.col("side") == s, F.col("roc_auc"))).alias(f"roc_auc_{s}") for s in "ab"])
    names = sorted(r["run_id"] for r in collect_small(scores.select("run_id").distinct(), 10_000))
    every = scores.sparkSession.createDataFrame([(a, b) for a in names for b in names if a < b], "run_a long, run_b long")
    test = F.udf(sign_test, "double")  # one row per pair of runs
    return every.join(counts, keys, "left").join(areas, keys, "left").na.fill(0, ["rows", "only_a", "only_b"]).select(
        *keys, "rows", "accuracy_a", "accuracy_b", "roc_auc_a", "roc_auc_b", "only_a", "only_b", test("only_a", "only_b").alias("p_value"))
