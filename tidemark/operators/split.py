"""Stratified train/validation/test splits and cross-validation folds.

Membership comes from a seeded hash of the row key, so the same input and
seed give the same assignment regardless of file order or partitioning, and
per-class sizes are exact: for a class of n rows, ``holdout = ceil(0.3 n)``,
``test = ceil(holdout / 2)``, ``val = holdout - test``; the lowest hashes go to
test, the next to val, the rest to train.

Only the rows whose hash bucket straddles a cut point need an exact rank.
Bucket sizes are counted per class (a small aggregate), whole buckets are
assigned by a broadcast lookup, and the window runs over the few boundary
buckets only, so the split costs no shuffle of the full table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cumulative import hash_rank
from tidemark.functions.hashing import HASH_BITS, hash60
from tidemark.functions.tables import join_small

SPLITS = ("train", "val", "test")


def split_sizes(n, holdout: Fraction, test_share: Fraction):
    """Integer sizes (holdout, test) for a class of ``n`` rows, as Columns."""
    hold = F.floor(
        (n * F.lit(holdout.numerator) + F.lit(holdout.denominator - 1))
        / F.lit(holdout.denominator)
    ).cast("long")
    test = F.floor(
        (hold * F.lit(test_share.numerator) + F.lit(test_share.denominator - 1))
        / F.lit(test_share.denominator)
    ).cast("long")
    return hold, test


def stratified_split(
    df: DataFrame,
    label: str = "survived",
    id_col: str = "passenger_id",
    seed: int = 42,
    holdout: Fraction = Fraction(3, 10),
    test_share: Fraction = Fraction(1, 2),
    bits: int = 16,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split_col`` in {train, val, test}, stratified by ``label``."""
    x = df.withColumn("_u", hash60(seed, "split", F.col(id_col)))
    x = x.withColumn("_b", F.shiftrightunsigned("_u", HASH_BITS - bits))
    counts = x.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long")
    ).withColumn("_total", F.sum("_n").over(Window.partitionBy(label)))
    hold, test = split_sizes(F.col("_total"), holdout, test_share)
    counts = counts.withColumn("_hold", hold).withColumn("_test", test)
    end = F.col("_before") + F.col("_n")
    counts = counts.withColumn(
        "_status",
        F.when(end <= F.col("_test"), F.lit("test"))
        .when(F.col("_before") >= F.col("_hold"), F.lit("train"))
        .when((F.col("_before") >= F.col("_test")) & (end <= F.col("_hold")), F.lit("val")),
    ).select(label, "_b", "_status", "_before", "_hold", "_test")
    y = join_small(x, counts, [label, "_b"], "inner", max_rows=1 << (bits + 4))
    whole = y.filter(F.col("_status").isNotNull()).withColumn(split_col, F.col("_status"))
    w = Window.partitionBy(label, "_b").orderBy("_u", id_col)
    rank = F.col("_before") + F.row_number().over(w)
    edge = (
        y.filter(F.col("_status").isNull())
        .withColumn("_rank", rank)
        .withColumn(
            split_col,
            F.when(F.col("_rank") <= F.col("_test"), F.lit("test"))
            .when(F.col("_rank") <= F.col("_hold"), F.lit("val"))
            .otherwise(F.lit("train")),
        )
        .drop("_rank")
    )
    return whole.unionByName(edge).select(*df.columns, split_col)


def assign_folds(
    df: DataFrame,
    label: str = "survived",
    id_col: str = "passenger_id",
    k: int = 5,
    seed: int = 42,
    stratified_col: str = "fold_stratified",
    plain_col: str = "fold_plain",
) -> DataFrame:
    """Add a stratified fold (sizes within each class differ by at most one)
    and a plain fold (total sizes differ by at most one), both in 0..k-1."""
    x = hash_rank(df, [label], id_col, seed, "fold", rank_col="_rs")
    x = hash_rank(x, [], id_col, seed, "fold_plain", rank_col="_rp")
    return (
        x.withColumn(stratified_col, ((F.col("_rs") - 1) % k).cast("int"))
        .withColumn(plain_col, ((F.col("_rp") - 1) % k).cast("int"))
        .drop("_rs", "_rp")
    )
