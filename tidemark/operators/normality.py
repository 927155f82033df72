"""Shapiro-Wilk normality test (Royston 1992, 1995).

W comes from all non-null values: each distinct value is weighed by the normal
scores of the ranks it holds, and the sums are added up by Spark. The p-value
approximation holds for 3 to 5,000 values, so p comes from a repeatable hash
sample of at most ``max_n`` values of each column (all of them when there are
fewer), tested in one grouped pandas task. The report states both sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cumulative import hash_rank, running_totals
from tidemark.functions.hashing import HASH_BITS, hash60

_STD = NormalDist()
#: Corrections to the weights of the two outermost values, by powers of 1/sqrt(n).
LAST_WEIGHT = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
NEXT_WEIGHT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
#: Ranks whose normal scores one row asks for; a value held by more rows takes several.
RANKS_PER_ROW = 10_000


#: Wichura's AS 241: numerators and denominators of the normal quantile near
#: the middle and, by sqrt(-log p), in the tails and the far tails.
MIDDLE = ((3.3871328727963666080, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125, 45921.953931549871457,
           67265.770927008700853, 33430.575583588128105, 2509.0809287301226727),
          (1.0, 42.313330701600911252, 687.18700749205790830, 5394.1960214247511077, 21213.794301586595867,
           39307.895800092710610, 28729.085735721942674, 5226.4952788528545610))
TAIL = ((1.42343711074968357734, 4.63033784615654529590, 5.76949722146069140550, 3.64784832476320460504, 1.27045825245236838258,
         0.241780725177450611770, 0.0227238449892691845833, 7.74545014278341407640e-4),
        (1.0, 2.05319162663775882187, 1.67638483018380384940, 0.689767334985100004550, 0.148103976427480074590,
         0.0151986665636164571966, 5.47593808499534494600e-4, 1.05075007164441684324e-9))
FAR_TAIL = ((6.65790464350110377720, 5.46378491116411436990, 1.78482653991729133580, 0.296560571828504891230,
             0.0265321895265761230930, 0.00124266094738807843860, 2.71155556874348757815e-5, 2.01033439929228813265e-7),
            (1.0, 0.599832206555887937690, 0.136929880922735805310, 0.0148753612908506148525, 7.86869131145613259100e-4,
             1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15))


def normal_quantile(p: np.ndarray) -> np.ndarray:
    """The standard normal quantile of chances strictly between 0 and 1."""
    q = p - 0.5
    ratio = lambda parts, x: _poly(parts[0], x) / _poly(parts[1], x)
    r = np.sqrt(-np.log(np.minimum(p, 1 - p)))
    outer = np.where(r <= 5, ratio(TAIL, r - 1.6), ratio(FAR_TAIL, r - 5))
    return np.where(np.abs(q) <= 0.425, q * ratio(MIDDLE, 0.180625 - q * q), np.sign(q) * outer)


def _poly(coefs, x):
    total = 0.0
    for c in reversed(coefs):
        total = total * x + c
    return total


def shapiro_wilk(values: np.ndarray) -> tuple[float, float]:
    """W and its p-value for 3 <= n <= 5000 values (Royston's method)."""
    x = np.sort(np.asarray(values, dtype="float64"))
    n = len(x)
    if n < 3 or x[-1] == x[0]:
        return float("nan"), float("nan")
    m = normal_quantile((np.arange(1, n + 1) - 0.375) / (n + 0.25))
    mm = float(m @ m)
    c = m / math.sqrt(mm)
    u = 1.0 / math.sqrt(n)
    an = c[-1] + _poly(LAST_WEIGHT, u)
    a = np.empty(n)
    if n > 5:
        an1 = c[-2] + _poly(NEXT_WEIGHT, u)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        a[:] = m / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    elif n == 3:
        a[:] = [-math.sqrt(0.5), 0.0, math.sqrt(0.5)]
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
        a[:] = m / math.sqrt(phi)
        a[-1], a[0] = an, -an
    w = float((a @ x) ** 2 / ((x - x.mean()) @ (x - x.mean())))
    w = min(w, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        inner = gamma - math.log(1 - w)
        if inner <= 0:
            return w, 0.0
        z = (-math.log(inner) - mu) / sigma
    else:
        ln = math.log(n)
        mu = 0.0038915 * ln ** 3 - 0.083751 * ln ** 2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln ** 2 - 0.082676 * ln - 0.4803)
        z = (math.log(1 - w) - mu) / sigma
    return w, 1.0 - _STD.cdf(z)


def _normal_scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the normal scores, and of their squares, of ranks lo to hi."""
    for pdf in frames:
        total, squares = [], []
        for lo, hi, n in zip(pdf["lo"], pdf["hi"], pdf["n"], strict=True):
            m = normal_quantile((np.arange(lo, hi + 1) - 0.375) / (n + 0.25))
            total.append(m.sum())
            squares.append(m @ m)
        yield pdf.assign(m=total, mm=squares)


def shapiro_w(long: DataFrame) -> DataFrame:
    """feature, n and W over all rows of ``long`` (feature, x without NULLs).
    NULL for fewer than six values or for values that are all equal."""
    held = running_totals(long.withColumn("n", F.lit(1)), ["feature"], "x", ["n"])
    first = F.col("cum_n") - F.col("n") + 1
    ranks = held.select("feature", "x", F.col("total_n").alias("n"), F.col("cum_n").alias("last"),
                        F.explode(F.sequence(first, F.col("cum_n"), F.lit(RANKS_PER_ROW).cast("long"))).alias("lo"))
    ranks = ranks.select("feature", "x", "n", "lo", F.least(F.col("lo") + RANKS_PER_ROW - 1, F.col("last")).alias("hi"))
    scored = ranks.repartition("feature", "lo").mapInPandas(
        _normal_scores, "feature string, x double, n long, lo long, hi long, m double, mm double")
    at = lambda rank: F.max(F.when((F.col("lo") <= rank) & (F.col("hi") >= rank), F.col("x")))
    n = F.col("n")
    sums = scored.groupBy("feature", "n").agg(
        F.sum(F.col("m") * F.col("x")).alias("mx"), F.sum("mm").alias("mm"),
        (at(n) - at(F.lit(1))).alias("outer"), (at(n - 1) - at(F.lit(2))).alias("inner"))
    spread = long.groupBy("feature").agg((F.var_pop("x") * F.count("x")).alias("ss"))
    edge = F.udf(lambda n, i: _STD.inv_cdf((n - i - 0.375) / (n + 0.25)), "double")  # one row per feature
    sums = sums.join(spread, "feature").withColumns({"m1": edge("n", F.lit(0)), "m2": edge("n", F.when(n > 1, 1).otherwise(0))})
    u, norm = 1 / F.sqrt(n), F.sqrt("mm")
    a1 = F.col("m1") / norm + _poly(LAST_WEIGHT, u)
    a2 = F.col("m2") / norm + _poly(NEXT_WEIGHT, u)
    phi = (F.col("mm") - 2 * F.col("m1") ** 2 - 2 * F.col("m2") ** 2) / (1 - 2 * a1**2 - 2 * a2**2)
    middle = F.col("mx") - F.col("m1") * F.col("outer") - F.col("m2") * F.col("inner")
    w = (middle / F.sqrt(phi) + a1 * F.col("outer") + a2 * F.col("inner")) ** 2 / F.col("ss")
    return sums.select("feature", "n", F.when((n > 5) & (F.col("outer") > 0), F.least(w, F.lit(1.0))).alias("w"))


def _lowest_hashes(df: DataFrame, cols: Sequence[str], id_col: str, most: int, seed: int) -> DataFrame:
    """The rows of ``df`` with the lowest hashes, so many that they hold the
    ``most`` first values of every column: only these need ranks."""
    bucket = F.shiftrightunsigned(hash60(seed, "shapiro", F.col(id_col)), HASH_BITS - 16)
    sizes = df.groupBy(bucket.alias("_b")).agg(*[F.count(F.col(c).cast("double")).alias(f"n{i}") for i, c in enumerate(cols)])
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # a row per bucket
    short = [F.coalesce(F.sum(f"n{i}").over(before), F.lit(0)) < most for i in range(len(cols))]
    last = sizes.select("_b", reduce(Column.__or__, short).alias("short")).filter("short").agg(F.max("_b")).first()[0]
    return df.filter(bucket <= F.lit(last))


def normality_test(df: DataFrame, cols: Sequence[str], id_col: str, alpha: float = 0.05,
                   max_n: int = 5000, seed: int = 42) -> DataFrame:
    """Per column: non-null count, W over all values, the size of the sample
    that gives p, p and whether p <= alpha (not normal)."""
    long = lambda rows: rows.select(
        F.col(id_col),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_p"),
    ).select(id_col, "_p.feature", "_p.x").filter(F.col("x").isNotNull())
    whole = shapiro_w(long(df).select("feature", "x"))
    sample = hash_rank(long(_lowest_hashes(df, cols, id_col, max_n, seed)), ["feature"], id_col, seed, "shapiro", rank_col="_rk").filter(F.col("_rk") <= max_n)

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(pdf["x"].to_numpy())
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "n_tested": [len(pdf)], "sample_w": [w], "p_value": [p]})

    tested = sample.select("feature", "x").groupBy("feature").applyInPandas(
        test, "feature string, n_tested long, sample_w double, p_value double")
    out = whole.join(tested, "feature", "left")
    return out.select("feature", "n", "n_tested", F.coalesce("w", "sample_w").alias("w"), "p_value",
                      F.when(F.col("p_value").isNotNull(), F.col("p_value") <= F.lit(alpha)).alias("not_normal"))
