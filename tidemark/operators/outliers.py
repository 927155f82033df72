"""Outlier fences, flags, caps and removal.

Fences are fitted scalars (one exact quantile aggregate); applying them is a
projection or a filter, so no step here shuffles row-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.stats import moments, quantiles


def _fit_rows(df: DataFrame, split_col: str | None) -> DataFrame:
    return df if split_col is None else df.filter(F.col(split_col) == "train")


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> dict[str, float | None]:
    """Linear quartiles of the non-null values and the fences q1 - k IQR and
    q3 + k IQR."""
    q1, q3 = quantiles(df, [col], [0.25, 0.75])[col]
    if q1 is None:
        return {"q1": None, "q3": None, "iqr": None, "lower": None, "upper": None}
    iqr = q3 - q1
    return {"q1": q1, "q3": q3, "iqr": iqr, "lower": q1 - k * iqr, "upper": q3 + k * iqr}


def sigma_fences(df: DataFrame, col: str, k: float = 3.0) -> dict[str, float | None]:
    """Mean plus and minus k sample standard deviations."""
    m = moments(df, [col])[col]
    if m["mean"] is None or m["std"] is None:
        return {"lower": None, "upper": None}
    return {"lower": m["mean"] - k * m["std"], "upper": m["mean"] + k * m["std"]}


def iqr_outliers(df: DataFrame, col: str, id_col: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside the IQR fences with their side; NULL is never an
    outlier and a value on a fence is not one."""
    f = iqr_fences(df, col, k)
    if f["lower"] is None:
        return df.select(id_col, col).limit(0).withColumn("side", F.lit(None).cast("string")).withColumn(
            "lower", F.lit(None).cast("double")).withColumn("upper", F.lit(None).cast("double"))
    x = F.col(col)
    side = F.when(x < F.lit(f["lower"]), F.lit("low")).when(x > F.lit(f["upper"]), F.lit("high"))
    return (
        df.select(id_col, col)
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .withColumn("lower", F.lit(f["lower"]))
        .withColumn("upper", F.lit(f["upper"]))
    )


def log1p_column(df: DataFrame, col: str, out: str) -> DataFrame:
    """ln(1 + x); NULL when x is NULL or at or below -1."""
    x = F.col(col)
    return df.withColumn(out, F.when(x > F.lit(-1.0), F.log1p(x)))


def clip_expr(col: str, lower: float | None, upper: float | None):
    """Cap at the bounds with ``when``, so NULL stays NULL."""
    x = F.col(col)
    if lower is None or upper is None:
        return x
    return F.when(x < F.lit(lower), F.lit(lower)).when(x > F.lit(upper), F.lit(upper)).otherwise(x)


class Clipper:
    """Caps fitted on training rows: ``percentile`` (lower/upper quantiles),
    ``iqr`` (k times the IQR around the quartiles) or ``sigma`` (k sample
    standard deviations around the mean)."""

    def __init__(self, col: str, method: str = "iqr", k: float = 1.5, lower: float = 0.05,
                 upper: float = 0.95, split_col: str | None = "split"):
        self.col, self.method, self.k, self.lower, self.upper, self.split_col = col, method, k, lower, upper, split_col

    def fit(self, df: DataFrame) -> tuple[float | None, float | None]:
        rows = _fit_rows(df, self.split_col)
        if self.method == "percentile":
            lo, hi = quantiles(rows, [self.col], [self.lower, self.upper])[self.col]
            return lo, hi
        if self.method == "iqr":
            f = iqr_fences(rows, self.col, self.k)
        elif self.method == "sigma":
            f = sigma_fences(rows, self.col, self.k)
        else:
            raise ValueError(f"unknown method {self.method}")
        return f["lower"], f["upper"]

    def fit_transform(self, df: DataFrame, out: str) -> DataFrame:
        lo, hi = self.fit(df)
        return df.withColumn(out, clip_expr(self.col, lo, hi))


def remove_outliers(df: DataFrame, col: str, k: float = 1.5, split_col: str = "split") -> DataFrame:
    """Keep holdout rows and the training rows inside the inclusive IQR
    fences fitted on training rows; training rows with NULL go too."""
    f = iqr_fences(_fit_rows(df, split_col), col, k)
    is_train = F.col(split_col) == "train"
    if f["lower"] is None:
        return df.filter(~is_train)
    inside = F.col(col).between(F.lit(f["lower"]), F.lit(f["upper"]))
    return df.filter(~is_train | F.coalesce(inside, F.lit(False)))
