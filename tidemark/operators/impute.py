"""Missing-value imputation.

Fitted imputers learn small statistics tables (one row per group and scope)
in one aggregate and join them back with a checked broadcast. ``scope``
chooses where statistics come from: ``"per_split"`` fits every split on its
own rows (the recipes do this on purpose), ``"train"`` fits on train rows
only and applies everywhere, which is what scoring new rows needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cumulative import nearest_known
from tidemark.functions.stats import quantile_table
from tidemark.functions.tables import HOT_KEY_ROWS, collect_small, join_small, lookup_join
from tidemark.session import cut_lineage


def _scope_frame(df: DataFrame, scope: str, split_col: str) -> tuple[DataFrame, list[str]]:
    if scope == "per_split":
        return df, [split_col]
    if scope == "train":
        return df.filter(F.col(split_col) == "train"), []
    if scope == "all":
        return df, []
    raise ValueError(f"unknown scope {scope}")


def impute_from_key(
    df: DataFrame,
    col: str,
    key: str,
    order_by: str,
    default: str = "Unknown",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Fill a NULL ``col`` from the row with the lowest ``order_by`` among rows
    with the same non-null ``key`` and a non-null ``col``; else ``default``.

    Only rows that need a value take the join; hot keys are broadcast.
    """
    lookup = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(F.when(F.col(col).isNotNull(), F.struct(F.col(order_by), F.col(col)))).alias(
                "_first"
            ),
            F.count(F.when(F.col(col).isNull(), F.lit(1))).alias("_rows"),
        )
        .select(key, F.col(f"_first.{col}").alias("_fill"), "_rows")
    )
    need = df.filter(F.col(col).isNull())
    have = df.filter(F.col(col).isNotNull())
    filled = lookup_join(need, lookup, key, "_rows", hot_rows)
    filled = filled.withColumn(col, F.coalesce(F.col("_fill"), F.lit(default))).drop("_fill")
    return have.unionByName(filled.select(*df.columns))


class GroupMedianImputer:
    """Fill ``col`` with the median of its group, then with the median of the
    already group-filled column within the scope. Known values never change;
    a row whose group keys are NULL, or whose group has no known value, takes
    the fallback.

    One aggregate counts (scope, group, value); group medians and the scope
    fallback are weighted medians of those counts.
    """

    def __init__(self, col: str, by: Sequence[str], scope: str = "per_split", split_col: str = "split"):
        self.col, self.by, self.scope, self.split_col = col, list(by), scope, split_col

    def fit(self, df: DataFrame) -> "GroupMedianModel":
        src, skeys = _scope_frame(df, self.scope, self.split_col)
        c = self.col
        counts = cut_lineage(src.groupBy(*skeys, *self.by, c).agg(F.count(F.lit(1)).alias("_n")))
        keyed = counts
        for b in self.by:
            keyed = keyed.filter(F.col(b).isNotNull())
        group = [*skeys, *self.by]
        middle = quantile_table(keyed, [c], [0.5], group, "_n").select(*group, F.col(c)[0].alias("_med"))
        medians = middle.filter(F.col("_med").isNotNull())
        missing = keyed.filter(F.col(c).isNull()).groupBy(*group).agg(F.sum("_n").alias("_n"))
        known = counts.filter(F.col(c).isNotNull()).select(*skeys, F.col(c).alias("_v"), "_n")
        extra = missing.join(medians, group).select(*skeys, F.col("_med").alias("_v"), "_n")
        fallback = quantile_table(known.unionByName(extra), ["_v"], [0.5], skeys, "_n").select(
            *skeys, F.col("_v")[0].alias("_fallback"))
        return GroupMedianModel(self, medians, collect_small(fallback), skeys)


class GroupMedianModel:
    def __init__(self, est: GroupMedianImputer, medians: DataFrame, fallbacks, skeys):
        self.est, self.skeys, self.medians = est, skeys, medians
        self.fallbacks = [(tuple(r[k] for k in skeys), r["_fallback"]) for r in fallbacks]

    def transform(self, df: DataFrame, filled_col: str | None = None) -> DataFrame:
        est = self.est
        c = F.col(est.col)
        fallback = F.lit(None).cast("double")
        for values, med in self.fallbacks:
            if med is None:
                continue
            cond = F.lit(True)
            for k, v in zip(self.skeys, values):
                cond = cond & (F.col(k) == F.lit(v))
            fallback = F.when(cond, F.lit(float(med))).otherwise(fallback)
        cols = list(df.columns)
        out = join_small(df, self.medians, self.skeys + est.by, "left")
        if filled_col:
            out = out.withColumn(filled_col, c.isNull())
            cols = cols + [filled_col]
        out = out.withColumn(est.col, F.coalesce(c, F.col("_med"), fallback))
        return out.select(*cols)


class MedianImputer:
    """Fill each column with its median within the scope."""

    def __init__(self, cols: Sequence[str], scope: str = "per_split", split_col: str = "split"):
        self.cols, self.scope, self.split_col = list(cols), scope, split_col

    def fit(self, df: DataFrame) -> "ScopedFillModel":
        src, skeys = _scope_frame(df, self.scope, self.split_col)
        stats = quantile_table(src, self.cols, [0.5], skeys).select(*skeys, *[F.col(c)[0].alias(c) for c in self.cols])
        return ScopedFillModel(self.cols, skeys, collect_small(stats))


class CohortMeanImputer:
    """Fill a column with the mean of the rows matching ``predicate`` within
    the scope, or the scope's overall mean when the cohort has no value.
    Every NULL is filled, inside the cohort or not."""

    def __init__(self, col: str, predicate: Column, scope: str = "per_split", split_col: str = "split"):
        self.col, self.predicate, self.scope, self.split_col = col, predicate, scope, split_col

    def fit(self, df: DataFrame) -> "ScopedFillModel":
        src, skeys = _scope_frame(df, self.scope, self.split_col)
        c = F.col(self.col)
        stats = src.groupBy(*skeys).agg(
            F.coalesce(F.avg(F.when(self.predicate, c)), F.avg(c)).alias(self.col)
        )
        return ScopedFillModel([self.col], skeys, collect_small(stats))


class ScopedFillModel:
    """Fill values per scope key, inlined as literals."""

    def __init__(self, cols, skeys, rows):
        self.cols, self.skeys = cols, skeys
        self.values = [(tuple(r[k] for k in skeys), {c: r[c] for c in cols}) for r in rows]

    def transform(self, df: DataFrame) -> DataFrame:
        for c in self.cols:
            expr = F.lit(None).cast("double")
            for keyvals, vals in self.values:
                if vals[c] is None:
                    continue
                cond = F.lit(True)
                for k, v in zip(self.skeys, keyvals):
                    cond = cond & (F.col(k) == F.lit(v))
                expr = F.when(cond, F.lit(float(vals[c]))).otherwise(expr)
            df = df.withColumn(c, F.coalesce(F.col(c), expr))
        return df


def impute_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Fill NULLs of ``col`` with a literal; empty strings are values."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def most_frequent(df: DataFrame, col: str) -> object | None:
    """The non-null value occurring most often; ties go to the lowest value."""
    row = (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(col).asc())
        .first()
    )
    return None if row is None else row[col]


def impute_nearest_group(df: DataFrame, col: str, by: str, measure: str) -> DataFrame:
    """Fill a NULL ``col`` with the category whose mean ``measure`` within the
    row's ``by`` group is closest to the row's own ``measure``; ties go to the
    lowest category. Rows without a known ``by`` or ``measure``, or without a
    candidate, keep NULL.

    The means and the distinct measures of the rows to fill stand in one order
    per group, so the closest mean is the next one on either side.
    """
    x = F.col(measure).cast("double")
    usable = F.col(by).isNotNull() & x.isNotNull()
    known = df.filter(F.col(col).isNotNull() & usable).groupBy(F.col(by).alias("_by"), F.col(col).alias("_cat")).agg(F.avg(x).alias("_x"))
    means = known.groupBy("_by", "_x").agg(F.min("_cat").alias("_cat"))
    asked = df.filter(F.col(col).isNull() & usable).select(F.col(by).alias("_by"), x.alias("_x")).distinct()
    points = means.unionByName(asked, allowMissingColumns=True).groupBy("_by", "_x").agg(F.max("_cat").alias("_cat"))
    points = points.withColumn("_mean", F.when(F.col("_cat").isNotNull(), F.struct("_x", "_cat")))
    side = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.abs(F.col(c)["_x"] - F.col("_x")).alias("far"), F.col(c)["_cat"].alias("cat")))
    found = nearest_known(points, ["_by"], "_x", "_mean").select("_by", "_x", F.least(side("_last"), side("_next"))["cat"].alias("_fill"))
    need = df.filter(F.col(col).isNull())
    filled = need.join(found, (need[by] == found["_by"]) & (need[measure].cast("double") == found["_x"]), "left")
    return df.filter(F.col(col).isNotNull()).unionByName(
        filled.withColumn(col, F.col("_fill")).select(*df.columns))
