"""Profiling: shapes, missing values, distributions, group statistics and
correlations. Each report is one or two aggregates over the table (several
statistics fused into one pass) and is returned in long form as a
DataFrame; nothing row-level reaches the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.stats import quantile_table, quantiles
from tidemark.functions.tables import join_small

#: approx_quantiles are off by at most one rank in this many.
APPROX_ACCURACY = 10_000


def _explode_structs(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def columns_by_role(df: DataFrame, prefixes: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column: 'indicator' for a numeric column whose name starts
    with one of ``prefixes``, 'numeric' for other numeric columns, 'other'."""
    rows = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.NumericType):
            role = "indicator" if any(f.name.startswith(p) for p in prefixes) else "numeric"
        else:
            role = "other"
        rows.append((f.name, role))
    schema = "column_name string, role string"
    return df.sparkSession.createDataFrame(rows, schema)


def overview(df: DataFrame) -> DataFrame:
    """Rows, columns, each column's type and whether it has a NULL."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    ncols = len(df.columns)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.lit(ncols).alias("columns"),
            (F.col("_rows") > F.col(f"_n{i}")).alias("has_missing"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _explode_structs(counts, structs)


def null_profile(df: DataFrame, decimals: int = 2) -> DataFrame:
    """NULL count and percentage (halves to even) per column, most missing first."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("missing"),
            F.bround(
                F.when(
                    F.col("_rows") > 0,
                    F.lit(100.0) * (F.col("_rows") - F.col(f"_n{i}")) / F.col("_rows"),
                ).otherwise(F.lit(0.0)),
                decimals,
            ).alias("missing_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _explode_structs(counts, structs).orderBy(F.col("missing").desc(), F.col("column_name"))


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max per column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    quartiles, aggs = quantiles(df, cols, [0.25, 0.5, 0.75]), []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"),
            F.lit(quartiles[c][0]).cast("double").alias("q25"),
            F.lit(quartiles[c][1]).cast("double").alias("q50"),
            F.lit(quartiles[c][2]).cast("double").alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _explode_structs(stats, structs)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of every non-null value of each column, most frequent first."""
    pairs = _explode_structs(
        df, [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    return (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("column_name", F.col("count").desc(), "value")
    )


def class_distribution(df: DataFrame, label: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Count and share per class; an absent class reports 0."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count(F.when(F.col(label) == F.lit(v), F.lit(1))).alias(f"_c{i}") for i, v in enumerate(classes)],
    )
    structs = [
        F.struct(
            F.lit(v).cast("int").alias(label),
            F.col(f"_c{i}").alias("count"),
            F.when(F.col("_all") > 0, F.col(f"_c{i}") / F.col("_all")).otherwise(F.lit(0.0)).alias("share"),
        )
        for i, v in enumerate(classes)
    ]
    return _explode_structs(counts, structs)


def split_balance(
    df: DataFrame, label: str, split_col: str = "split",
    splits: Sequence[str] = ("train", "val", "test"), classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Rows per (split, class), with the split's size and share and the class
    share within it; split 'all' covers every row."""
    aggs = []
    for s in list(splits) + ["all"]:
        in_split = F.lit(True) if s == "all" else (F.col(split_col) == F.lit(s))
        for v in classes:
            aggs.append(F.count(F.when(in_split & (F.col(label) == F.lit(v)), F.lit(1))).alias(f"{s}__{v}"))
        aggs.append(F.count(F.when(in_split, F.lit(1))).alias(f"{s}__rows"))
    counts = df.agg(*aggs)
    structs = []
    for s in list(splits) + ["all"]:
        for v in classes:
            rows, srows, total = F.col(f"{s}__{v}"), F.col(f"{s}__rows"), F.col("all__rows")
            structs.append(
                F.struct(
                    F.lit(s).alias("split"),
                    F.lit(v).cast("int").alias(label),
                    rows.alias("rows"),
                    srows.alias("split_rows"),
                    F.when(total > 0, srows / total).alias("split_share"),
                    F.when(srows > 0, rows / srows).alias("class_share"),
                )
            )
    return _explode_structs(counts, structs)


def compare_splits(
    df: DataFrame, cols: Sequence[str], split_col: str = "split",
    splits: Sequence[str] = ("train", "val", "test"),
) -> DataFrame:
    """Mean, sample std, min and max of each column in each split."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
        ]
    stats = df.groupBy(split_col).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(split_col).alias("split"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    out = stats.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
    return out.filter(F.col("split").isin(list(splits)))


def group_stats(df: DataFrame, by: Sequence[str], col: str, split_col: str = "split") -> DataFrame:
    """Mean, median and non-null count of ``col`` per (split, *by); groups
    with a NULL key are dropped, all-NULL groups appear with count 0."""
    keyed = df
    for b in by:
        keyed = keyed.filter(F.col(b).isNotNull())
    x, groups = F.col(col), [split_col, *by]
    medians = quantile_table(keyed, [col], [0.5], groups).select(*groups, F.col(col)[0].alias(f"median_{col}"))
    return keyed.groupBy(*groups).agg(F.avg(x).alias(f"mean_{col}"), F.count(x).alias("count")).join(medians, groups, "left").select(
        *groups, f"mean_{col}", f"median_{col}", "count")


def target_rate(
    df: DataFrame, features: Sequence[str], label: str, split_col: str = "split", decimals: int = 3
) -> DataFrame:
    """Positive rate (halves to even) and rows per (feature, value, split)."""
    pairs = df.select(
        F.col(split_col).alias("split"),
        F.col(label).alias("_y"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features])
        ).alias("_p"),
    ).select("_p.feature", "_p.value", "split", "_y")
    return (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("feature", "value", "split")
        .agg(F.bround(F.avg("_y"), decimals).alias("rate"), F.count(F.lit(1)).alias("count"))
    )


def _bin_index(x: Column, lo: Column, w: Column, bins: int) -> Column:
    """Equal-width bin of ``x``: bin i holds [lo + i w, lo + (i+1) w), the last
    bin also holds the maximum. The floor is corrected against the edges."""
    b0 = F.least(F.greatest(F.floor((x - lo) / w).cast("int"), F.lit(0)), F.lit(bins - 1))
    down = x < lo + b0.cast("double") * w
    up = (b0 < F.lit(bins - 1)) & (x >= lo + (b0 + 1).cast("double") * w)
    return F.when(down, b0 - 1).when(up, b0 + 1).otherwise(b0)


def histogram(
    df: DataFrame, cols: Sequence[str], bins: int = 30, split_col: str = "split"
) -> DataFrame:
    """Equal-width counts per (feature, split) over each split's own range;
    all bins appear, empty ones with count 0."""
    long = df.select(
        F.col(split_col).alias("split"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_p"),
    ).select("_p.feature", "split", "_p.x").filter(F.col("x").isNotNull())
    ranges = long.groupBy("feature", "split").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    ranges = ranges.select(
        "feature", "split",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    binned = join_small(long, ranges, ["feature", "split"], "inner").withColumn(
        "bin", _bin_index(F.col("x"), F.col("_lo"), F.col("_w"), bins)
    )
    counts = binned.groupBy("feature", "split", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))).select(
        "feature", "split", "bin",
        (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1).cast("double") * F.col("_w")).alias("upper"),
    )
    return grid.join(counts, ["feature", "split", "bin"], "left").select(
        "feature", "split", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def box_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Linear quartiles, fences, whiskers (extreme values inside the fences)
    and the number of values strictly outside the fences."""
    qs = quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs, structs = [], []
    for i, c in enumerate(cols):
        q1, q2, q3 = qs[c]
        x = F.col(c).cast("double")
        if q1 is None:
            lower = upper = None
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}"),
                     F.lit(0).cast("long").alias(f"o{i}")]
        else:
            iqr = q3 - q1
            lower, upper = q1 - k * iqr, q3 + k * iqr
            aggs += [
                F.min(F.when(x >= F.lit(lower), x)).alias(f"lw{i}"),
                F.max(F.when(x <= F.lit(upper), x)).alias(f"uw{i}"),
                F.count(F.when((x < F.lit(lower)) | (x > F.lit(upper)), F.lit(1))).alias(f"o{i}"),
            ]
        lit = lambda v: F.lit(v).cast("double")
        structs.append(
            F.struct(
                F.lit(c).alias("feature"), lit(q1).alias("q1"), lit(q2).alias("median"), lit(q3).alias("q3"),
                lit(None if q1 is None else q3 - q1).alias("iqr"), lit(lower).alias("lower_fence"),
                lit(upper).alias("upper_fence"), F.col(f"lw{i}").alias("lower_whisker"),
                F.col(f"uw{i}").alias("upper_whisker"), F.col(f"o{i}").cast("long").alias("outliers"),
            )
        )
    return _explode_structs(df.agg(*aggs), structs)


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts for every pair (x before y) over the rows
    where both are non-null, each pair with its own ranges."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.min(F.when(both, xa)).alias(f"ax{j}"), F.max(F.when(both, xa)).alias(f"bx{j}"),
                 F.min(F.when(both, xb)).alias(f"ay{j}"), F.max(F.when(both, xb)).alias(f"by{j}")]
    r = df.agg(*aggs).first()
    structs = []
    for j, (a, b) in enumerate(pairs):
        if r[f"ax{j}"] is None:
            continue

        def edges(lo, hi):
            if lo == hi:
                lo, hi = lo - 0.5, lo + 0.5
            return lo, (hi - lo) / bins

        lx, wx = edges(r[f"ax{j}"], r[f"bx{j}"])
        ly, wy = edges(r[f"ay{j}"], r[f"by{j}"])
        xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
        structs.append(
            F.when(
                xa.isNotNull() & xb.isNotNull(),
                F.struct(
                    F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
                    _bin_index(xa, F.lit(lx), F.lit(wx), bins).alias("bin_x"),
                    _bin_index(xb, F.lit(ly), F.lit(wy), bins).alias("bin_y"),
                ),
            )
        )
    if not structs:
        schema = "feature_x string, feature_y string, bin_x int, bin_y int, count bigint"
        return df.sparkSession.createDataFrame([], schema)
    cells = df.select(F.explode(F.array(*structs)).alias("_s")).filter(F.col("_s").isNotNull()).select("_s.*")
    return cells.groupBy("feature_x", "feature_y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows; NULL with
    fewer than two such rows or a constant column there."""
    aggs, idx = [], {}
    for i, a in enumerate(cols):
        for b in cols[i:]:
            j = len(idx)
            idx[(a, b)] = j
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.count(F.when(both, F.lit(1))).alias(f"n{j}"),
                F.var_pop(F.when(both, xa)).alias(f"va{j}"),
                F.var_pop(F.when(both, xb)).alias(f"vb{j}"),
                F.covar_pop(F.when(both, xa), F.when(both, xb)).alias(f"c{j}"),
            ]
    stats = df.agg(*aggs)
    structs = []
    for a in cols:
        for b in cols:
            j = idx[(a, b)] if (a, b) in idx else idx[(b, a)]
            ok = (F.col(f"n{j}") >= 2) & (F.col(f"va{j}") > 0) & (F.col(f"vb{j}") > 0)
            raw = F.col(f"c{j}") / F.sqrt(F.col(f"va{j}") * F.col(f"vb{j}"))
            r = F.lit(1.0) if a == b else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
            structs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.when(ok, r).alias("r")))
    return _explode_structs(stats, structs)


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """``percentile_approx`` per column: each value is present in the column
    and its rank is within n / accuracy of the exact rank, in bounded memory."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    stats = df.agg(*[F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(f"q{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("feature"), F.lit(float(p)).alias("p"), F.col(f"q{i}")[k].alias("value"))
        for i, c in enumerate(cols)
        for k, p in enumerate(probs)
    ]
    return _explode_structs(stats, structs)
