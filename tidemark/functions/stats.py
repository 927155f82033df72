"""Exact statistics fitted on whole columns, most of them as driver scalars.

Quantiles interpolate linearly between order statistics at position
``p * (n - 1)``. Columns of few distinct values are counted by value in one
aggregate; of others no task holds all values: running totals over range
partitions find the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cumulative import running_totals

#: Distinct values of one group that a task may hold.
MAX_VALUES = 500_000


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (),
                   weight: str | None = None) -> DataFrame:
    """The quantiles ``probs`` of each column's non-null values as an array of
    its name, per group ``by`` (without NULLs). Rows count ``weight`` times.
    NULL where a group has no values."""
    by, weight = list(by), F.col(weight) if weight else F.lit(1)
    seen = df.groupBy(*by).agg(*[F.approx_count_distinct(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)])
    most = seen.agg(*[F.max(f"n{i}") for i in range(len(cols))]).first()
    few = [c for c, n in zip(cols, most) if (n or 0) <= MAX_VALUES]
    at = F.array(*[F.lit(float(p)) for p in probs])
    table = df.groupBy(*by).agg(F.count("*").alias("_rows"), *[F.percentile(F.col(f"`{c}`"), at, weight).alias(c) for c in few])
    for c in (c for c in cols if c not in few):
        steps = running_totals(df.select(*by, F.col(f"`{c}`").alias("_x"), weight.alias("_w")), by, "_x", ["_w"])
        picked = []
        for p in probs:
            place = F.lit(float(p)) * (F.col("total__w") - 1)
            low, high = (F.min(F.when(F.col("cum__w") > edge(place), F.col("_x"))) for edge in (F.floor, F.ceil))
            picked.append(low + (high - low) * F.max(place - F.floor(place)))
        found = steps.groupBy(*by).agg(F.array(*picked).cast("array<double>").alias(c))
        table = table.join(found, by, "left") if by else table.join(F.broadcast(found), F.lit(True), "left")
    return table.select(*by, *[F.col(f"`{c}`") for c in cols])


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of each column's non-null values."""
    row = quantile_table(df, cols, probs).first()
    return {c: list(v) if v is not None else [None] * len(probs) for c, v in zip(cols, row)}


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Count, mean, sample and population standard deviation, min and max."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.stddev_pop(x).alias(f"{c}__std_pop"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs).first()
    keys = ("n", "mean", "std", "std_pop", "min", "max")
    return {c: {k: row[f"{c}__{k}"] for k in keys} for c in cols}
