"""Feature derivation: tokens from text, rare-value grouping, key frequencies,
prefixes and quantile bands. All are built-in column expressions except the
key frequency, which is an aggregate joined back with hot keys split off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tables import HOT_KEY_ROWS, lookup_join

# The title is the first run of ASCII letters with a space just before it and
# a period just after it ("Surname, Mr. Given" gives "Mr").
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Titles kept as they are; every other title, and a missing one, is grouped.
COMMON_TITLES = ("Mr", "Miss", "Mrs", "Master")

# Destinations kept by the staged recipe; the rest become "Other".
COMMON_DESTINATIONS = ("New York, NY", "London", "Paris, France", "Montreal, PQ", "Unknown")


def extract_token(df: DataFrame, col: str, pattern: str, out: str, group: int = 1) -> DataFrame:
    """Group ``group`` of the first match of ``pattern`` in ``col``; NULL if none."""
    token = F.regexp_extract(F.col(col), pattern, group)
    return df.withColumn(out, F.when(token != "", token))


def group_rare(df: DataFrame, col: str, keep: Sequence[str], other: str, out: str | None = None) -> DataFrame:
    """Values outside ``keep`` (exact match), including NULL, become ``other``."""
    c = F.col(col)
    return df.withColumn(out or col, F.when(c.isin(list(keep)), c).otherwise(F.lit(other)))


def extract_title(
    df: DataFrame,
    col: str = "name",
    out: str = "title",
    keep: Sequence[str] = COMMON_TITLES,
    other: str = "Rare",
) -> DataFrame:
    """Title from the name, uncommon or missing titles grouped as ``other``."""
    return group_rare(extract_token(df, col, TITLE_PATTERN, out), out, keep, other)


def frequent_values(df: DataFrame, col: str, min_count: int = 11) -> DataFrame:
    """Non-null values of ``col`` seen at least ``min_count`` times, with counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") >= min_count)
    )


def key_frequency(
    df: DataFrame, key: str, out: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Number of rows sharing each row's ``key`` (exact match); a NULL key
    counts 1 and NULL keys are never pooled.

    The count is an aggregate with map-side combining; it is joined back with
    hot keys broadcast, so a key holding a large share of rows never lands
    in one task.
    """
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_freq"))
        .withColumn("_rows", F.col("_freq"))
    )
    joined = lookup_join(df, counts, key, "_rows", hot_rows)
    return joined.withColumn(out, F.coalesce(F.col("_freq"), F.lit(1)).cast("long")).drop("_freq")


def extract_prefix(df: DataFrame, col: str, out: str, n: int = 1, drop_source: bool = True) -> DataFrame:
    """First ``n`` characters of ``col``; NULL for a NULL or empty value."""
    first = F.substring(F.col(col), 1, n)
    df = df.withColumn(out, F.when(first != "", first))
    return df.drop(col) if drop_source and col != out else df


def band(col: str, edges: Sequence[float]):
    """Band index of ``col`` for ascending ``edges``: 0 below the first edge,
    i when edges[i-1] <= x < edges[i], len(edges) at or above the last."""
    c = F.col(col)
    expr = F.lit(len(edges))
    for i in range(len(edges) - 1, -1, -1):
        expr = F.when(c < F.lit(edges[i]), F.lit(i)).otherwise(expr)
    return F.when(c.isNotNull(), expr.cast("int"))
