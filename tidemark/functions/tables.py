"""Joins against small or keyed tables, with sizes checked and hot keys split.

Two patterns recur:

* A fitted statistic keyed by a few grouping values (a median per split,
  class and sex) is joined back to every row. Such a table is broadcast only
  after its row count has been checked; beyond the bound the join shuffles.
* A per-key lookup (the first destination of a ticket, the passengers per
  ticket) is joined back on a key that may be hot: one ticket can hold a
  large share of all rows. Keys holding at least ``hot_rows`` rows are
  collected (there can be at most ``total / hot_rows`` of them), their lookup
  rows are broadcast to the rows that carry them, and only the remaining rows
  take the shuffle join, so no task receives a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 20_000


def checked_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Persist ``df`` and report whether it has at most ``max_rows`` rows."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return df, df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to a statistics table, broadcasting it when its checked
    size allows and shuffling otherwise."""
    small, fits = checked_small(small, max_rows)
    return big.join(F.broadcast(small) if fits else small, on, how)


def collect_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> list:
    """Collect a fitted table to the driver, refusing one beyond ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"fitted table has more than {max_rows} rows")
    return rows


def hot_keys(
    counts: DataFrame,
    key: str,
    count_col: str,
    hot_rows: int = HOT_KEY_ROWS,
    max_keys: int = MAX_HOT_KEYS,
) -> list:
    """Keys whose ``count_col`` is at least ``hot_rows``; the threshold doubles
    until at most ``max_keys`` qualify, so the list stays bounded."""
    threshold = max(1, hot_rows)
    while True:
        rows = (
            counts.filter(F.col(count_col) >= threshold)
            .select(key)
            .limit(max_keys + 1)
            .collect()
        )
        if len(rows) <= max_keys:
            return [r[0] for r in rows]
        threshold *= 2


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup`` (one row per key) on ``key``.

    ``lookup[count_col]`` holds how many of ``rows`` carry the key; keys with
    at least ``hot_rows`` rows are served by a broadcast of their lookup rows,
    the rest by a shuffle join. ``count_col`` is not part of the output.
    """
    # the lookup is an aggregate read twice (hot keys, then the join): keep it
    lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    hot = hot_keys(lookup, key, count_col, hot_rows)
    lookup = lookup.drop(count_col)
    if not hot:
        return rows.join(lookup, key, "left")
    is_hot = F.col(key).isin(hot)
    hot_part = rows.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), key, "left")
    cold_part = rows.filter(~is_hot | F.col(key).isNull()).join(
        lookup.filter(~is_hot), key, "left"
    )
    return hot_part.unionByName(cold_part)
