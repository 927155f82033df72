"""Ranks and running totals without a single-partition window.

A window partitioned only by a label or a run would sort all of its rows in
one task. Instead, values are dealt to buckets, each bucket is totalled (a
small table), the bucket totals are prefix-summed, and the fine window runs
within (group, bucket) only, offset by the totals of earlier buckets. Equal
values always share a bucket, so ties are never split. Buckets of values are
range partitions, which Spark cuts at sampled quantiles: a few extreme values
do not crowd the rest into one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import HASH_BITS, hash60
from tidemark.functions.tables import join_small
from tidemark.session import cut_lineage

BLOCK_PLACES = 65_536


def _bucket_prefix(
    df: DataFrame, keys: Sequence[str], bucket: str, sums: Sequence[str]
) -> DataFrame:
    """Totals per (keys, bucket) with the sum of all earlier buckets."""
    tot = df.groupBy(*keys, bucket).agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    for c in sums:
        tot = tot.withColumn(f"_before_{c}", F.coalesce(F.sum(f"_bt_{c}").over(w), F.lit(0)))
        tot = tot.withColumn(f"total_{c}", F.sum(f"_bt_{c}").over(whole))
    return tot.drop(*[f"_bt_{c}" for c in sums])


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sums: Sequence[str],
    descending: bool = False,
    position: str | None = None,
) -> DataFrame:
    """One row per distinct (keys, order_col) with the summed ``sums`` there,
    ``cum_<c>`` (inclusive running total in the given order) and ``total_<c>``;
    with ``position``, also the 1-based place of the value in that order.
    Rows with a NULL key or value are left out.

    Rows are first aggregated to distinct values, so a value repeated by many
    rows is one row here.
    """
    keys, sums = list(keys), list(sums)
    agg = df.filter(F.col(order_col).isNotNull()).groupBy(*keys, order_col).agg(*[F.sum(c).alias(c) for c in sums])
    if position:
        agg, sums = agg.withColumn("_distinct", F.lit(1)), [*sums, "_distinct"]
    # written once: the cut points are sampled anew whenever the plan runs
    agg = cut_lineage(agg.repartitionByRange(*keys, order_col).withColumn("_part", F.spark_partition_id()))
    agg = join_small(agg, _bucket_prefix(agg, keys, "_part", sums), [*keys, "_part"], "inner")
    w = Window.partitionBy(*keys, "_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sums:
        up = F.col(f"_before_{c}") + F.sum(c).over(w)
        agg = agg.withColumn(f"cum_{c}", F.col(f"total_{c}") - up + F.col(c) if descending else up)
    agg = agg.drop("_part", *[f"_before_{c}" for c in sums])
    if position:
        agg = agg.withColumnRenamed("cum__distinct", position).drop("_distinct", "total__distinct")
    return agg


def with_neighbours(df: DataFrame, keys: Sequence[str], position: str, values: Sequence[str], reach: int) -> DataFrame:
    """``df`` with the ``values`` of up to ``reach`` rows before and after each
    row as arrays of structs ``_before`` and ``_after``, in order of
    ``position``, which numbers the rows of each group without gaps.

    Groups are cut into blocks (kept as ``_block``), which are longer than
    ``reach``; rows near a border are copied to the next block, so no join is
    needed.
    """
    block = lambda place: F.floor(place / BLOCK_PLACES)
    own, held = block(F.col(position)), F.collect_list(F.struct(*values))
    w = Window.partitionBy(*keys, "_block").orderBy(position)
    copies = F.array_distinct(F.array(own, block(F.col(position) - reach), block(F.col(position) + reach)))
    near = df.withColumn("_block", F.explode(copies)).withColumn("_before", held.over(w.rowsBetween(-reach, -1))).withColumn(
        "_after", held.over(w.rowsBetween(1, reach)))
    return near.filter(F.col("_block") == own)


def nearest_known(df: DataFrame, keys: Sequence[str], order_col: str, value: str) -> DataFrame:
    """``df`` with the closest non-NULL ``value`` at or before each row, and at
    or after it, in the order of ``order_col`` within its group: ``_last`` and
    ``_next``. Rows with a NULL key are left out.

    Each range partition looks within itself first; what it has to take from
    others is one value per side, carried over on a table of its edges.
    """
    df = cut_lineage(df.repartitionByRange(*keys, order_col).withColumn("_part", F.spark_partition_id()))
    group = [*keys, "_part"]
    known = F.when(F.col(value).isNotNull(), F.struct(order_col, value))
    edges = df.groupBy(*group).agg(F.min(known).alias("_first_in"), F.max(known).alias("_last_in"))
    parts = Window.partitionBy(*keys).orderBy("_part")
    edges = edges.select(
        *group, F.last("_last_in", True).over(parts.rowsBetween(Window.unboundedPreceding, -1))[value].alias("_from_before"),
        F.first("_first_in", True).over(parts.rowsBetween(1, Window.unboundedFollowing))[value].alias("_from_after"))
    rows = Window.partitionBy(*group).orderBy(order_col)
    last = F.last(value, True).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.first(value, True).over(rows.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return join_small(df, edges, group, "inner").withColumn("_last", F.coalesce(last, "_from_before")).withColumn(
        "_next", F.coalesce(following, "_from_after")).drop("_part", "_from_before", "_from_after")


def renumber(df: DataFrame, keys: Sequence[str], block: str, position: str, out: str) -> DataFrame:
    """Places ``out`` from 1 without gaps for rows left of a numbered table,
    whose ``block`` ascends with ``position``."""
    rows = df.withColumn("_one", F.lit(1))
    rows = join_small(rows, _bucket_prefix(rows, keys, block, ["_one"]), [*keys, block], "inner")
    place = F.row_number().over(Window.partitionBy(*keys, block).orderBy(position))
    return rows.withColumn(out, F.col("_before__one") + place).drop("_one", "_before__one", "total__one")


def hash_rank(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    seed: int,
    purpose: str,
    bits: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows within ``strata`` (1-based) by a seeded hash of ``id_col``,
    ties by ``id_col``. Repeatable and independent of partitioning.

    The hash space is cut into ``2**bits`` buckets; bucket sizes are
    prefix-summed on a small table and the row window runs per
    (strata, bucket), so the work spreads over many tasks.
    """
    strata = list(strata)
    x = df.withColumn("_u", hash60(seed, purpose, F.col(id_col)))
    x = x.withColumn("_b", F.shiftrightunsigned("_u", HASH_BITS - bits)).withColumn(
        "_one", F.lit(1)
    )
    prefix = _bucket_prefix(x, strata, "_b", ["_one"]).drop("total__one")
    x = join_small(x, prefix, strata + ["_b"], "inner", max_rows=1 << (bits + 4))
    w = Window.partitionBy(*strata, "_b").orderBy("_u", id_col)
    return x.withColumn(rank_col, F.col("_before__one") + F.row_number().over(w)).drop(
        "_u", "_b", "_one", "_before__one"
    )
