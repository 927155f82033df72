"""A Merkle tree over a dataset, with a proof for every row.

Rows are ranked within their group, and the digits of a rank to base 16 are
its path through the group's tree. Within blocks of 4096 rows the digit columns
are grouped away one after the other: each step nests the structs of up to 16
children in their parent's struct. Only the tops of the blocks go on to the
next round, so nothing holds more than a block. On the way back the path above
a block arrives as one more row of the block's own group, and exploding the
nested structs hands every row its siblings up to the root; nothing is joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

DIGIT_BITS = 4
DIGITS = 3
_HEX = 64
_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts end to end."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """The leaf of a row: each field as its length in bytes, a colon and its
    value, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings, level by level, lead to."""
    return F.aggregate(path, leaf, lambda below, level: digest(level["left"], below, level["right"]))


def _number(nodes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``nodes`` with the ``rank`` of each row within its keys, from 0.

    Rows are sorted over partitions by range. Only the first group of a
    partition can go on from earlier ones; the driver adds up how many rows it
    has there, one number a partition.
    """
    nodes = cut_lineage(nodes.repartitionByRange(*keys, *order).withColumn("part", F.spark_partition_id()))
    key = F.struct(F.lit(0).alias("all"), *keys)
    sizes = nodes.groupBy("part", key.alias("key")).count().groupBy("part").agg(
        F.min(F.struct("key", "count")).alias("first"), F.max(F.struct("key", "count")).alias("last"))
    earlier, open_key, rows = {}, None, 0
    for part, first, last in sorted(sizes.collect(), key=lambda r: r[0]):
        before = rows if first["key"] == open_key else 0
        open_key, rows = last["key"], last["count"] + (before if first["key"] == last["key"] else 0)
        if before:
            earlier[part] = before
    before = F.lit(0).cast("long")
    if earlier:
        nodes = nodes.withColumn("lead", F.min(key).over(Window.partitionBy("part")))
        found = F.map_from_arrays(F.lit(list(earlier)).cast("array<int>"), F.lit(list(earlier.values())).cast("array<long>"))
        before = F.when(F.col("lead") == key, F.coalesce(found[F.col("part")], before)).otherwise(before)
    place = F.row_number().over(Window.partitionBy("part", *keys).orderBy(*order)) - 1
    return nodes.withColumn("rank", place + before).drop("part", "lead")


def _blocks(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per block of ranks: the keys, the ``rank`` of the block and its
    top ``node`` with all nodes below. A first node without siblings is the top
    of its tree and is handed on as it is."""
    digits = [f"digit{i}" for i in range(DIGITS)]
    nodes = nodes.select(
        *keys, F.shiftright("rank", DIGIT_BITS * DIGITS).alias("block"), "node",
        *[F.shiftright("rank", DIGIT_BITS * i).bitwiseAND(2**DIGIT_BITS - 1).alias(d) for i, d in enumerate(digits)],
    ).repartition(*keys, "block")
    for level, digit in enumerate(digits):
        above = ["block", *digits[level + 1 :]]
        run = F.transform(F.array_sort(F.collect_list(F.struct(digit, "node"))), lambda x: x["node"])
        nodes = nodes.groupBy(*keys, *above).agg(run.alias("below"))
        alone = reduce(Column.__and__, [F.col(c) == 0 for c in above], F.size("below") == 1)
        top = F.when(alone, F.col("below")[0]["hash"]).otherwise(digest(F.array_join("below.hash", "")))
        nodes = nodes.select(*keys, *above, F.struct(top.alias("hash"), "below").alias("node"))
    return nodes.withColumnRenamed("block", "rank")


def _open(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """The nodes at the bottom of each block with the path ``above`` them."""
    for _ in range(DIGITS):
        run = F.col("node.below")
        inner = blocks.select(
            *keys, "rank", "above", F.array_join(run["hash"], "").alias("run"),
            ((F.size(run) == 1) & (run[0]["hash"] == F.col("node.hash"))).alias("alone"), F.posexplode(run).alias("at", "node"))
        at = F.col("at") * _HEX
        siblings = F.struct(F.substr("run", F.lit(1), at).alias("left"), F.substr("run", at + _HEX + 1).alias("right"))
        path = F.when(F.col("alone"), F.col("above.path")).otherwise(F.concat(F.array(siblings), F.col("above.path")))
        blocks = inner.select(*keys, (F.shiftleft("rank", DIGIT_BITS) + F.col("at")).alias("rank"), "node",
                              F.struct(path.alias("path"), "above.subroot", "above.root").alias("above"))
    return blocks


def prove_rows(rows: DataFrame, id_col: str, group_col: str, fields: Sequence[str], keep: Sequence[str] = (),
               out: str = "proof") -> DataFrame:
    """The id of every row, the columns in ``keep`` and a struct ``out`` with
    ``leaf``, ``subroot``, ``root`` and ``path``.

    Leaves are digests of ``fields``. Within a group they ascend by id (equal
    ids by leaf), and every 16 in a row, or what is left at the end, become one
    node until one is left: the subroot. The subroots, ordered by group with
    NULL first, become the root in the same way. ``path`` lists from the leaf
    up the siblings on either side. NULL ids come first, repeated rows are
    leaves of their own, and an empty table has no rows and no root.
    """
    leaf = row_digest([F.col(f"`{f}`") for f in fields])
    kept = F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([id_col, *keep]) if c != out])
    leaves = rows.select(F.col(f"`{group_col}`").alias("group"), F.struct(leaf.alias("hash"), kept.alias("row")).alias("node"))
    nodes, rounds = _number(leaves, ["group"], [f"node.row.`{id_col}`", "node.hash"]), []
    for keys in ["group"], []:
        while True:
            blocks = cut_lineage(_blocks(nodes, keys))
            rounds.append((keys, blocks))
            if not blocks.agg(F.max("rank")).first()[0]:
                break
            nodes = blocks.select(*keys, "rank", F.struct("node.hash").alias("node"))
        if keys:
            nodes = _number(blocks.select(F.struct("node.hash", "group").alias("node")), [], ["node.group"])
    keys, blocks = rounds.pop()
    nothing = F.array().cast(_PATH)
    opened = _open(blocks.withColumn("above", F.struct(
        nothing.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node.hash").alias("root"))), keys)
    for lower, blocks in reversed(rounds):
        if lower != keys:  # from the tree of groups into each group
            above = F.struct("above.path", F.col("node.hash").alias("subroot"), "above.root")
            opened = opened.select(F.col("node.group").alias("group"), F.lit(0).cast("long").alias("rank"), above.alias("above"))
        keys = lower
        handed = blocks.unionByName(opened.select(*keys, "rank", "above"), allowMissingColumns=True)
        opened = _open(handed.groupBy(*keys, "rank").agg(
            F.first("node", ignorenulls=True).alias("node"), F.first("above", ignorenulls=True).alias("above")), keys)
    proof = F.struct(F.col("node.hash").alias("leaf"), "above.subroot", "above.root", "above.path")
    return opened.select("node.row.*", proof.alias(out))
