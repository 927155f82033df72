"""How far newly arrived rows differ from the rows a model learns from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cumulative import running_totals
from tidemark.session import cut_lineage


def feature_drift(known: DataFrame, arrived: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Per feature: the share of NULLs in each table, the distance between the
    tables' distributions and, for categories, arrived rows with a value that
    ``known`` never holds.

    The distance is the largest gap between the cumulative shares for numbers
    and half the summed gap between the shares for categories, both over
    non-NULL values; NULL when a table has none. All features are counted per
    distinct value in one aggregate, and everything else reads those counts.
    """
    def values(df: DataFrame, old: int) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("number"),
                          F.lit(None).cast("string").alias("text")) for c in numbers]
        cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                           F.col(f"`{c}`").cast("string").alias("text")) for c in categories]
        return df.select(F.inline(F.array(*cells)), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    counts = cut_lineage(values(known, 1).unionByName(values(arrived, 0)).groupBy("feature", "number", "text").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")))
    missing = F.col("number").isNull() & F.col("text").isNull()
    sizes = counts.groupBy("feature").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in ("old", "new")],
        *[F.sum(F.when(missing, F.col(c)).otherwise(0)).alias(f"{c}_missing") for c in ("old", "new")])
    sizes = sizes.withColumns({f"{c}_known": F.col(f"{c}_rows") - F.col(f"{c}_missing") for c in ("old", "new")})
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    steps = running_totals(counts.filter("number is not null").select("feature", "number", "old", "new"),
                           ["feature"], "number", ["old", "new"])
    by_number = steps.groupBy("feature").agg(
        F.max(F.abs(share("cum_old", "total_old") - share("cum_new", "total_new"))).alias("distance"),
        F.lit(None).cast("long").alias("unseen"))
    by_text = counts.filter("text is not null").join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        (F.sum(F.abs(share("old", "old_known") - share("new", "new_known"))) / 2).alias("distance"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unseen"))
    names = known.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in [*numbers, *categories]])).alias("feature"))
    return names.join(sizes, "feature", "left").join(by_number.unionByName(by_text), "feature", "left").select(
        "feature", share("old_missing", "old_rows").alias("known_missing"), share("new_missing", "new_rows").alias("arrived_missing"),
        "distance", F.when(F.col("feature").isin(list(categories)), F.coalesce("unseen", F.lit(0))).alias("unseen"))
