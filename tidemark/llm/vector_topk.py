"""Exact nearest vectors by integer inner product, from sorted lists alone.

Per dimension the candidates stand in a list sorted by their component. A
search reads all lists in step, from the end that its own sign favours. What
was read bounds each score from both sides: unread components lie between the
last value read and the end of the list. Reading stops once few enough
candidates can still reach the best scores, and only those are summed up.
Candidates and searches meet in tiles of bounded size; a last window keeps the
best of all tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TILE_CANDIDATES = 65_536
TILE_QUERIES = 16_384
DEPTHS = (0.25, 0.5, 0.75, 1.0)
_BLOCK_PAIRS = 4_000_000


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best (query row, vector row, score) of one tile, fewer if
    there are no more vectors; ties go to the smaller id. A vector with the
    query's id is the query itself and left out."""
    size = max(np.abs(queries).max(initial=0), 1) * max(np.abs(vectors).max(initial=0), 1) * vectors.shape[1]
    kind = np.float32 if size < 2**24 else np.float64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    lists = np.sort(vectors, axis=0)
    out: list[tuple[int, int, int]] = []
    step = max(1, _BLOCK_PAIRS // max(1, len(vectors)))
    for first in range(0, len(queries), step):
        active = np.arange(first, min(first + step, len(queries)))
        for depth in DEPTHS:
            read = max(1, round(depth * len(vectors)))
            down, up = lists[-read], lists[read - 1]  # last values read from either end
            likes, dislikes = np.maximum(queries[active], 0), np.minimum(queries[active], 0)
            most = likes @ np.maximum(vectors, down).T + dislikes @ np.minimum(vectors, up).T
            if depth < 1:
                least = (likes @ np.where(vectors >= down, vectors, lists[0]).T
                         + dislikes @ np.where(vectors <= up, vectors, lists[-1]).T)
            else:
                least = most
            own = query_ids[active][:, None] == ids
            most[own] = least[own] = -np.inf
            if len(ids) > k:
                bar = -np.partition(-least, k - 1, axis=1)[:, k - 1]
            else:
                bar = np.full(len(active), -np.inf)
            can = (most >= bar[:, None]) & (most > -np.inf)
            ready = (can.sum(axis=1) <= 8 * k) | (depth == 1)
            for row in np.flatnonzero(ready):
                left = np.flatnonzero(can[row])
                score = (vectors[left] @ queries[active[row]]) if depth < 1 else most[row, left]
                for i in np.lexsort((ids[left], -score))[:k]:
                    out.append((active[row], left[i], int(score[i])))
            active = active[~ready]
            if not len(active):
                break
    return out


def _search_tile(k: int):
    def run(tile: pa.Table) -> pa.Table:
        ids, is_query = tile.column("id").to_numpy(), tile.column("is_query").to_numpy()
        values = tile.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        q, v = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        found = nearest(values[q], ids[q], values[v], ids[v], k) if len(q) and len(v) else []
        a, b, score = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({"query_id": ids[q][list(a)] if found else pa.array([], pa.int64()),
                         "vec_id": ids[v][list(b)] if found else pa.array([], pa.int64()), "score": pa.array(score, pa.int64())})

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """For each row marked by ``is_query`` the ``k`` other rows with the highest
    inner product of ``floor(scale * component)``: ``query_id``, ``rank`` from
    1, ``vec_id``, ``score``.

    Rows with a NULL id, no vector, an empty one, or a NULL or non-finite
    component take no part; vectors of different length are not compared.
    Rows with one id count as one row. Scores are exact below 2^53.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    src = vectors.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    ).dropDuplicates(["id"])
    total, asked = src.agg(F.count("*"), F.count_if("is_query")).first()
    spread = min(vectors.sparkSession.sparkContext.defaultParallelism, total // 2048 + 1)
    shards, blocks = max(-(-total // TILE_CANDIDATES), spread), -(-asked // TILE_QUERIES) or 1
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    own_block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = src.select("id", F.lit(False).alias("is_query"), "vector", own.alias("shard"), every(blocks).alias("block"))
    queries = src.filter("is_query").select("id", "is_query", "vector", own_block.alias("block"), every(shards).alias("shard"))
    found = candidates.unionByName(queries).groupBy("shard", "block", F.size("vector")).applyInArrow(
        _search_tile(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
