"""Approximate nearest vectors by an inverted multi-index.

Both halves of a vector are quantised by a codebook of their own, and a pair of
centroids is a cell. A search visits cells by the sum of its distances to both
centroids, which a heap yields in order, until the cells visited hold enough
rows; these are ranked by their true distance. How many rows are enough is
measured on the whole table: for a fixed number of rows the true neighbours
are looked up, and with them how far a search has to go to meet them.

Cells are dealt in order to blocks of bounded size, a crowded cell to several.
A search goes to each block that holds one of its cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

FIT_ROWS = 16_384
PROBES = 256
ROWS_PER_CELL = 16
MAX_CENTROIDS = 512
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 8_192
LEAST_READ = 1_024


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _codebook(x: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Centres of ``x`` by k-means; a centre that loses all rows stays."""
    centres = x[np.random.default_rng(7).choice(len(x), size, replace=False)]
    for _ in range(steps):
        nearest = _squares(x, centres).argmin(1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        centres[used] = np.add.reduceat(x[order], first) / np.diff(np.append(first, len(x)))[:, None]
    return centres


class MultiIndex:
    """Two codebooks and the number of rows in each pair of centroids."""

    def __init__(self, sample: np.ndarray, rows: int):
        size = int(min(MAX_CENTROIDS, len(sample), max(1, round((rows / ROWS_PER_CELL) ** 0.5))))
        self.half = (sample.shape[1] + 1) // 2
        self.centres = _codebook(sample[:, : self.half], size), _codebook(sample[:, self.half :], size)
        self.size, self.rows = size, np.zeros(size * size, np.int64)

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _squares(x[:, : self.half], self.centres[0]), _squares(x[:, self.half :], self.centres[1])

    def cells(self, x: np.ndarray) -> np.ndarray:
        left, right = self.distances(x)
        return left.argmin(1) * self.size + right.argmin(1)

    def visit(self, left: np.ndarray, right: np.ndarray) -> Iterator[int]:
        """Cells that hold rows, by ascending sum of both distances."""
        rows, columns = np.argsort(left), np.argsort(right)
        left, right = left[rows].tolist(), right[columns].tolist()
        heap = [(left[0] + right[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            cell = int(rows[i] * self.size + columns[j])
            if self.rows[cell]:
                yield cell
            if j + 1 < self.size:
                heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
            if j == 0 and i + 1 < self.size:
                heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))

    def deal(self) -> None:
        """Give the cells to blocks of ``BLOCK_ROWS`` in order. A cell has its
        ``first`` block and, if it is larger than a block, ``parts`` of them."""
        self.parts, self.first = np.maximum(1, -(-self.rows // BLOCK_ROWS)), np.zeros_like(self.rows)
        block = taken = 0
        for cell in np.flatnonzero(self.rows):
            if taken and taken + self.rows[cell] > BLOCK_ROWS:
                block, taken = block + 1, 0
            self.first[cell] = block
            taken += self.rows[cell]
            if self.parts[cell] > 1:
                block, taken = block + self.parts[cell], 0
        self.blocks = int(block) + 1

    def reach(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many rows a search for each row of ``x`` reads until it has
        visited the cell given beside it."""
        left, right = self.distances(x)
        read = np.empty(len(x), np.int64)
        for i in range(len(x)):
            far = (left[i][:, None] + right[i]).ravel()
            read[i] = self.rows[far <= far[cells[i]]].sum()
        return read


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` lowest scores of different ids, ties to the smaller id."""
    near = np.arange(len(ids))
    if len(ids) > 2 * k:
        short = np.flatnonzero(scores <= np.partition(scores, 2 * k)[2 * k])
        near = short if len(np.unique(ids[short])) >= k else near
    order = near[np.lexsort((ids[near], scores[near]))]
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:k]]


def _fit(entries: DataFrame, rows: int, k: int, recall: float) -> tuple[MultiIndex, int]:
    """The index over all entries and the number of rows a search has to read."""
    index = MultiIndex(_matrix(entries.orderBy(F.xxhash64("id")).limit(FIT_ROWS).toArrow()["vector"]), rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros_like(index.rows)
        for batch in batches:
            found += np.bincount(index.cells(_matrix(batch["vector"])), minlength=len(found))
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"cell": cells, "rows": found[cells]})

    counts = entries.mapInArrow(count, "cell long, rows long").groupBy("cell").agg(F.sum("rows").alias("rows")).toArrow()
    probes = entries.orderBy(F.xxhash64("id", F.lit(1))).limit(PROBES).toArrow()
    ids, asked = probes["id"].to_numpy(), _matrix(probes["vector"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            x, own = _matrix(batch["vector"]), batch["id"].to_numpy()
            cells, far = index.cells(x), _squares(asked, x)
            for i in range(len(ids)):
                joined = [np.concatenate(pair) for pair in zip(best[i], (own, np.where(own == ids[i], np.inf, far[i]), cells))]
                keep = _best(joined[0], joined[1], k)
                best[i] = tuple(column[keep] for column in joined)
        probe = np.repeat(np.arange(len(ids)), [len(b[0]) for b in best])
        found, far, cells = (np.concatenate([b[c] for b in best] or [[]]) for c in range(3))
        kept = np.isfinite(far)
        yield pa.RecordBatch.from_pydict({
            "probe": probe[kept], "id": found[kept].astype(np.int64), "far": far[kept], "cell": cells[kept].astype(np.int64)})

    order = Window.partitionBy("probe").orderBy("far", "id")
    true = entries.mapInArrow(neighbours, "probe long, id long, far double, cell long").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k).toArrow()
    index.rows[counts["cell"].to_numpy()] = counts["rows"].to_numpy()
    index.deal()
    read = index.reach(asked[true["probe"].to_numpy()], true["cell"].to_numpy())
    return index, max(LEAST_READ, int(np.quantile(read, recall, method="higher")) if len(read) else 0)


def _search_block(cells: int, k: int):
    def run(block: pa.Table) -> pa.Table:
        ids, is_query, x = block["id"].to_numpy(), block["is_query"].to_numpy(), _matrix(block["vector"])
        visits = block["cells"].combine_chunks()
        entries, queries = np.flatnonzero(~is_query), np.flatnonzero(is_query)
        at, visited, out = visits.take(pa.array(entries)).flatten().to_numpy(), np.zeros(cells, bool), []
        for query in queries:
            wanted = visits[query].values.to_numpy()
            visited[wanted] = True
            met = entries[visited[at]]
            visited[wanted] = False
            met = met[ids[met] != ids[query]]
            score = np.sqrt(((x[met] - x[query]) ** 2).sum(1))
            best = _best(ids[met], score, k)
            out.append((np.full(len(best), ids[query]), ids[met[best]], score[best]))
        found = [np.concatenate(column) for column in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """For each row marked by ``is_query`` the ``k`` nearest other rows found:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller id.

    ``recall`` is the share of true neighbours that searches should meet; it is
    held on ``PROBES`` rows searched exactly. A search reads ``LEAST_READ`` rows
    or more, so small tables are searched whole. Codebooks are fitted on at most
    ``FIT_ROWS`` rows, and every row is indexed. Rows with a NULL id, without a
    vector, with a NULL, non-finite or only zero components, or of another
    length than most vectors take no part. Repeated rows count once; an id with
    several vectors counts by the closest one.
    """
    vector = F.col(f"`{vector_col}`")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(F.col("id").isNotNull() & usable)
    # more than k + 1 rows at one point cannot be among the k nearest of any
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = cut_lineage(rows.select("id", "vector").distinct().withColumn("place", place).filter(F.col("place") <= k + 1).drop("place"))
    longest = entries.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if longest is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    entries = entries.filter(F.size("vector") == longest["length"])
    index, enough = _fit(entries, longest["count"], k, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = index.distances(_matrix(batch["vector"]))
            query, block, cells = [], [], []
            for i in range(batch.num_rows):
                read, met = 0, {}
                for cell in index.visit(left[i], right[i]):
                    for part in range(index.parts[cell]):
                        met.setdefault(int(index.first[cell]) + part, []).append(cell)
                    read += index.rows[cell]
                    if read >= enough:
                        break
                query += [i] * len(met)
                block += met.keys()
                cells += met.values()
            chosen = batch.select(["id", "vector"]).take(pa.array(query, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(block, pa.int64()), pa.array(cells, pa.list_(pa.int64()))],
                                             names=["id", "vector", "block", "cells"])

    kind = rows.schema["vector"].dataType.simpleString()
    queries = cut_lineage(rows.filter(F.col("is_query") & (F.size("vector") == longest["length"])).select("id", "vector").distinct()
                          .mapInArrow(route, f"id long, vector {kind}, block long, cells array<long>"))
    pieces = np.zeros(index.blocks, np.int64)
    for block, asked in queries.groupBy("block").count().collect():
        pieces[block] = -(-asked // BLOCK_QUERIES)

    def place_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch["vector"]))
            block = index.first[cells] + batch["id"].to_numpy() % index.parts[cells]
            copies = np.repeat(np.arange(len(block)), pieces[block])
            piece = np.arange(len(copies)) - np.repeat(np.cumsum(pieces[block]) - pieces[block], pieces[block])
            chosen = batch.select(["id", "vector"]).take(pa.array(copies))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array(block[copies]), pa.ListArray.from_arrays(np.arange(len(copies) + 1, dtype=np.int32), cells[copies]), pa.array(piece)],
                names=["id", "vector", "block", "cells", "piece"])

    many = F.element_at(F.lit(pieces.tolist()), (F.col("block") + 1).cast("int"))
    asked = queries.withColumn("piece", F.pmod(F.xxhash64("id"), many)).withColumn("is_query", F.lit(True))
    held = entries.mapInArrow(place_entries, f"id long, vector {kind}, block long, cells array<long>, piece long").withColumn(
        "is_query", F.lit(False))
    found = held.unionByName(asked).groupBy("block", "piece").applyInArrow(
        _search_block(len(index.rows), k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
