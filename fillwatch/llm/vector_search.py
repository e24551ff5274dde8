"""Exact search for the vectors with the highest inner products, by reading sorted lists.

Every block of vectors is held as one list per component, sorted by value.  A
query reads all lists from their favourable ends, a stretch at a time, and
keeps for each vector a lower and an upper bound of its score: what it has
read of it, plus the least and the most that the unread components can add.
It stops when the vectors that can still reach the k-th best lower bound are
few, and then resolves the scores of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class SortedLists:
    """One block of vectors: ids, components and, per component, the rows in ascending order of value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.int64)
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(self.vectors.T, self.order, axis=1).astype(np.float64)

    def top(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The k best ``(vec_id, score)``, ties to the smaller id, leaving out ``own_id``."""
        n, dims = self.vectors.shape
        rows, parts = self.order.copy(), self.sorted.copy()
        # From the favourable end: highest values first for positive weights, lowest first for negative ones.
        rows[query > 0], parts[query > 0] = self.order[query > 0, ::-1], self.sorted[query > 0, ::-1]
        parts *= query[:, None]
        known, unread = np.zeros(n), np.ones((dims, n))
        open_rows = np.flatnonzero(self.ids != own_id)
        # With many components, no bound is tight before half of the lists is read.
        depth = 0
        while depth < n and len(open_rows) > k:
            stretch = slice(depth, max(depth + 4 * k, n // 2 if not depth else depth + n // 8))
            for row, part, missing in zip(rows[:, stretch], parts[:, stretch], unread):
                known[row] += part
                missing[row] = 0
            depth = min(n, stretch.stop)
            lower, upper = (known + np.stack((parts[:, -1], parts[:, depth - 1])) @ unread)[:, open_rows]
            bar = np.partition(lower, len(lower) - k)[len(lower) - k]
            open_rows = open_rows[upper >= bar]
            if len(open_rows) <= 4 * k:
                break
        scores = self.vectors[open_rows] @ query
        best = np.lexsort((self.ids[open_rows], -scores))[:k]
        return list(zip(self.ids[open_rows[best]].tolist(), scores[best].tolist()))


def _blocks(vectors: DataFrame, rows_per_block: int) -> DataFrame:
    """Pack ``vectors(vec_id, vector)`` into rows of many vectors of one length each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[int], list[list[int]]]] = {}

        def packed(dims: int) -> pa.RecordBatch:
            ids, rows = held.pop(dims)
            return pa.RecordBatch.from_pydict({
                "dims": pa.array([dims], pa.int64()), "ids": [np.array(ids, np.int64).tobytes()], "vectors": [np.array(rows, np.int64).tobytes()]})

        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                ids, rows = held.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                rows.append(vector)
                if len(ids) == rows_per_block:
                    yield packed(len(vector))
        for dims in list(held):
            yield packed(dims)

    return vectors.mapInArrow(pack, "dims long, ids binary, vectors binary")


def top_by_inner_product(queries: DataFrame, vectors: DataFrame, k: int = 10, rows_per_block: int = 2048, queries_per_block: int = 512) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both hold ``vec_id`` and ``vector``, an array of whole numbers.  A query is
    not compared with vectors of its own id or of another length.  Returns
    ``query_id, rank, vec_id, score``, fewer than ``k`` rows where there are
    fewer candidates.  Candidates that share an id are candidates each; of
    queries that share an id, the one with the least vector counts.  Null ids
    and vectors take no part.  Scores are exact below 2**53.

    Queries and vectors meet in blocks: each block of queries is sent once to
    each of a fixed number of groups of vector blocks, and a task holds one
    block of either at a time.  The join must shuffle: the planner does not see
    how the copies for all groups add up and would broadcast them.
    """
    present = "vec_id is not null and vector is not null"
    groups = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = _blocks(queries.where(present).groupBy("vec_id").agg(F.min("vector").alias("vector")).coalesce(8), queries_per_block)
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("of"), "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    blocks = _blocks(vectors.where(present).select("vec_id", "vector"), rows_per_block)
    blocks = blocks.withColumn("of", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, lists = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["ids"], row["vectors"]) != at:  # the queries of one block of vectors follow each other
                    at = row["ids"], row["vectors"]
                    lists = SortedLists(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(len(row["ids"]) // 8, row["dims"]))
                found = [
                    (query_id, *hit)
                    for query_id, query in zip(np.frombuffer(row["query_ids"], np.int64).tolist(), np.frombuffer(row["queries"], np.int64).reshape(len(row["query_ids"]) // 8, row["dims"]))
                    for hit in lists.top(query, query_id, k)
                ]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = blocks.join(asked.hint("merge"), ["of", "dims"]).drop("of").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product on a grid of 1/1024."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    usable = table.where("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    scaled = usable.selectExpr("vec_id", "transform(embedding, x -> cast(floor(1024 * cast(x as double)) as long)) as vector")
    return top_by_inner_product(scaled.where("vec_id % 100 = 0"), scaled)
