"""Find the vectors with the largest inner product by searching few-dimensional projections.

Vectors are extended by one coordinate that gives all the same length, which turns the largest
inner product into the smallest distance. Random projections with Gaussian (2-stable) entries keep
distances: the squared projected distance of two points, divided by the squared true one, follows a
chi-square law. Each block of vectors builds a kd-tree over its projections. A query visits the
leaves in order of projected distance and computes true inner products there. It stops once a point
as near as the worst of its best k would have shown up earlier with the wanted confidence.

Vectors are blocked by a hash of their id, queries are sent to every block in bounded chunks, and
the best of all blocks are merged. Null, empty or zero vectors, those with null or non-finite
components and rows without an id take no part. Rows that repeat an id count once. Ties go to the
smaller id. Vectors of different lengths are compared with their like only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

PROJECTED = 8
LEAF = 256
BLOCK_ROWS = 40_000
CONFIDENCE = 0.8


def chi_square_cdf(x: float) -> float:
    """Distribution function of the chi-square law with ``PROJECTED`` (an even number of) degrees."""
    half = min(x / 2, 700.0)
    return 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTED // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree: row numbers, split at the median of the widest dimension."""
    open_nodes, leaves = [np.arange(len(points))], []
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        inside = points[rows]
        widest = np.argmax(inside.max(axis=0) - inside.min(axis=0))
        order = np.argpartition(inside[:, widest], len(rows) // 2)
        open_nodes += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and ids and inner products of the best k vectors found, best first."""
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    longest = lengths.max()
    extra = np.sqrt(np.maximum(longest - lengths, 0))
    basis = np.random.default_rng(29).standard_normal((vectors.shape[1] + 1, PROJECTED))
    # a query's own length doesn't change its order of neighbours, so every query gets the common one
    scale = np.sqrt(longest / np.einsum("ij,ij->i", queries, queries))
    projected = vectors @ basis[:-1] + extra[:, None] * basis[-1]
    sought = (queries * scale[:, None]) @ basis[:-1]
    leaves = kd_leaves(projected)
    low = np.array([projected[leaf].min(axis=0) for leaf in leaves])
    high = np.array([projected[leaf].max(axis=0) for leaf in leaves])
    # rows in leaf order, so that a leaf is a slice
    order = np.concatenate(leaves)
    ids, vectors, ends = ids[order], vectors[order], np.cumsum([len(leaf) for leaf in leaves])
    for query_id, query, factor, at in zip(query_ids, queries, scale, sought):
        gaps = np.maximum(np.maximum(low - at, at - high), 0)
        bounds = np.einsum("ij,ij->i", gaps, gaps)
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(bounds):
            full = len(best) == k
            if full and chi_square_cdf(bounds[leaf] / max(2 * (longest - best[-1] * factor), 1e-12)) >= CONFIDENCE:
                break
            rows = slice(ends[leaf] - len(leaves[leaf]), ends[leaf])
            scores = np.einsum("ij,j->i", vectors[rows], query)
            better = (ids[rows] != query_id) & (scores >= best[-1] if full else True)
            if better.any():
                found_ids = np.concatenate([best_ids, ids[rows][better]])
                found = np.concatenate([best, scores[better]])
                top = np.lexsort((found_ids, -found))[:k]
                best_ids, best = found_ids[top], found[top]
        yield query_id, best_ids, best


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(key, rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return schema.empty_table()

        def matrix(t):
            values = t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return t.column("id").to_numpy(), values.astype(np.float64).reshape(t.num_rows, -1)

        parts = [(np.full(len(ids), q), ids, scores) for q, ids, scores in search_block(*matrix(rows), *matrix(queries), k)]
        return pa.table([np.concatenate(c) for c in zip(*parts)], schema=schema)

    return search


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """For each row for which ``is_query`` holds, its k nearest: query_id, rank from 1, vec_id and score."""
    work_dir(vectors.sparkSession)
    whole = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("is_query"))
              .filter(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
              .dropDuplicates(["id"]).withColumn("size", F.size("vector"))).checkpoint()
    queries = usable.filter("is_query")
    blocks, chunks = (1 + n // BLOCK_ROWS for n in (usable.count(), queries.count()))

    def spread(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).drop("is_query"))

    cell = ["size", "block", "chunk"]
    found = (spread(usable, "block", blocks, "chunk", chunks).groupBy(*cell)
             .cogroup(spread(queries, "chunk", chunks, "block", blocks).groupBy(*cell))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one in a landed table."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
