"""Exact all-pairs work on vectors without materialising pairs.

Rows of each group are hashed into blocks of about ``block_rows`` rows. Every (anchor block,
target block) combination is one cogroup: the anchor block's rows meet the target block's rows in
a NumPy kernel that returns only per-anchor partial results (sums per label, or a top-k list), and
those partials are combined per anchor by an ordinary aggregate. Rows are replicated once per
block of their group, so shuffle volume is n^2 / block_rows per group while every task holds at
most two blocks; no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 2048
NEIGHBOUR_BLOCK_ROWS = 8192     # nearest rows are found a slice of anchors at a time, so their blocks can be larger
SLICE_ROWS = 256


def _blocked(df: DataFrame, by: Sequence[str], key: str, block_rows: int) -> tuple[DataFrame, DataFrame]:
    by = list(by)
    df = df.select(*[F.col(c).alias(c) for c in df.columns])
    n = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_cnt"))
    nb = F.greatest(F.ceil(F.col("_cnt") / F.lit(block_rows)), F.lit(1)).cast("int")
    d = df.join(n, by).withColumn("_nb", nb).withColumn("_blk", F.pmod(F.xxhash64(key), F.col("_nb")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    fresh = [F.col(c).alias(c) for c in d.columns]
    anchors = d.select(*fresh, others.alias("_b")).withColumnRenamed("_blk", "_a")
    fresh = [F.col(c).alias(c) for c in d.columns]
    targets = d.select(*fresh, others.alias("_a")).withColumnRenamed("_blk", "_b")
    return anchors.drop("_cnt", "_nb"), targets.drop("_cnt", "_nb")


def _matrix(pdf: pd.DataFrame, vec: str) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.vstack(pdf[vec].to_numpy()).astype(float)


def distance_sums(df: DataFrame, by: Sequence[str], key: str, label: str, vec: str,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per anchor row and target label: sum of Euclidean distances to that label's rows and their count.

    The anchor itself is included (distance 0, count 1) so callers subtract it when they need to.
    """
    by = list(by)
    anchors, targets = _blocked(df.select(*by, key, label, vec), by, key, block_rows)
    schema = T.StructType([df.schema[c] for c in by] + [df.schema[key],
                                                        T.StructField("target_label", df.schema[label].dataType),
                                                        T.StructField("dist_sum", T.DoubleType()),
                                                        T.StructField("n", T.LongType())])

    def kernel(a: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if len(a) == 0 or len(t) == 0:
            return pd.DataFrame(columns=schema.fieldNames())
        xa, xt = _matrix(a, vec), _matrix(t, vec)
        sq = (xa * xa).sum(1)[:, None] + (xt * xt).sum(1)[None, :] - 2 * xa @ xt.T
        dist = np.sqrt(np.maximum(sq, 0.0))
        labels = t[label].to_numpy()
        out = []
        for lab in pd.unique(labels):
            m = labels == lab
            s = dist[:, m].sum(1)
            part = a[by + [key]].copy()
            part["target_label"] = lab
            part["dist_sum"] = s
            part["n"] = int(m.sum())
            out.append(part)
        return pd.concat(out, ignore_index=True)
    keys = [*by, "_a", "_b"]
    partial = anchors.groupBy(*keys).cogroup(targets.groupBy(*keys)).applyInPandas(kernel, schema)
    return partial.groupBy(*by, key, "target_label").agg(F.sum("dist_sum").alias("dist_sum"),
                                                         F.sum("n").alias("n"))


def silhouette_scores(df: DataFrame, by: Sequence[str], key: str, label: str, vec: str,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per-row silhouette (b - a) / max(a, b) with Euclidean distance; 0 for a row alone in its label."""
    by = list(by)
    sums = distance_sums(df, by, key, label, vec, block_rows)
    own = df.select(*[F.col(c).alias(c) for c in [*by, key]], F.col(label).alias("_own"))
    j = sums.join(own, [*by, key])
    mine = F.col("target_label") == F.col("_own")
    per = j.groupBy(*by, key).agg(
        F.max(F.when(mine, F.col("n"))).alias("_own_n"),
        F.max(F.when(mine, F.col("dist_sum"))).alias("_own_sum"),
        F.min(F.when(~mine, F.col("dist_sum") / F.col("n"))).alias("b"))
    a = F.try_divide(F.col("_own_sum"), F.col("_own_n") - 1)
    s = (F.when(F.col("_own_n") <= 1, F.lit(0.0))
         .when(F.col("b").isNull(), F.lit(None).cast("double"))
         .otherwise(F.coalesce(F.try_divide(F.col("b") - a, F.greatest(a, F.col("b"))), F.lit(0.0))))
    return per.select(*by, key, a.alias("a"), "b", s.alias("silhouette"))


def _blocked_between(queries: DataFrame, targets: DataFrame, by: Sequence[str], key: str,
                     block_rows: int) -> tuple[DataFrame, DataFrame]:
    by = list(by)
    # fresh column identities on both sides, so the same frame can be both queries and targets
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    targets = targets.select(*[F.col(c).alias(c) for c in targets.columns])
    nq = queries.groupBy(*by).agg(F.count(F.lit(1)).alias("_cq"))
    nt = targets.groupBy(*by).agg(F.count(F.lit(1)).alias("_ct"))
    sizes = nq.join(nt, by).select(
        *by, F.greatest(F.ceil(F.col("_cq") / F.lit(block_rows)), F.lit(1)).cast("int").alias("_nq"),
        F.greatest(F.ceil(F.col("_ct") / F.lit(block_rows)), F.lit(1)).cast("int").alias("_nt"))
    q = queries.join(sizes, by).withColumn("_a", F.pmod(F.xxhash64(key), F.col("_nq")).cast("int"))
    q = q.withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_nt") - 1))).drop("_nq", "_nt")
    t = targets.join(sizes, by).withColumn("_b", F.pmod(F.xxhash64(key), F.col("_nt")).cast("int"))
    t = t.withColumn("_a", F.explode(F.sequence(F.lit(0), F.col("_nq") - 1))).drop("_nq", "_nt")
    return q, t


def _nearest_in_block(xa: np.ndarray, ka: np.ndarray, xb: np.ndarray, kb: np.ndarray,
                      k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the ``k`` targets nearest to each anchor, and their similarities; ``kb`` must be sorted."""
    na, nb = (np.where(n > 0, n, 1.0) for n in (np.linalg.norm(xa, axis=1), np.linalg.norm(xb, axis=1)))
    found = []
    for start in range(0, len(xa), SLICE_ROWS):
        part = slice(start, start + SLICE_ROWS)
        sim = xa[part] @ xb.T
        sim /= na[part, None] * nb
        first, last = np.searchsorted(kb, ka[part]), np.searchsorted(kb, ka[part], side="right")
        for i in np.flatnonzero(last > first):
            sim[i, first[i]:last[i]] = -np.inf      # never itself
        if k < len(xb):
            least = np.partition(sim, len(xb) - k, axis=1)[:, len(xb) - k]
            # a little less than the k-th, because similarities that are equal when rounded are ties
            rows, cols = np.nonzero(sim >= least[:, None] - 2e-12)
        else:
            rows, cols = np.indices(sim.shape).reshape(2, -1)
        value = sim[rows, cols]
        order = np.lexsort((cols, -np.round(value, 12), rows))
        rows, cols, value = rows[order], cols[order], value[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = (place < k) & (value != -np.inf)
        found.append((rows[keep] + start, cols[keep], value[keep]))
    rows, cols, value = (np.concatenate(x) for x in zip(*found))
    return rows, cols, value


def top_k_cosine_between(queries: DataFrame, targets: DataFrame, by: Sequence[str], key: str, vec: str,
                         k: int = 10, block_rows: int = NEIGHBOUR_BLOCK_ROWS) -> DataFrame:
    """Per query row, the k most cosine-similar target rows of the same group (never itself).

    Returns ``by`` (of the target side), ``key``, ``neighbor_id`` and ``similarity`` with at most k
    candidates per query and group; a zero vector has similarity 0 with everything. Similarities
    equal to 12 decimals count as ties, broken by the lower neighbour key.
    """
    by = list(by)
    q, t = _blocked_between(queries.select(*by, key, vec), targets.select(*by, key, vec), by, key, block_rows)
    kt = targets.schema[key].dataType
    schema = T.StructType([targets.schema[c] for c in by] + [queries.schema[key], T.StructField("neighbor_id", kt),
                                                             T.StructField("similarity", T.DoubleType())])

    def kernel(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if len(a) == 0 or len(b) == 0:
            return pd.DataFrame(columns=schema.fieldNames())
        b = b.sort_values(key)
        rows, cols, similarity = _nearest_in_block(_matrix(a, vec), a[key].to_numpy(), _matrix(b, vec), b[key].to_numpy(), k)
        out = a[[*by, key]].iloc[rows].reset_index(drop=True)
        return out.assign(neighbor_id=b[key].to_numpy()[cols], similarity=similarity)
    keys = [*by, "_a", "_b"]
    return q.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInPandas(kernel, schema)


def keep_top_k(cand: DataFrame, by: Sequence[str], key: str, k: int) -> DataFrame:
    """Final top k per (group, key) over the candidates of every block pair (distinct neighbours)."""
    by = list(by)
    cand = cand.dropDuplicates([*by, key, "neighbor_id"])
    w = Window.partitionBy(*by, key).orderBy(F.round("similarity", 12).desc(), F.col("neighbor_id"))
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*by, key, F.col("rank").cast("int"), "neighbor_id", "similarity"))


def top_k_cosine(df: DataFrame, by: Sequence[str], key: str, vec: str, k: int = 10,
                 block_rows: int = NEIGHBOUR_BLOCK_ROWS) -> DataFrame:
    """Exact top-k most cosine-similar other rows per row within each group."""
    return keep_top_k(top_k_cosine_between(df, df, by, key, vec, k, block_rows), by, key, k)
