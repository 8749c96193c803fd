"""Player similarity jobs in scaled feature space: principal components, exact and approximate
nearest players, and how well listed positions separate players (silhouette).

Covariance for the principal components is one aggregate of 8 x 8 sums; only that matrix reaches
the driver. Exact neighbours and silhouettes use the blocked all-pairs kernel; approximate
neighbours use an inverted-file index: a k-means coarse quantiser on unit vectors, each player
searching its few nearest cells, with exact similarities re-ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.pairs import keep_top_k, silhouette_scores, top_k_cosine, top_k_cosine_between
from tidemark.operators.scaling import standardize
from tidemark.plans.common import CORE_RATES, player_panel, player_positions, with_position
from tidemark.plans.players import MIN_MINUTES, latest_qualifying

Z = [f"z_{c}" for c in CORE_RATES]
TOP_K = 10
PROBES = 3


def scaled_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest qualifying players with z-scored core rates (population sd over all of them) as ``vec``."""
    p = standardize(latest_qualifying(player_panel(spark, data_dir)).select("player_id", *CORE_RATES), CORE_RATES)
    return p.withColumn("vec", F.array(*[F.col(c) for c in Z])).withColumn("_all", F.lit(1))


def principal_axes(df: DataFrame, cols: list[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Top-k eigenvectors (columns, each signed so its largest-magnitude loading is positive) and
    all eigenvalues of the population covariance of ``cols``, from one distributed aggregate."""
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols)
             if j >= i]
    r = df.agg(*aggs).collect()[0]
    n = float(r["n"])
    mean = np.array([r[f"s{i}"] for i in range(d)], dtype=float) / n
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for c in range(d):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] = -vecs[:, c]
    return vecs[:, :k], vals


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players projected on the first two principal components of their scaled rates."""
    p = scaled_players(spark, data_dir)
    axes, vals = principal_axes(p, Z)
    total = float(vals.sum())
    pcs = [sum(F.lit(float(axes[i, c])) * F.col(z) for i, z in enumerate(Z)) for c in range(2)]
    ex = [float(vals[c] / total) if total > 0 else None for c in range(2)]
    return p.select("player_id", pcs[0].alias("pc1"), pcs[1].alias("pc2"),
                    F.lit(ex[0]).cast("double").alias("explained1"), F.lit(ex[1]).cast("double").alias("explained2"))


def similar_players(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every qualifying player, the ten most cosine-similar players (exact)."""
    p = scaled_players(spark, data_dir)
    return top_k_cosine(p, ["_all"], "player_id", "vec", k).select("player_id", "rank", "neighbor_id", "similarity")


def similar_players_approx(spark: SparkSession, data_dir: str, k: int = TOP_K, probes: int = PROBES,
                           cells: int | None = None, seed: int = 7) -> DataFrame:
    """The ten most similar players through an inverted-file index, with exact similarities.

    Unit vectors are clustered into about sqrt(n)/2 cells; every player is indexed in its nearest
    cell and searches its ``probes`` nearest cells. Candidates are scored exactly and the best k
    kept, so every returned similarity is exact and only recall is approximate.
    """
    p = scaled_players(spark, data_dir)
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = p.withColumn("u", F.when(norm > 0, F.transform("vec", lambda x: x / norm)).otherwise(F.col("vec")))
    n = unit.count()
    c = cells or max(1, int(round(math.sqrt(n) / 2)))
    c = min(c, max(n, 1))
    km = KMeans(k=c, seed=seed, maxIter=30, featuresCol="f").fit(unit.withColumn("f", array_to_vector("u")))
    centers = np.array([np.asarray(x, dtype=float) for x in km.clusterCenters()])
    cb = spark.sparkContext.broadcast(centers)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest_cells(u: pd.Series) -> pd.Series:
        x = np.vstack(u.to_numpy()).astype(float)
        cen = cb.value
        d = ((x[:, None, :] - cen[None, :, :]) ** 2).sum(-1)
        order = np.argsort(d, axis=1, kind="stable")[:, :max(1, min(probes, cen.shape[0]))]
        return pd.Series(list(order.astype(int)))
    u = unit.withColumn("_cells", nearest_cells("u"))
    targets = u.select(F.col("_cells")[0].alias("cell"), "player_id", "vec")
    queries = u.select(F.explode("_cells").alias("cell"), "player_id", "vec")
    cand = top_k_cosine_between(queries, targets, ["cell"], "player_id", "vec", k)
    cand = cand.withColumn("_all", F.lit(1)).drop("cell")
    return keep_top_k(cand, ["_all"], "player_id", k).select("player_id", "rank", "neighbor_id", "similarity")


def position_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of listed positions per season in per-season scaled feature space."""
    rows = player_panel(spark, data_dir).where(F.col("min") >= MIN_MINUTES).dropna(subset=CORE_RATES)
    best = F.max(F.struct(F.col("min"), (-F.col("club_id")).alias("nc"), *[F.col(c) for c in CORE_RATES])).alias("b")
    one = rows.groupBy("player_id", "season").agg(best).select(
        "player_id", "season", *[F.col(f"b.{c}").alias(c) for c in CORE_RATES])
    one = with_position(one, player_positions(spark, data_dir))
    z = standardize(one, CORE_RATES, by=["season"]).withColumn("vec", F.array(*[F.col(c) for c in Z]))
    s = silhouette_scores(z.select("season", "player_id", "position", "vec"), ["season"], "player_id", "position", "vec")
    per = s.groupBy("season").agg(F.avg("silhouette").alias("_s"), F.count(F.lit(1)).alias("players"))
    pos = z.groupBy("season").agg(F.countDistinct("position").alias("positions"))
    out = per.join(pos, "season")
    return out.select("season", F.col("players").cast("bigint"), F.col("positions").cast("bigint"),
                      F.when(F.col("positions") >= 2, F.col("_s")).alias("silhouette"))
