"""Evaluation of probability scores against binary outcomes: reliability, ROC, AUC, confusion
counts and isotonic recalibration.

ROC points need running totals over scores in descending order. A single window per group would
sort the whole group in one task, so the running totals are built in two levels: the score range
[0, 1] is cut into fixed-width buckets, totals per bucket are accumulated over the (small) bucket
table, and rows are accumulated only within their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import work_dir

SCORE_BUCKETS = 4096


def running_totals_desc(cells: DataFrame, by: Sequence[str], score: str, measures: Sequence[str],
                        buckets: int = SCORE_BUCKETS) -> DataFrame:
    """For each (group, score) cell, sums of ``measures`` over cells with a score >= this one.

    ``cells`` has one row per group and distinct score in [0, 1]. Adds ``cum_<m>`` columns.
    """
    by = list(by)
    b = F.least(F.floor(F.col(score) * buckets), F.lit(buckets - 1)).cast("int")
    c = cells.withColumn("_b", b)
    tot = c.groupBy(*by, "_b").agg(*[F.sum(m).alias(f"_bt_{m}") for m in measures])
    before = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.select(*by, "_b", *[F.coalesce(F.sum(f"_bt_{m}").over(before), F.lit(0)).alias(f"_off_{m}")
                                  for m in measures])
    within = Window.partitionBy(*by, "_b").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    c = c.join(tot, [*by, "_b"])
    for m in measures:
        c = c.withColumn(f"cum_{m}", F.col(f"_off_{m}") + F.sum(m).over(within))
    return c.drop("_b", *[f"_off_{m}" for m in measures])


def roc_curve(df: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """ROC points per group at every distinct score (descending) and the tie-aware AUC.

    Groups with only one class are dropped. AUC = P(score of a positive > score of a negative)
    with ties counted one half, from the per-score counts: no pairs are formed.
    """
    by = list(by)
    cells = df.groupBy(*by, score).agg(F.sum(F.col(label).cast("long")).alias("pos"),
                                       F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    totals = cells.groupBy(*by).agg(F.sum("pos").alias("_tot_pos"), F.sum("neg").alias("_tot_neg"))
    r = running_totals_desc(cells, by, score, ["pos", "neg"]).join(totals, by).where(
        (F.col("_tot_pos") > 0) & (F.col("_tot_neg") > 0))
    r = (r.withColumn("tpr", F.col("cum_pos") / F.col("_tot_pos"))
         .withColumn("fpr", F.col("cum_neg") / F.col("_tot_neg"))
         .withColumn("_a", F.col("neg") * (F.col("cum_pos") - F.col("pos") + 0.5 * F.col("pos"))))
    auc = r.groupBy(*by).agg((F.sum("_a") / (F.first("_tot_pos") * F.first("_tot_neg"))).alias("auc"))
    return r.join(auc, by).select(*by, F.col(score).alias("threshold"), "tpr", "fpr", "auc")


def reliability(df: DataFrame, by: Sequence[str], prob: str, label: str, bins: int = 10) -> DataFrame:
    """Per group and equal-width probability bin: n, mean probability, observed rate; Brier per group."""
    by = list(by)
    b = F.least(F.floor(F.col(prob) * bins), F.lit(bins - 1)).cast("int")
    d = df.withColumn("bin", b)
    cells = d.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"), F.avg(prob).alias("mean_p"),
                                      F.avg(F.col(label).cast("double")).alias("observed"))
    brier = d.groupBy(*by).agg(F.avg((F.col(prob) - F.col(label)) ** 2).alias("brier"))
    return cells.join(brier, by)


def confusion(df: DataFrame, by: Sequence[str], prob: str, label: str, threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn, precision, recall and accuracy of calling positive when ``prob >= threshold``."""
    pred = F.col(prob) >= threshold
    y = F.col(label) == 1
    c = df.groupBy(*by).agg(F.count(F.when(pred & y, 1)).alias("tp"), F.count(F.when(pred & ~y, 1)).alias("fp"),
                            F.count(F.when(~pred & ~y, 1)).alias("tn"), F.count(F.when(~pred & y, 1)).alias("fn"))

    def ratio(a, b):
        return F.when(b != 0, a / b)
    return c.select(*by, *[F.col(k).cast("bigint") for k in ("tp", "fp", "tn", "fn")],
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                    ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
                    .alias("accuracy"))


def _pava(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted pool-adjacent-violators for points already sorted by x with distinct x."""
    vals, wts, sizes = [], [], []
    for yi, wi in zip(y, w):
        vals.append(yi)
        wts.append(wi)
        sizes.append(1)
        while len(vals) > 1 and vals[-2] > vals[-1]:
            v2, w2, s2 = vals.pop(), wts.pop(), sizes.pop()
            v1, w1, s1 = vals.pop(), wts.pop(), sizes.pop()
            wt = w1 + w2
            vals.append((v1 * w1 + v2 * w2) / wt)
            wts.append(wt)
            sizes.append(s1 + s2)
    return np.repeat(np.array(vals), sizes)


def isotonic_fit(df: DataFrame, by: Sequence[str], x: str, y: str, partitions: int | None = None) -> DataFrame:
    """Non-decreasing least-squares fit of ``y`` on ``x`` per group; equal x share one value.

    Pooling is mergeable: neighbours that violate the order anywhere end up in one block. So points
    are sorted and dealt into ranges, each range pools its own points, and only the blocks that are
    left, few even for a large group, are pooled once more together.
    """
    work_dir(df.sparkSession)
    by = list(by)
    points = df.groupBy(*by, x).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("_mean"))
    points = points.select(*by, F.col(x).cast("double").alias(x), "n", "_mean")
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pool(pdf: pd.DataFrame, at: str) -> pd.Series:
        """Where the block of each point starts; points are sorted by ``at`` within a group."""
        fitted = pd.Series(_pava(pdf[at].to_numpy(), pdf["_mean"].to_numpy(), pdf["n"].to_numpy(float)), pdf.index)
        return pdf[at].where(fitted.diff() != 0).ffill()

    def pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(_block=pd.concat([pool(g, x) for _, g in pdf.groupby(by, dropna=False, sort=False)]))

    local = (points.repartitionByRange(parts, *by, x).sortWithinPartitions(*by, x)
             .mapInPandas(pool_ranges, T.StructType([*points.schema, T.StructField("_block", T.DoubleType())])).checkpoint())
    blocks = local.groupBy(*by, "_block").agg((F.sum(F.col("n") * F.col("_mean")) / F.sum("n")).alias("_mean"), F.sum("n").alias("n"))

    def pool_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_block")
        return pdf.assign(calibrated=_pava(pdf["_block"].to_numpy(), pdf["_mean"].to_numpy(), pdf["n"].to_numpy(float))).drop(columns=["_mean", "n"])

    keys = [blocks.schema[c] for c in (*by, "_block")]
    fitted = blocks.groupBy(*by).applyInPandas(pool_blocks, T.StructType([*keys, T.StructField("calibrated", T.DoubleType())]))
    same = [local[c].eqNullSafe(fitted[c]) for c in (*by, "_block")]
    return local.join(fitted, same).select(*[local[c] for c in (*by, x, "n")], "calibrated")
