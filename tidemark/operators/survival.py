"""Survival analysis on (duration, event) rows: Kaplan-Meier, the k-sample log-rank test and Cox
proportional hazards with Efron ties.

Every estimator works from counts or weighted sums per distinct duration, which a partial
aggregate produces from any number of rows; only those per-time tables (and p x p matrices) are
combined, in a grouped pandas function or on the driver for the Newton steps of the Cox model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.stats import chi2_sf
from tidemark.session import work_dir


def kaplan_meier(df: DataFrame, by: Sequence[str], duration: str = "duration", event: str = "event") -> DataFrame:
    """Survival curve per group at each distinct duration, with the median survival time."""
    by = list(by)
    c = df.groupBy(*by, duration).agg(F.sum(event).alias("events"), F.count(F.lit(1)).alias("_n"))
    desc = Window.partitionBy(*by).orderBy(F.col(duration).desc()).rowsBetween(Window.unboundedPreceding, 0)
    asc = Window.partitionBy(*by).orderBy(F.col(duration)).rowsBetween(Window.unboundedPreceding, 0)
    c = (c.withColumn("at_risk", F.sum("_n").over(desc)).withColumn("censored", F.col("_n") - F.col("events"))
         .withColumn("survival", F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(asc)))
    med = c.groupBy(*by).agg(F.min(F.when(F.col("survival") <= 0.5, F.col(duration))).alias("median"))
    return c.join(med, by).select(*by, F.col(duration).alias("t"), "at_risk", "events", "censored", "survival",
                                  "median")


def _risk_table(df: DataFrame, group: str, duration: str, event: str) -> DataFrame:
    """Per group and distinct event time: events and number at risk."""
    c = df.groupBy(group, duration).agg(F.sum(event).alias("d"), F.count(F.lit(1)).alias("n_at"))
    times = c.where(F.col("d") > 0).select(duration).distinct()
    groups = c.select(group).distinct()
    grid = groups.crossJoin(times)
    # number at risk at t = rows with duration >= t, from the per-duration counts of the group
    risk = (grid.join(c.select(group, F.col(duration).alias("_u"), "n_at"), group)
            .where(F.col("_u") >= F.col(duration)).groupBy(group, duration).agg(F.sum("n_at").alias("n")))
    ev = c.select(group, duration, "d")
    return grid.join(risk, [group, duration], "left").join(ev, [group, duration], "left").fillna(0, ["n", "d"])


LOGRANK_SCHEMA = T.StructType([T.StructField("groups", T.LongType()), T.StructField("chi2", T.DoubleType()),
                               T.StructField("dof", T.LongType()), T.StructField("p_value", T.DoubleType())])


def logrank_from_table(pdf: pd.DataFrame, group: str, duration: str) -> tuple:
    groups = sorted(pdf[group].unique().tolist())
    k = len(groups)
    if k < 2 or pdf["d"].sum() == 0:
        return (k, None, max(k - 1, 0), None)
    idx = {g: i for i, g in enumerate(groups)}
    o_e = np.zeros(k)
    v = np.zeros((k, k))
    for _, part in pdf.groupby(duration):
        n = np.zeros(k)
        d = np.zeros(k)
        for _, r in part.iterrows():
            n[idx[r[group]]] = r["n"]
            d[idx[r[group]]] = r["d"]
        nt, dt = n.sum(), d.sum()
        if nt <= 0 or dt <= 0:
            continue
        o_e += d - dt * n / nt
        if nt > 1:
            frac = n / nt
            v += dt * (nt - dt) / (nt - 1) * (np.diag(frac) - np.outer(frac, frac))
    a, m = o_e[:-1], v[:-1, :-1]
    if np.linalg.matrix_rank(m) < k - 1:
        return (k, None, k - 1, None)
    chi2 = float(a @ np.linalg.solve(m, a))
    return (k, chi2, k - 1, float(chi2_sf(np.array([chi2]), np.array([k - 1.0]))[0]))


def logrank_test(df: DataFrame, group: str, duration: str = "duration", event: str = "event") -> DataFrame:
    """k-sample log-rank test: one row with groups, chi-square, degrees of freedom and p-value."""
    table = _risk_table(df, group, duration, event)

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([logrank_from_table(pdf, group, duration)], columns=LOGRANK_SCHEMA.fieldNames())
    groups = df.select(group).distinct().agg(F.count(F.lit(1)).alias("groups"))
    tested = table.withColumn("_one", F.lit(1)).groupBy("_one").applyInPandas(test, LOGRANK_SCHEMA)
    # an input without events still reports its number of groups
    return groups.join(tested, "groups", "left").select(
        "groups", "chi2", F.coalesce("dof", F.greatest(F.col("groups") - 1, F.lit(0))).cast("bigint").alias("dof"),
        "p_value")


class CoxFit:
    def __init__(self, names, beta, cov, iterations):
        self.names, self.beta, self.cov, self.iterations = names, beta, cov, iterations


def _efron_step(sums: pd.DataFrame, p: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, gradient and information from per-duration weighted sums (Efron ties).

    ``sums`` has, per distinct duration: d (events), s0/s1_j/s2_jk over all rows with that duration
    (risk contributions) and e0/e1_j/e2_jk and x-sum over the events only.
    """
    sums = sums.sort_values("t", ascending=False)
    r0, r1, r2 = 0.0, np.zeros(p), np.zeros((p, p))
    ll, grad, info = 0.0, np.zeros(p), np.zeros((p, p))
    for _, row in sums.iterrows():
        r0 += row["s0"]
        r1 += np.array([row[f"s1_{j}"] for j in range(p)])
        r2 += np.array([[row[f"s2_{j}_{k}"] for k in range(p)] for j in range(p)])
        d = int(row["d"])
        if d == 0:
            continue
        e0 = row["e0"]
        e1 = np.array([row[f"e1_{j}"] for j in range(p)])
        e2 = np.array([[row[f"e2_{j}_{k}"] for k in range(p)] for j in range(p)])
        xs = np.array([row[f"xs_{j}"] for j in range(p)])
        ll += row["eta_sum"]
        grad += xs
        for l in range(d):
            f = l / d
            a0 = r0 - f * e0
            a1 = r1 - f * e1
            a2 = r2 - f * e2
            ll -= math.log(a0)
            mu = a1 / a0
            grad -= mu
            info += a2 / a0 - np.outer(mu, mu)
    return ll, grad, info


def cox_fit(df: DataFrame, covariates: Sequence[str], duration: str = "duration", event: str = "event",
            max_iter: int = 50, tol: float = 1e-9) -> CoxFit:
    """Cox proportional hazards by Newton-Raphson on the Efron partial likelihood.

    Each iteration is one distributed aggregate per distinct duration of exp(x b)-weighted sums
    (order 0, 1 and 2); the risk-set sums are then accumulated over the few distinct durations.
    """
    p = len(covariates)
    data = df.select(F.col(duration).alias("t"), F.col(event).cast("int").alias("e"),
                     *[F.col(c).cast("double").alias(f"x{j}") for j, c in enumerate(covariates)]).dropna()
    # every Newton step re-reads the rows: cut the lineage once in the shared checkpoint folder
    work_dir(df.sparkSession)
    data = data.checkpoint()
    xs = [F.col(f"x{j}") for j in range(p)]
    beta = np.zeros(p)
    ll_old = None
    cov = np.full((p, p), np.nan)
    for it in range(1, max_iter + 1):
        eta = sum(F.lit(float(b)) * x for b, x in zip(beta, xs)) if p else F.lit(0.0)
        wgt = F.exp(eta)
        ev = F.col("e") == 1
        aggs = [F.sum(F.col("e")).alias("d"), F.sum(wgt).alias("s0"),
                F.sum(F.when(ev, wgt).otherwise(0.0)).alias("e0"),
                F.sum(F.when(ev, eta).otherwise(0.0)).alias("eta_sum")]
        for j in range(p):
            aggs += [F.sum(wgt * xs[j]).alias(f"s1_{j}"), F.sum(F.when(ev, wgt * xs[j]).otherwise(0.0)).alias(f"e1_{j}"),
                     F.sum(F.when(ev, xs[j]).otherwise(0.0)).alias(f"xs_{j}")]
            for k in range(p):
                aggs += [F.sum(wgt * xs[j] * xs[k]).alias(f"s2_{j}_{k}"),
                         F.sum(F.when(ev, wgt * xs[j] * xs[k]).otherwise(0.0)).alias(f"e2_{j}_{k}")]
        sums = data.groupBy("t").agg(*aggs).toPandas()
        ll, grad, info = _efron_step(sums, p)
        cov = np.linalg.pinv(info)
        # without events the information matrix is singular and there is nothing to move towards
        step = cov @ grad
        beta = beta + step
        if ll_old is not None and abs(ll - ll_old) < tol * (abs(ll) + tol) and np.max(np.abs(step)) < 1e-7:
            break
        ll_old = ll
    return CoxFit(list(covariates), beta, cov, it)
