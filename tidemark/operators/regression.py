"""Least squares and logistic regression from distributed sufficient statistics.

Only p x p Gram sums cross from the executors: ordinary least squares per group solves the normal
equations from one aggregate per group, and logistic regression runs Newton (IRLS) steps whose
every step is one aggregate of X'WX and X'(y - p) over the data. Model-sized arrays are all that
reach the driver, so the data can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import work_dir


def gram_aggs(xs: Sequence[Column], y: Column) -> list[Column]:
    """Aggregates n, X'X (upper triangle), X'y and y'y for design columns ``xs``."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(y * y).alias("_yy")]
    for i, xi in enumerate(xs):
        aggs.append(F.sum(xi * y).alias(f"_xy{i}"))
        for j in range(i, len(xs)):
            aggs.append(F.sum(xi * xs[j]).alias(f"_xx{i}_{j}"))
    return aggs


def _ols_from_row(row: pd.Series, p: int) -> tuple:
    n = float(row["_n"])
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = float(row[f"_xx{i}_{j}"])
    xty = np.array([float(row[f"_xy{i}"]) for i in range(p)])
    dof = n - p
    if dof < 1 or not np.all(np.isfinite(xtx)):
        return (None,) * (2 * p + 2)
    if np.linalg.matrix_rank(xtx) < p:
        return (None,) * (2 * p + 2)
    inv = np.linalg.inv(xtx)
    beta = inv @ xty
    sse = float(row["_yy"]) - 2 * beta @ xty + beta @ xtx @ beta
    sigma2 = max(sse, 0.0) / dof
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    return (*beta.tolist(), *se.tolist(), sigma2, dof)


def ols_by_group(df: DataFrame, by: Sequence[str], xs: dict[str, Column], y: Column) -> DataFrame:
    """OLS of ``y`` on the named design columns per group (include a constant column for an intercept).

    Returns per group ``n``, ``b_<name>``, ``se_<name>``, ``sigma2`` and ``dof``; all NULL when the
    design is singular or n - p < 1. The normal equations are solved in an Arrow-batched pandas
    function over the one-row-per-group sums.
    """
    by = list(by)
    names = list(xs)
    p = len(names)
    sums = df.groupBy(*by).agg(*gram_aggs([xs[n] for n in names], y))
    out_fields = [f for f in sums.schema.fields if f.name in by]
    schema = T.StructType(out_fields + [T.StructField("n", T.LongType())]
                          + [T.StructField(f"b_{n}", T.DoubleType()) for n in names]
                          + [T.StructField(f"se_{n}", T.DoubleType()) for n in names]
                          + [T.StructField("sigma2", T.DoubleType()), T.StructField("dof", T.DoubleType())])

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                rows.append((*[r[c] for c in by], int(r["_n"]), *_ols_from_row(r, p)))
            yield pd.DataFrame(rows, columns=schema.fieldNames())
    return sums.mapInPandas(solve, schema)


class Separation(RuntimeError):
    """The maximum-likelihood estimate does not exist: the classes are (quasi-)separable."""


def logistic_fit(df: DataFrame, xs: dict[str, Column], label: Column, max_iter: int = 100,
                 tol: float = 1e-10, l2: float = 0.0) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps; returns names, coefficients and covariance.

    ``l2`` adds a ridge penalty on every coefficient but one named ``intercept`` (0 = maximum
    likelihood, used for inference; a small penalty keeps predictive fits finite on separable data).

    Each step is one distributed aggregate of the gradient and the Fisher information at the
    current coefficients. Raises :class:`Separation` when the iteration does not converge or the
    fitted probabilities collapse to 0 and 1, which is how separable data show up.
    """
    names = list(xs)
    p = len(names)
    design = df.select(*[xs[n].cast("double").alias(f"_x{i}") for i, n in enumerate(names)],
                       label.cast("double").alias("_y")).dropna()
    # every Newton step re-reads the rows: cut the lineage once in the shared checkpoint folder
    work_dir(df.sparkSession)
    design = design.checkpoint()
    cols = [F.col(f"_x{i}") for i in range(p)]
    beta = np.zeros(p)
    for _ in range(max_iter):
        eta = sum(F.lit(float(b)) * c for b, c in zip(beta, cols))
        pr = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = pr * (F.lit(1.0) - pr)
        aggs = [F.count(F.lit(1)).alias("n"),
                F.sum(F.when(F.col("_y") == 1, -F.log(pr)).otherwise(-F.log(F.lit(1.0) - pr))).alias("nll")]
        aggs += [F.sum(c * (F.col("_y") - pr)).alias(f"g{i}") for i, c in enumerate(cols)]
        aggs += [F.sum(w * cols[i] * cols[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        r = design.agg(*aggs).collect()[0]
        if r["n"] == 0:
            raise Separation("no rows")
        g = np.array([r[f"g{i}"] for i in range(p)], dtype=float)
        h = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"]
        if l2 > 0:
            pen = np.full(p, l2)
            pen[[i for i, n in enumerate(names) if n == "intercept"]] = 0.0
            h = h + np.diag(pen)
            g = g - pen * beta
        if not np.all(np.isfinite(h)) or np.linalg.matrix_rank(h) < p:
            raise Separation("information matrix is singular")
        step = np.linalg.solve(h, g)
        beta = beta + step
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta))):
            if l2 == 0 and r["nll"] is not None and r["nll"] < 1e-6 * r["n"]:
                raise Separation("perfect fit")
            return names, beta, np.linalg.inv(h)
    raise Separation("Newton steps did not converge")


def coefficient_table(spark: SparkSession, names: Sequence[str], beta: np.ndarray,
                      cov: np.ndarray) -> DataFrame:
    """One row per term: coef and se (z and p-value are added as Columns by the caller)."""
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    rows = [(n, float(b), float(s)) for n, b, s in zip(names, beta, se)]
    return spark.createDataFrame(rows, "term string, coef double, se double")


def product_sums(rows: DataFrame) -> np.ndarray:
    """Sums over all rows of the product of every two columns, from one pass; columns are doubles without nulls."""
    size = len(rows.columns)

    def add(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = np.column_stack([c.to_numpy() for c in batch.columns])
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = rows.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(size * size)
    for r in cells:
        total[r["cell"]] = r["value"]
    return total.reshape(size, size)
