import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from tidemark.operators.pairwise import fit_pairwise


def test_equals_a_regression_on_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 3))
    level = np.digitize(x @ [1.0, -0.5, 0.0] + rng.normal(scale=0.7, size=80), [0.5, 1.5])
    rows = [(i % 2, int(lev), *map(float, v)) for i, (lev, v) in enumerate(zip(level, x))]
    pairs = [(Vectors.dense(sign * (np.array(a[2:]) - b[2:])), float(sign > 0), 2.0**a[1] - 2.0**b[1])
             for a in rows for b in rows if a[0] == b[0] and a[1] > b[1] for sign in (1, -1)]
    want = LogisticRegression(fitIntercept=False, weightCol="w", regParam=0.01, tol=1e-10).fit(
        spark.createDataFrame(pairs, ["features", "label", "w"])).coefficients.toArray()
    df = spark.createDataFrame(rows, "season int, level int, a double, b double, c double")
    assert fit_pairwise(df, "season", "level", ["a", "b", "c"]) == pytest.approx(want, abs=1e-3)


def test_work_grows_with_rows_and_not_with_pairs(spark):
    # 300,000 rows in one group make 20 billion pairs
    df = spark.range(300_000).selectExpr("1 season", "cast(id % 3 = 0 as int) level", "cast(id % 3 = 0 as int) + randn(1) a")
    assert fit_pairwise(df, "season", "level", ["a"])[0] > 0.5


def test_no_pairs_give_no_preference(spark):
    df = spark.createDataFrame([(1, 0, 2.0), (2, 1, 3.0)], "season int, level int, a double")
    assert fit_pairwise(df, "season", "level", ["a"]) == [0.0]
