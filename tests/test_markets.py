import math

import numpy as np
import pytest

from tidemark.operators.classification import isotonic_fit


def test_isotonic_is_monotone_and_least_squares(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.uniform(0, 1, 300), 2)
    y = (rng.uniform(0, 1, 300) < x).astype(int)
    df = spark.createDataFrame([("c", float(a), int(b)) for a, b in zip(x, y)], "competition string, p double, y int")
    got = sorted((r.p, r.n, r.calibrated) for r in isotonic_fit(df, ["competition"], "p", "y").collect())
    fitted = [c for _, _, c in got]
    assert all(a <= b + 1e-12 for a, b in zip(fitted, fitted[1:]))
    assert sum(n for _, n, _ in got) == 300
    # the weighted mean is preserved by pooling
    assert sum(n * c for _, n, c in got) == pytest.approx(y.sum())


def test_isotonic_fit_of_one_group_over_many_tasks(spark):
    rng = np.random.default_rng(8)
    rows = [(None if i % 9 == 0 else "big", round(float(x), 3), int(rng.uniform() < x ** 2)) for i, x in enumerate(rng.uniform(0, 1, 4000))]
    df = spark.createDataFrame(rows, "competition string, p double, y int")
    got = {(r.competition, r.p): r.calibrated for r in isotonic_fit(df, ["competition"], "p", "y", partitions=23).collect()}
    assert len(got) == len({r[:2] for r in rows})
    for group in ("big", None):
        points = sorted({r[1] for r in rows if r[0] == group})
        sums = {p: [0, 0] for p in points}
        for g, p, y in rows:
            if g == group:
                sums[p][0] += y
                sums[p][1] += 1
        # the fit at a point is the largest, over starts up to it, of the smallest mean over ends from it on
        y, n = np.cumsum([[0, 0], *sums.values()], axis=0).T
        means = (y[None, 1:] - y[:-1, None]) / np.maximum(n[None, 1:] - n[:-1, None], 1)
        for k in range(0, len(points), 29):
            assert got[group, points[k]] == pytest.approx(means[:k + 1, k:].min(axis=1).max())
