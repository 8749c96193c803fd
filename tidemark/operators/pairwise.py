"""Pairwise ranking: a logistic regression on the feature differences of all pairs, without forming them.

The loss of a pair depends only on the difference of its two scores. Rows are therefore added up by
score, in steps of ``SCORE_STEP``, and each sum meets each sum of a lower level. Every pair counts, a
pass over the rows costs as much as there are rows, and what is collected is bounded by the range of scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_STEP = 1 / 32     # pairs' losses are off by at most some millionths
MAX_STEPS = 50


class _Sums:
    """Per score: number of rows, summed features and summed products of features."""

    def __init__(self, rows: list, d: int):
        x = np.array([r[3:] for r in rows], dtype=float)
        self.n, self.s = x[:, 0], x[:, 1:1 + d]
        self.p = np.zeros((len(x), d, d))
        i, j = np.triu_indices(d)
        self.p[:, i, j] = self.p[:, j, i] = x[:, 1 + d:]


def _products(hi: _Sums, lo: _Sums, q: np.ndarray) -> np.ndarray:
    """The products of feature differences, summed over all pairs with the weights ``q`` of their scores."""
    crossed = hi.s.T @ q @ lo.s
    return np.tensordot(q @ lo.n, hi.p, 1) + np.tensordot(hi.n @ q, lo.p, 1) - crossed - crossed.T


def fit_pairwise(df: DataFrame, by: str, level: str, features: Sequence[str], reg: float = 0.01) -> list[float]:
    """Coefficients that rank rows of a higher ``level`` above those of a lower one in the same ``by`` group.

    A pair weighs 2^higher - 2^lower. ``reg`` penalises the squared coefficients of the scaled
    differences. Without pairs all coefficients are zero.
    """
    d = len(features)
    products = [F.sum(F.col(features[i]) * F.col(features[j])) for i, j in zip(*np.triu_indices(d))]

    def pairs(coef: np.ndarray) -> list[tuple[float, _Sums, _Sums]]:
        score = sum(F.col(c) * float(b) for c, b in zip(features, coef))
        rows = df.groupBy(by, level, F.floor(score / SCORE_STEP).alias("_score")).agg(
            F.count("*"), *[F.sum(c) for c in features], *products).collect()
        groups = defaultdict(lambda: defaultdict(list))
        for r in sorted(rows, key=lambda r: r[:3]):
            groups[r[0]][r[1]].append(r)
        sums = [{lev: _Sums(rs, d) for lev, rs in levels.items()} for levels in groups.values()]
        return [(2.0**a - 2.0**b, levels[a], levels[b]) for levels in sums for a in levels for b in levels if a > b]

    coef, step, best = np.zeros(d), np.zeros(d), np.inf
    penalty = total = None
    for _ in range(MAX_STEPS):
        now = pairs(coef + step)
        if not now:
            return [0.0] * d
        if penalty is None:
            total = sum(w * hi.n.sum() * lo.n.sum() for w, hi, lo in now)
            squares = sum(w * w * hi.n.sum() * lo.n.sum() for w, hi, lo in now)
            spread = sum(w * np.diag(_products(hi, lo, np.ones((len(hi.n), len(lo.n))))) for w, hi, lo in now)
            # each pair is seen from both sides, so the differences have mean zero
            penalty = reg * spread / (total - squares / (2 * total))
        at = coef + step
        loss, slope, curve = 0.5 * penalty @ at**2, penalty * at, np.diag(penalty)
        for w, hi, lo in now:
            gap = (hi.s @ at / hi.n)[:, None] - (lo.s @ at / lo.n)
            wrong = np.exp(-np.logaddexp(0, gap))
            loss += w / total * (hi.n @ np.logaddexp(0, -gap) @ lo.n)
            slope = slope - w / total * (hi.s.T @ wrong @ lo.n - hi.n @ wrong @ lo.s)
            curve = curve + w / total * _products(hi, lo, wrong * (1 - wrong))
        if loss > best + 1e-7:
            step = step / 2
            continue
        coef, best = at, loss
        step = -np.linalg.lstsq(curve, slope, rcond=1e-12)[0]
        if np.abs(step).max() < 1e-6:
            break
    return coef.tolist()
