import math

import numpy as np
import pytest
from oracle import assert_matches

from tidemark.operators import survival as sv
from tidemark.plans import coach, survival

ORACLES = [
    (coach.coach_change_controls, coach.COACH_CHANGE_CONTROLS_SQL, ()),
    (coach.coach_change_did, coach.COACH_CHANGE_DID_SQL, ()),
    (coach.coach_effect_heterogeneity, coach.COACH_EFFECT_HETEROGENEITY_SQL, ()),
    (coach.coach_change_meta, coach.COACH_CHANGE_META_SQL, ()),
    (coach.regression_to_mean, coach.REGRESSION_TO_MEAN_SQL, ()),
    (coach.coach_change_its, coach.COACH_CHANGE_ITS_SQL, ("level_change", "level_se", "slope_change", "slope_se")),
    (survival.survival_table, survival.SURVIVAL_TABLE_SQL, ()),
    (survival.kaplan_meier, survival.KAPLAN_MEIER_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", ORACLES, ids=[j.__name__ for j, _, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql, ignore):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, ignore=ignore)


def test_its_matches_numpy(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.1")
    got = {r.change_id: r for r in coach.coach_change_its(spark, d).collect()}
    ch = coach.changes(spark, d).collect()
    pts = coach.club_points(spark, d).collect()
    checked = 0
    for c in ch:
        rows = [(r.matchday, r.points) for r in pts if r.club_id == c.club_id and r.competition == c.competition
                and r.season == c.season]
        if len(rows) < 6:
            continue
        t = np.array([r[0] for r in rows], float)
        y = np.array([r[1] for r in rows], float)
        post = (t > c.matchday).astype(float)
        x = np.column_stack([np.ones_like(t), t, post, (t - c.matchday) * post])
        if np.linalg.matrix_rank(x) < 4:
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        cov = resid @ resid / (len(y) - 4) * np.linalg.inv(x.T @ x)
        g = got[c.change_id]
        assert g.level_change == pytest.approx(beta[2], abs=1e-7)
        assert g.slope_change == pytest.approx(beta[3], abs=1e-7)
        assert g.level_se == pytest.approx(math.sqrt(cov[2, 2]), rel=1e-6)
        checked += 1
    assert checked > 0


def _efron_loglik(beta, t, e, x):
    ll = 0.0
    for u in np.unique(t[e == 1]):
        dead = (t == u) & (e == 1)
        risk = t >= u
        eta = x @ beta
        r0 = np.exp(eta[risk]).sum()
        e0 = np.exp(eta[dead]).sum()
        d = dead.sum()
        ll += eta[dead].sum() - sum(math.log(r0 - l / d * e0) for l in range(d))
    return ll


def test_cox_maximises_efron_likelihood(spark):
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=(n, 2))
    t = np.minimum(rng.geometric(np.clip(0.25 * np.exp(0.5 * x[:, 0] - 0.3 * x[:, 1]), 0.01, 0.95)), 8).astype(int)
    e = (t < 8).astype(int)
    df = spark.createDataFrame([(int(a), int(b), float(c), float(d)) for a, b, (c, d) in zip(t, e, x)],
                               "duration int, event int, a double, b double")
    fit = sv.cox_fit(df, ["a", "b"])
    best = _efron_loglik(fit.beta, t, e, x)
    for delta in ([1e-3, 0], [0, 1e-3], [-1e-3, 0], [0, -1e-3]):
        assert _efron_loglik(fit.beta + np.array(delta), t, e, x) <= best + 1e-9
    assert fit.beta[0] > 0 and fit.beta[1] < 0


def test_logrank_two_groups_brute_force(spark):
    # two small groups; the statistic follows the textbook hypergeometric form
    rows = [("a", 1, 1), ("a", 2, 1), ("a", 3, 0), ("a", 4, 1), ("b", 2, 1), ("b", 4, 0), ("b", 5, 1), ("b", 6, 1)]
    df = spark.createDataFrame(rows, "g string, duration int, event int")
    r = sv.logrank_test(df, "g").collect()[0]
    o_e, var = 0.0, 0.0
    for u in sorted({d for _, d, ev in rows if ev}):
        n_a = sum(1 for g, d, _ in rows if g == "a" and d >= u)
        n = sum(1 for _, d, _ in rows if d >= u)
        d_a = sum(1 for g, d, ev in rows if g == "a" and d == u and ev)
        dt = sum(1 for _, d, ev in rows if d == u and ev)
        o_e += d_a - dt * n_a / n
        if n > 1:
            var += dt * (n_a / n) * (1 - n_a / n) * (n - dt) / (n - 1)
    assert r.groups == 2 and r.dof == 1
    assert r.chi2 == pytest.approx(o_e ** 2 / var)


def test_survival_never_rises(spark, sf001):
    rows = survival.kaplan_meier(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.position, []).append((r.t, r.survival))
    for pts in by.values():
        pts.sort()
        assert all(b <= a + 1e-12 for (_, a), (_, b) in zip(pts, pts[1:]))
