import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.matching import nearest_match
from tidemark.plans import survival, uplift


def test_nearest_match_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [("big" if i % 10 else "small", i, rng.choice([None, round(rng.gauss(0, 1), 2)]), int(rng.random() < 0.3)) for i in range(900)]
    rows += [("alone", 1000, 0.5, 1), ("alone", 1001, 9.0, 0)]
    df = spark.createDataFrame(rows, "side string, unit int, score double, treated int")
    got = {r.unit: r.control for r in nearest_match(df, "side", ["unit"], "score", F.col("treated") == 1, 0.05, partitions=13).collect()}
    assert set(got) == {r[1] for r in rows if r[3] and r[2] is not None}
    for side, unit, score, treated in rows:
        if unit in got:
            least = min((abs(r[2] - score) for r in rows if r[0] == side and not r[3] and r[2] is not None), default=9)
            assert (got[unit] is None) == (least > 0.05)
            assert got[unit] is None or (got[unit].side, got[unit].treated) == (side, 0) and abs(got[unit].score - score) == pytest.approx(least)


def test_matching_balances_planted_imbalance(spark, data_root):
    rows = uplift.propensity_match(spark, f"{data_root}/sf0.1").collect()
    assert rows and all((r.control_club_id is None) == (r.effect is None) for r in rows)
    before, after = rows[0].smd_before, rows[0].smd_after
    assert sum(map(abs, after.values())) < sum(map(abs, before.values()))


def test_both_learners_tell_units_apart(spark, sf001):
    rows = uplift.uplift_learner(spark, sf001).collect()
    assert rows
    for column in ("uplift_t", "uplift_s"):
        assert len({round(r[column], 6) for r in rows}) > 1


def test_survival_falls_with_the_horizon_and_ends_with_the_last_event(spark, sf001):
    last = survival.survival_table(spark, sf001).where("event = 1").agg({"duration": "max"}).first()[0]
    rows = sorted(survival.survival_prediction(spark, sf001).collect(), key=lambda r: (r.player_id, r.horizon))
    assert rows
    for r in rows:
        assert (r.survival is None) == (r.seasons_so_far + r.horizon > last)
    for a, b in zip(rows, rows[1:]):
        if a.player_id == b.player_id and b.survival is not None:
            assert 0 <= b.survival <= a.survival <= 1


def test_qini_finds_a_planted_effect_and_none_in_noise(spark):
    rng = random.Random(3)
    areas = []
    for effect in (1.0, 0.0):
        rows = []
        for i in range(1500):
            x, treated = [rng.gauss(0, 1) for _ in range(3)], i % 2
            rows.append((i, "league", "2020-21", treated, 1.4 + treated * effect * x[0] + rng.gauss(0, 0.5), *x))
        units = spark.createDataFrame(rows, "club_id long, competition string, season string, treated int, ppg double, prev_ppg double, prev_gd double, squad_value_m double")
        areas.append(uplift.qini(uplift.cross_fitted_uplift(units)).first().area)
    assert areas[0] > 50 and abs(areas[1]) < 0.2 * areas[0]
