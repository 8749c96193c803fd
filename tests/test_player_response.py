import numpy as np
import pytest
from oracle import assert_matches

from tidemark.operators.matching import nearest_within
from tidemark.plans import coach, player_response
from tidemark.session import feed_table_dir

JOBS = [(coach.coach_change_persistence, coach.COACH_CHANGE_PERSISTENCE_SQL),
        (player_response.coached_player_response, player_response.COACHED_PLAYER_RESPONSE_SQL),
        (player_response.peak_age_by_position, player_response.PEAK_AGE_BY_POSITION_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_against_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_matches(job(spark, path), path, sql, digits=7)


def test_nearest_within_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    # multiples of 1/64 give exact distances, so ties are ties on both sides
    at = np.round(64 * np.concatenate([rng.normal(0, 1, (900, 3)), rng.normal(0, 0.02, (300, 3)), rng.normal(9, 3, (40, 3))])) / 64
    rows = [(i, "ab"[i % 2], i % 3 == 0, *map(float, p)) for i, p in enumerate(at)]
    df = spark.createDataFrame(rows, "unit int, side string, treated boolean, x double, y double, z double")
    got = {r.unit: (r.control, r.distance) for r in nearest_within(df.filter("treated"), df.filter("not treated"), ["side"], ["x", "y", "z"], "unit").collect()}
    controls = np.array([i for i in range(len(at)) if i % 3])
    for i in range(0, len(at), 3):
        near = controls[controls % 2 == i % 2]
        distance = np.sqrt(((at[near] - at[i]) ** 2).sum(axis=1))
        best = int(np.argmin(distance))
        assert got.get(i) == ((near[best], pytest.approx(distance[best])) if distance[best] <= 1 else None)


def test_reports_follow_the_matches(spark, data_root):
    path = f"{data_root}/sf0.1"
    rows = player_response.coached_player_response(spark, path).collect()
    report = spark.read.parquet(feed_table_dir(spark, "player_response_effects", path)).collect()
    assert rows and sum(r.players for r in report) == sum(r.effect is not None for r in rows)
