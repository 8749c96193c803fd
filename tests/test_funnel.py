import pytest
from oracle import assert_matches

from tidemark.operators.funnel import funnel_metrics
from tidemark.plans import funnel

ORACLES = [
    (funnel.fan_funnel, funnel.FAN_FUNNEL_SQL),
    (funnel.current_audience, funnel.CURRENT_AUDIENCE_SQL),
    (funnel.funnel_flows, funnel.FUNNEL_FLOWS_SQL),
    (funnel.funnel_leaderboard, funnel.FUNNEL_LEADERBOARD_SQL),
    (funnel.funnel_big_clubs, funnel.FUNNEL_BIG_CLUBS_SQL),
    (funnel.attendance_index, funnel.ATTENDANCE_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


# Published funnel figures of twenty units (reach, volume, committed) and the expected derived columns.
GOLDEN = """1,33400000,1092578,44000,57504,836000,256578,0.1317,76.5,76.5
2,4100000,779516,25000,41027,475000,304516,0.6098,60.9,60.9
3,900000,322874,13000,16993,247000,75874,1.4444,76.5,76.5
4,2100000,589870,18000,31046,342000,247870,0.8571,58.0,58.0
5,700000,380912,14000,20048,266000,114912,2.0,69.8,69.8
6,28200000,754508,37000,39711,703000,51508,0.1312,93.2,93.2
7,2000000,474560,20000,24977,380000,94560,1.0,80.1,80.1
8,4200000,721488,26000,37973,494000,227488,0.619,68.5,68.5
9,1500000,455940,17000,23997,323000,132940,1.1333,70.8,70.8
10,53000000,1026096,37000,54005,703000,323096,0.0698,68.5,68.5
11,400000,186900,7500,9837,142500,44400,1.875,76.2,76.2
12,22500000,988200,35000,52011,665000,323200,0.1556,67.3,67.3
13,59000000,1387979,52000,73052,988000,399979,0.0881,71.2,71.2
14,5100000,988395,46000,52021,874000,114395,0.902,88.4,88.4
15,1500000,532200,18000,28011,342000,190200,1.2,64.3,64.3
16,700000,571200,20000,30063,380000,191200,2.8571,66.5,66.5
17,14200000,1159110,27000,61006,513000,646110,0.1901,44.3,44.3
18,5000000,1139640,25000,59981,475000,664640,0.5,41.7,41.7
19,3100000,583940,22000,30734,418000,165940,0.7097,71.6,71.6
20,1000000,199530,8000,10502,152000,47530,0.8,76.2,76.2"""


def test_golden_funnel(spark):
    rows = [line.split(",") for line in GOLDEN.splitlines()]
    df = spark.createDataFrame([(int(r[0]), int(r[1]), int(r[2]), int(r[3])) for r in rows],
                               "unit int, reach bigint, volume bigint, committed bigint")
    got = {r.unit: r for r in funnel_metrics(df).collect()}
    for r in rows:
        g = got[int(r[0])]
        assert (g.avg_volume, g.committed_volume, g.casual_volume) == (int(r[4]), int(r[5]), int(r[6]))
        assert (g.conversion_pct, g.committed_pct, g.volume_share_pct) == (float(r[7]), float(r[8]), float(r[9]))


def test_zero_clamps(spark):
    df = spark.createDataFrame([(1, 0, 10, 5), (2, 100, 0, None)],
                               "unit int, reach bigint, volume bigint, committed bigint")
    got = {r.unit: r for r in funnel_metrics(df).collect()}
    assert got[1].casual_volume == 0 and got[1].conversion_pct is None
    assert got[2].committed_volume is None and got[2].committed_pct is None and got[2].volume_share_pct is None


def test_golden_statistics(spark):
    """The published statistics of the twenty golden units."""
    rows = [line.split(",") for line in GOLDEN.splitlines()]
    df = spark.createDataFrame([("g", int(r[1]), int(r[2]), int(r[3])) for r in rows],
                               "season string, reach bigint, volume bigint, committed bigint")
    # the published chi-square tests commitment against the average crowd
    r = funnel.funnel_tests(funnel_metrics(df), ["season"], chi_total="avg_volume").collect()[0]
    assert r.n == 20 and r.chi2_dof == 19
    assert r.chi2 == pytest.approx(64236.0126, rel=1e-8)
    assert r.r_reach_conv == pytest.approx(-0.630805, abs=1e-6)
    assert r.p_reach_conv == pytest.approx(0.002863, abs=1e-6)
    assert r.r_commit_avg == pytest.approx(-0.307500, abs=1e-6)
    assert r.p_commit_avg == pytest.approx(0.187215, abs=1e-6)
    assert r.slope == pytest.approx(-2.606370e-08, rel=1e-6)
    assert r.intercept == pytest.approx(1.179848, abs=1e-6)
    assert (r.mean_conversion_pct, r.mean_committed_pct, r.mean_volume_share_pct) == pytest.approx(
        (0.863695, 69.525, 69.525), abs=1e-6)


def test_golden_big_clubs(spark):
    """The published comparison of the six largest-reach units with the rest."""
    rows = [line.split(",") for line in GOLDEN.splitlines()]
    df = spark.createDataFrame([("g", int(r[0]), int(r[1]), int(r[2]), int(r[3])) for r in rows],
                               "season string, unit long, reach bigint, volume bigint, committed bigint")
    r = funnel.big_club_comparison(funnel_metrics(df), ["season"], "unit").collect()[0]
    assert r.big_mean == pytest.approx(0.12775) and r.rest_mean == pytest.approx(1.1791, abs=1e-4)
    assert r.ratio == pytest.approx(9.229746, abs=1e-5)
    assert (r.best_unit, r.best_pct, r.worst_unit, r.worst_pct) == (16, 2.8571, 10, 0.0698)
