import pytest
from oracle import assert_matches

from tidemark.operators.quantiles import quantiles
from tidemark.operators.ranking import kendall_tau_b
from tidemark.plans import careers

ORACLES = [
    (careers.cohort_retention, careers.COHORT_RETENTION_SQL, ()),
    (careers.cohort_value_matrix, careers.COHORT_VALUE_MATRIX_SQL, ()),
    (careers.cohort_value_summary, careers.COHORT_VALUE_SUMMARY_SQL, ("anova_p",)),
    (careers.churn_labels, careers.CHURN_LABELS_SQL, ()),
    (careers.ltv_training_set, careers.LTV_TRAINING_SET_SQL, ()),
    (careers.acquisition_cost, careers.ACQUISITION_COST_SQL, ()),
    (careers.ltv_cac_by_channel, careers.LTV_CAC_BY_CHANNEL_SQL, ()),
    (careers.payback_period, careers.PAYBACK_PERIOD_SQL, ()),
    (careers.activation_labels, careers.ACTIVATION_LABELS_SQL, ()),
    (careers.aha_thresholds, careers.AHA_THRESHOLDS_SQL, ()),
    (careers.relevance_labels, careers.RELEVANCE_LABELS_SQL, ()),
    (careers.ranking_ndcg, careers.RANKING_NDCG_SQL, ()),
    (careers.rank_disagreement, careers.RANK_DISAGREEMENT_SQL, ()),
    (careers.transfer_fee_distribution, careers.TRANSFER_FEE_DISTRIBUTION_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", ORACLES, ids=[j.__name__ for j, _, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql, ignore):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, ignore=ignore)


def test_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    # one large group with many ties and one tiny group, to exercise the bracket search
    vals = [("a", float(v)) for v in rng.integers(0, 50, 5000)] + [("b", 3.0), ("b", 1.0)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: r for r in quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q9": 0.9}).collect()}
    a = np.array([v for g, v in vals if g == "a"])
    assert got["a"].q1 == pytest.approx(np.quantile(a, 0.25))
    assert got["a"].med == pytest.approx(np.quantile(a, 0.5))
    assert got["a"].q9 == pytest.approx(np.quantile(a, 0.9))
    assert got["b"].med == pytest.approx(2.0) and got["b"].n == 2


def test_kendall_tau_b_matches_brute_force(spark):
    import itertools
    import math
    rows = [("s", x, y) for x, y in [(1.0, 1), (2.0, 1), (2.0, 3), (5.0, 2), (4.0, 5), (4.0, 5), (0.5, 4)]]
    df = spark.createDataFrame(rows, "season string, x double, y int")
    got = kendall_tau_b(df, ["season"], "x", "y", [1, 2, 3, 4, 5]).collect()[0].kendall_tau_b
    pairs = list(itertools.combinations(rows, 2))
    s = sum(((a[1] > b[1]) - (a[1] < b[1])) * ((a[2] > b[2]) - (a[2] < b[2])) for a, b in pairs)
    n0 = len(pairs)
    n1 = sum(1 for a, b in pairs if a[1] == b[1])
    n2 = sum(1 for a, b in pairs if a[2] == b[2])
    assert got == pytest.approx(s / math.sqrt((n0 - n1) * (n0 - n2)))
