import pytest
from oracle import assert_matches

from tidemark.plans import budget

ORACLES = [
    (budget.fit_hill_curves, budget.FIT_HILL_CURVES_SQL),
    (budget.response_curves, budget.RESPONSE_CURVES_SQL),
    (budget.allocate_budget, budget.ALLOCATE_BUDGET_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_allocation_efficiency_bounds(spark, sf001):
    rows = budget.allocation_efficiency(spark, sf001).collect()
    assert rows
    for r in rows:
        assert 0 <= r.distance <= 1 + 1e-9
        if r.optimal_response is not None:
            # the best mix at the rounded budget is at least as good as the actual one up to rounding
            assert r.response_lost >= -0.05 * abs(r.optimal_response) - 1e-6
