import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from oracle import assert_matches
from tidemark.plans import events

ORACLES = [
    (events.ingest_match_events, events.INGEST_MATCH_EVENTS_SQL),
    (events.possession_funnel, events.POSSESSION_FUNNEL_SQL),
    (events.possession_paths, events.POSSESSION_PATHS_SQL),
    (events.last_touch_attribution, events.LAST_TOUCH_ATTRIBUTION_SQL),
    (events.linear_attribution, events.LINEAR_ATTRIBUTION_SQL),
    (events.passing_network, events.PASSING_NETWORK_SQL),
    (events.degree_centrality, events.DEGREE_CENTRALITY_SQL),
    (events.clustering_coefficient, events.CLUSTERING_COEFFICIENT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def _brute_shapley(paths):
    """Shapley credit per (team, player) by direct enumeration over every path's actor set."""
    by_team = defaultdict(list)
    for team, conv, touches in paths:
        by_team[team].append((frozenset(touches), conv))
    out = defaultdict(float)
    for team, rows in by_team.items():
        def v(s):
            inside = [c for a, c in rows if a <= s]
            return sum(inside) / len(inside) if inside else 0.0
        for a, conv in rows:
            if not conv:
                continue
            phi = {}
            k = len(a)
            for i in a:
                rest = a - {i}
                tot = 0.0
                for r in range(len(rest) + 1):
                    for s in itertools.combinations(sorted(rest), r):
                        s = frozenset(s)
                        w = math.factorial(len(s)) * math.factorial(k - len(s) - 1) / math.factorial(k)
                        tot += w * (v(s | {i}) - v(s))
                phi[i] = tot
            z = sum(phi.values())
            for i in a:
                out[(team, i)] += phi[i] / z if z != 0 else 1 / k
    return out


def test_shapley_credit_sums_to_goals(spark, sf001):
    paths = events.paths(spark, sf001)
    goals = paths.where("converted").count()
    total = sum(r.credit for r in events.shapley_attribution(spark, sf001).collect())
    assert total == pytest.approx(goals)
