import time

import numpy as np
import pytest


def test_learn_to_rank_orders_each_season(spark, sf001):
    from tidemark.plans import ranking
    rows = ranking.learn_to_rank(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.season, []).append(r)
    for lst in by.values():
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, len(lst) + 1))
        assert all(a.score > b.score or (a.score == b.score and a.player_id < b.player_id)
                   for a, b in zip(lst, lst[1:]))
