import numpy as np

from oracle import assert_matches
from tidemark.plans import mix_search

SIDE = "struct<rest:int,past:array<int>>"


def test_search_matches_sql(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        path = f"{data_root}/{folder}"
        assert_matches(mix_search.mix_transform_search(spark, path), path, mix_search.MIX_TRANSFORM_SEARCH_SQL, digits=6)


def _played(spark, rng, n, decay, half_rest):
    rows = []
    for _ in range(n):
        home, away = ((int(rng.integers(1, 15)), [int(p) for p in rng.choice([0, 1, 3], rng.integers(0, 6))]) for _ in range(2))
        value = lambda rest, past: 4 * rest / (rest + half_rest) + sum(decay ** j * p for j, p in enumerate(past))
        rows.append((float(value(*home) - value(*away) + rng.normal(0, 0.1)), home, away))
    return spark.createDataFrame(rows, f"difference double, home {SIDE}, away {SIDE}")


def test_planted_settings_are_found(spark):
    rng = np.random.default_rng(2)
    for decay, half_rest in ((60, 3), (0, 8)):
        found = mix_search.search_transforms(_played(spark, rng, 1500, decay / 100, half_rest))
        best = [r for r in found if r[6]]
        assert len(found) == 140 and len(best) == 1 and best[0][:2] == (decay, half_rest)
        assert abs(best[0][3] - 4) < 0.1 and abs(best[0][4] - 1) < 0.02 and best[0][5] > 0.99


def test_no_unique_solution_gives_nulls(spark):
    rows = [(1.0, (3, [1]), (3, [0])), (2.0, (3, [3]), (3, []))] * 4
    same_rest = mix_search.search_transforms(spark.createDataFrame(rows, f"difference double, home {SIDE}, away {SIDE}"))
    assert {r[3:] for r in same_rest} == {(None, None, None, False)} and same_rest[0][2] == 8
    none = mix_search.search_transforms(spark.createDataFrame([], f"difference double, home {SIDE}, away {SIDE}"))
    assert {r[2:] for r in none} == {(0, None, None, None, False)}
