import os

import numpy as np
import pytest

from tidemark.plans import similarity


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def _vectors(spark, d):
    rows = similarity.scaled_players(spark, d).select("player_id", "vec").collect()
    ids = np.array([r.player_id for r in rows])
    x = np.array([r.vec for r in rows], dtype=float)
    return ids, x


def test_pca_matches_numpy(spark, sf01):
    ids, x = _vectors(spark, sf01)
    got = {r.player_id: r for r in similarity.pca_projection(spark, sf01).collect()}
    cov = np.cov(x.T, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order]
    for c in range(2):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] *= -1
    proj = x @ vecs[:, :2]
    for i, pid in enumerate(ids):
        assert got[pid].pc1 == pytest.approx(proj[i, 0], abs=1e-8)
        assert got[pid].pc2 == pytest.approx(proj[i, 1], abs=1e-8)
    assert got[ids[0]].explained1 == pytest.approx(vals[order][0] / vals.sum())


def _exact_top(ids, x, k=10):
    nrm = np.linalg.norm(x, axis=1)
    den = nrm[:, None] * nrm[None, :]
    sim = np.where(den > 0, (x @ x.T) / np.where(den > 0, den, 1), 0.0)
    out = {}
    for i, pid in enumerate(ids):
        order = np.lexsort((ids, -np.round(sim[i], 12)))
        nb = [j for j in order if j != i][:k]
        out[pid] = [(ids[j], sim[i, j]) for j in nb]
    return out


def test_similar_players_exact(spark, sf01):
    ids, x = _vectors(spark, sf01)
    want = _exact_top(ids, x)
    got = {}
    for r in similarity.similar_players(spark, sf01).collect():
        got.setdefault(r.player_id, []).append((r.rank, r.neighbor_id, r.similarity))
    assert set(got) == set(want)
    for pid, lst in got.items():
        lst.sort()
        assert [n for _, n, _ in lst] == [n for n, _ in want[pid]]
        assert [s for _, _, s in lst] == pytest.approx([s for _, s in want[pid]])


def test_similar_players_approx_recall(spark, sf01):
    ids, x = _vectors(spark, sf01)
    want = _exact_top(ids, x)
    exact_sim = {(pid, n): s for pid, lst in want.items() for n, s in lst}
    got = similarity.similar_players_approx(spark, sf01).collect()
    hits = sum(1 for r in got if (r.player_id, r.neighbor_id) in exact_sim)
    assert hits / sum(len(v) for v in want.values()) >= 0.9
    pos = {pid: i for i, pid in enumerate(ids)}
    for r in got:
        assert r.player_id != r.neighbor_id
        a, b = x[pos[r.player_id]], x[pos[r.neighbor_id]]
        assert r.similarity == pytest.approx(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_position_silhouette_matches_numpy(spark, sf001):
    from tidemark.operators.pairs import silhouette_scores
    rng = np.random.default_rng(5)
    rows = [("s1", i, ["A", "B", "C"][i % 3], [float(v) for v in rng.normal(size=3) + (i % 3)]) for i in range(40)]
    rows.append(("s1", 99, "D", [0.0, 0.0, 0.0]))  # a label with a single member scores 0
    df = spark.createDataFrame(rows, "season string, player_id long, position string, vec array<double>")
    got = {r.player_id: r.silhouette for r in silhouette_scores(df, ["season"], "player_id", "position", "vec",
                                                                  block_rows=7).collect()}
    x = np.array([r[3] for r in rows])
    lab = np.array([r[2] for r in rows])
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    for i, r in enumerate(rows):
        same = (lab == lab[i])
        if same.sum() == 1:
            assert got[r[1]] == 0.0
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == o].mean() for o in set(lab) if o != lab[i])
        assert got[r[1]] == pytest.approx((b - a) / max(a, b))
    out = similarity.position_silhouette(spark, sf001).collect()
    assert all(r.silhouette is None or -1 <= r.silhouette <= 1 for r in out)


def test_nearest_rows_are_exact_with_ties_across_slices_and_blocks(spark):
    from tidemark.operators.pairs import SLICE_ROWS, top_k_cosine
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(2 * SLICE_ROWS + 9, 3)))      # whole numbers: many equal directions, some zero vectors
    ids = rng.permutation(len(x))
    df = spark.createDataFrame([(1, int(i), [float(c) for c in v]) for i, v in zip(ids, x)], "g int, id long, vec array<double>")
    want = _exact_top(ids, x, 4)
    for block_rows in (100, 8192):
        got = {}
        for r in top_k_cosine(df, ["g"], "id", "vec", 4, block_rows).orderBy("id", "rank").collect():
            got.setdefault(r.id, []).append(r.neighbor_id)
        assert got == {i: [n for n, _ in lst] for i, lst in want.items()}
