"""Hard negatives and near-copies of vectors against plain comparisons of all pairs."""

import numpy as np
import pytest

from bedside.llm.embeddings import near_copies, quantised

ROW = "vec_id long, label int, codes array<long>"


def _plain_negatives(ids, labels, codes, anchors, positives=5, negatives=10):
    for a in anchors:
        scores = codes @ codes[a]
        order = [i for i in np.lexsort([ids, -scores]) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            yield from ((ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(fit[:negatives]))


@pytest.mark.parametrize("block", [50, 4096])
def test_near_copies_match_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 12))
    vectors = np.concatenate([base, base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 12)) * 0.25, base[:20]])
    vectors[100:200] = base[7] + rng.normal(size=(100, 12)) * 0.05
    labels = rng.integers(0, 3, len(vectors))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(links, False)
    least = np.arange(len(vectors))
    while (now := np.minimum(least, np.where(links, least[None, :], len(least)).min(axis=1))).tolist() != least.tolist():
        least = now
    rows = [(i, int(x), (v * 3).tolist()) for i, (x, v) in enumerate(zip(labels, vectors))]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_copies(df, block=block).collect()}
    assert got == {i: (links[i].sum(), least[i]) for i in range(len(vectors))}
    assert links.any(axis=1).sum() > 100


def test_odd_vectors(spark):
    rows = [(1, 1, [1.0, 0.0]), (2, 1, [2.0]), (3, 2, [1.0, 0.0]), (4, None, [1.0, 0.0]), (5, 1, None), (6, 1, [0.0, 0.0]),
            (7, 1, [None, 1.0]), (8, 1, [float("nan"), 1.0]), (9, 1, [float("inf"), 0.0]), (10, 1, [1.0, 0.0]),
            (10, 1, [1.0, 0.0]), (None, 1, [1.0, 0.0]), (11, 1, [])]
    df = spark.createDataFrame([(*r, 1, "b") for r in rows], "vec_id long, label int, vector array<float>, n int, block string")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_copies(df).collect())
    assert got == [(0, 0, None), (1, 3, 1), (2, 3, 1), *((i, 0, i) for i in range(3, 10)), (10, 3, 1), (10, 3, 1), (11, 0, 11)]


def test_rounding_loss_bounds_the_cosine():
    rng = np.random.default_rng(5)
    unit = rng.normal(size=(200, 32)) ** 3
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes, scales, lost = quantised(unit)
    close = (codes.astype(float) @ codes.T.astype(float)) * np.outer(scales, scales)
    assert (np.abs(unit @ unit.T - close) <= lost[:, None] + lost + np.outer(lost, lost) + 1e-12).all()
