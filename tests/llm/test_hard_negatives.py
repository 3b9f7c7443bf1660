"""Hard negatives against brute force over vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import hard_negatives


def brute_force(rows, positives=5, negatives=5):
    usable = [r for r in rows if r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    whole = [np.floor(256 * np.array(r[2])) for r in usable]
    out = []
    for (anchor, label, _), own in zip(usable, whole):
        if anchor % 10:
            continue
        scored = sorted((-int(v @ own), i, other) for (i, other, _), v in zip(usable, whole) if i != anchor and len(v) == len(own))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:negatives]
            out += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(hits)]
    return sorted(out)


def made_up_vectors(seed, size=500, dimension=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dimension))
    vectors = centres[rng.integers(0, 8, size)] + rng.normal(size=(size, dimension)) * rng.choice([0.05, 0.5], (size, 1))
    vectors[50:90] = vectors[50]
    labels = rng.choice([0, 0, 0, 1, 2, 3], size)
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, []), (1030, 2, [None] * dimension), (1040, 2, [float("nan")] * dimension)]
    odd += [(1050, 1, [float("inf")] * dimension), (1060, 3, [0.0] * dimension), (1070, 1, [1.0, 2.0]), (1071, 1, [0.5, 2.0]), (1072, 2, [0.5, 1.9]), (1080, 9, rows[3][2])]
    return rows + odd + [(1090, 2, [900.0] * dimension), (1091, 2, [800.0] * dimension), (1092, 1, [790.0] * dimension)]


@pytest.mark.parametrize(("seed", "block", "group"), [(1, 2048, 2048), (2, 16, 7), (3, 40, 2048)])
def test_negatives_equal_brute_force(table, monkeypatch, seed, block, group):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group)
    rows = made_up_vectors(seed)
    vectors = table([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<double>, dimension string")
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_all_cells_step_by_step(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = hard_negatives.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_zone_maps_bound_all_scores():
    rng = np.random.default_rng(3)
    anchors, rows = rng.integers(-50, 50, (20, 6)).astype(float), rng.integers(-50, 50, (30, 6)).astype(float)
    least, most = hard_negatives.score_bounds(anchors, rows.min(axis=0), rows.max(axis=0))
    scores = anchors @ rows.T
    assert (least <= scores.min(axis=1)).all() and (most >= scores.max(axis=1)).all()


def test_an_empty_table(table):
    assert hard_negatives.hard_negatives(table([], "vec_id long, label int, embedding array<float>"), F.col("vec_id") % 10 == 0).count() == 0
