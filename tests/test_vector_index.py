"""Search in a stored vector index against brute force over vectors made up for the test."""

import numpy as np
import pytest

from tidepool.operators import vector_index
from tidepool.sources.sinks import stored_table


@pytest.mark.parametrize(("part_rows", "spread"), [(4096, 1.0), (25, 1.0), (25, 0.05)])
def test_hits_equal_brute_force(spark, tmp_path, monkeypatch, part_rows, spread):
    monkeypatch.setattr(vector_index, "PART_ROWS", part_rows)
    rng = np.random.default_rng(part_rows)
    vectors = rng.normal(size=(9, 8))[rng.integers(0, 9, 300)] + spread * rng.normal(size=(300, 8))
    labels = rng.integers(0, 2, 300)
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(900, None, rows[0][2]), (901, 1, None), (902, 1, []), (903, 0, [0.0] * 8), (904, 0, [float("nan")] * 8), (905, 0, [None] * 8), (906, 1, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(3)
    index = stored_table(vector_index.build_index(table), str(tmp_path))
    found = {}
    for r in vector_index.search_all(index, 8, 0.3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 4)))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(300):
        scores = np.where((labels == labels[i]) & (np.arange(300) != i), units @ units[i], -1)
        best = [j for j in np.argsort(-scores)[:8] if scores[j] >= 0.3]
        assert [j for j, _ in found.get(i, [])] == best
        assert np.allclose([s for _, s in found.get(i, [])], scores[best], atol=1e-4)
    assert max(found) < 300
