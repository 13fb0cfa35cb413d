"""Embedding groups and neighbours against a comparison of all pairs, on vectors made for the test."""

import numpy as np
from tablemove.llm.neighbour_search import nearest_neighbours

ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1), (9005, [1.0] * 16, None), (9006, [1.0], 1)]


def made_vectors(n):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((n // 12, 16))
    x = centres[rng.integers(0, len(centres), n)] + rng.standard_normal((n, 16)) * 0.22
    x[n - 3:] = x[0]
    return x, rng.integers(0, 2, n)


def test_neighbours(spark):
    x, _ = made_vectors(3000)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(i, v) for i, v, _ in ODD if i != 9005] + [(5, x[5].tolist())]
    items = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest_neighbours(items, items.where("id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(abs(r.score - distance[r.vec_id]) < 1e-12 for r in own)
        hits += len(set(true) & {r.vec_id for r in own})
    assert hits >= 0.9 * 300 and len(found) == 300
    assert nearest_neighbours(items.limit(0), items).count() == 0
