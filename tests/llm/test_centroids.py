"""Clusters against plain integer arithmetic over all vectors, on vectors made for the test."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemove.llm.centroids import cluster_vectors, embedding_clusters
from tablemove.sources import read_table

ODD = [(9001, None), (9002, []), (9003, [1.0] * 5), (9004, [None] * 4), (9005, [float("nan"), 0.0, 0.0, 0.0]), (9006, [float("inf")] * 4)]


def plain_clusters(rows, clusters, rounds, scale):
    cells = [(i, [int(np.floor(x * scale)) for x in v]) for i, v in rows]
    order = sorted(cells, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in cells:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(column) // len(groups[k]) for column in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    return sorted(((i if i is not None else -1, k, d, centroids[k]) for i, (d, k) in ((i, nearest(v)) for i, v in cells)))


@pytest.mark.parametrize("count", [3, 400])
def test_clusters_equal_plain_arithmetic(spark, count):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((count, 4)))]
    rows += [(0, rows[0][1]), (None, [0.5, -0.5, 0.0, 3.0]), (700, [0.0] * 4)]
    items = spark.createDataFrame(rows + ODD, "id long, vector array<double>").withColumn("cluster", F.lit("x")).repartition(5)
    found = cluster_vectors(items, clusters=7, rounds=3, size=4, scale=10)
    assert sorted((-1 if r.id is None else r.id, r.cluster, r.distance, r.centroid) for r in found.collect()) == plain_clusters(rows, 7, 3, 10)


def test_empty_table_and_too_large_components(spark):
    assert cluster_vectors(spark.createDataFrame(ODD, "id long, vector array<double>"), size=4).count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 4)], "id long, vector array<double>"), size=4)


def test_embeddings(spark, small):
    found = embedding_clusters(spark, small).collect()
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, small, "embeddings").collect()]
    plain = plain_clusters(rows, 16, 3, 64)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == [r[:3] for r in plain]
    assert {r.inertia for r in found} == {sum(r[2] for r in plain)}
    assert {(r.cluster, r.centroid_sha256) for r in found} == {(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for _, k, _, c in plain}
