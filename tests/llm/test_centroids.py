"""Clusters of vectors against a plain k-means on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from userprism.llm.centroids import Cells, cluster_vectors, matrix, nearest


def plain_clusters(vectors, ids, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[first[:clusters]]
    for _ in range(rounds):
        cluster, _ = nearest(vectors, centroids)
        centroids = np.array([vectors[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else x for c, x in enumerate(centroids)])
    return centroids


@pytest.mark.parametrize("sample", [8, 4096])
def test_clusters_equal_plain_rounds(spark, sample):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(900, 5)) + 2 * rng.integers(0, 3, size=(900, 1))
    made[700:] = made[3]  # a third of all rows are copies
    made[5] = 1e30  # counts as the largest component
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    rows += [(40, made[41].tolist(), 0)]  # a repeated id
    odd = [None, [], [1.0] * 4, [1.0] * 6, [1.0] * 4 + [None], [1.0] * 4 + [float("nan")], [float("-inf")] * 5]
    frame = spark.createDataFrame(rows + [(5000 + i, v, 0) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, cluster int")
    got = sorted((r.vec_id, r.distance, r.cluster, r.centroid, r.cluster_inertia, r.inertia) for r in cluster_vectors(frame.repartition(3), clusters=8, size=5, sample=sample).collect())
    vectors = np.floor(np.clip(64 * np.array([v for _, v, _ in rows]), -(2**26), 2**26)).astype(np.int64)
    ids = [i for i, _, _ in rows]
    centroids = plain_clusters(vectors, ids, 8, 3)
    cluster, distance = nearest(vectors, centroids)
    sums = [int(distance[cluster == c].sum()) for c in range(8)]
    assert got == sorted((i, int(d), int(c), centroids[c].tolist(), sums[c], sum(sums)) for i, d, c in zip(ids, distance, cluster))


def test_decided_vectors_are_right():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, size=(2000, 6))
    centroids = vectors[:5]
    cells = Cells(vectors[:1000], bits=5)
    codes = cells.encode(vectors)
    inside = codes.is_valid().to_numpy(zero_copy_only=False)
    decided = cells.decide(matrix(codes.drop_null()), centroids)
    assert (decided >= 0).mean() > 0.5
    assert ((decided < 0) | (decided == nearest(vectors[inside], centroids)[0])).all()


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0]), (None, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(r.distance for r in cluster_vectors(two, size=2).collect()) == [0, 0]
    assert cluster_vectors(two, size=3).collect() == []
