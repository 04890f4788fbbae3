"""Clustering against a plain comparison of every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from careledger.llm.centroid_clusters import LIMIT, assign, candidates, cluster_vectors, hilbert_index, vector_clusters, whole_vectors


def plain_clusters(rows, clusters, rounds):
    """Cluster and distance of every row, and the centroids, in Python integers."""
    points = [[math.floor(x * 256) for x in vector] for _, vector in rows]
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), p) for (i, _), p in zip(rows, points, strict=True))
    centroids = [p for _, p in order[:clusters]]

    def nearest():
        return [min((sum((x - y) ** 2 for x, y in zip(p, c, strict=True)), k) for k, c in enumerate(centroids)) for p in points]

    for _ in range(rounds):
        own = [k for _, k in nearest()]
        for k in range(len(centroids)):
            members = [p for p, c in zip(points, own, strict=True) if c == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return nearest(), centroids


def some_vectors(n, size, seed):
    """Vectors around a few places, some of them equal."""
    rng = np.random.default_rng(seed)
    places = rng.normal(0, 1, (5, size))
    vectors = places[rng.integers(0, 5, n)] + rng.normal(0, 0.1, (n, size))
    vectors[n // 2:n // 2 + n // 4] = vectors[0]
    return [(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)]


def test_stored_vectors_match_plain_clusters(spark, scratch_dir):
    rows = some_vectors(300, 64, 1)
    rows.append(rows[7])
    odd = [(901, None), (902, []), (903, [0.5] * 63), (904, [None] + [0.5] * 63), (905, [float("nan")] * 64), (906, [float("inf")] * 64)]
    spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").write.parquet(
        f"{scratch_dir}/embeddings.parquet")
    nearest, centroids = plain_clusters(rows, 40, 5)
    inertia = [sum(d for d, k in nearest if k == c) for c in range(40)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, k, d, inertia[k], sum(inertia), digests[k]) for (i, _), (d, k) in zip(rows, nearest, strict=True)]
    assert sorted(map(tuple, vector_clusters(spark, scratch_dir).collect())) == sorted(expected)


def test_few_large_and_unnamed_vectors(spark):
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (None, [0.0, 0.25])]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), size=2)
    assert sorted(centroids.tolist()) == [[-LIMIT, 0], [0, 64], [LIMIT, 0]]
    assert sorted((str(r.vec_id), r.distance) for r in found.collect()) == [("1", 0), ("2", 0), ("None", 0)]


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert vector_clusters(spark, scratch_dir).collect() == []


def test_components_are_rounded_down(spark):
    rows = [(1, [-0.001, 0.0039])]
    assert whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2).first().point == [-1, 0]


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2), (6, 1)])
def test_curve_visits_neighbours_in_turn(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("scale", [50, 1 << 24])
def test_boxes_rule_out_only_farther_centroids(scale):
    rng = np.random.default_rng(3)
    left = 0
    for _ in range(100):
        centroids = rng.integers(-scale, scale, (12, 4))
        points = rng.integers(-scale, scale, 4) + rng.integers(-scale // 8, scale // 8, (30, 4))
        possible = candidates(points.min(axis=0), points.max(axis=0), centroids)
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distance = assign(points, centroids, possible)
        assert nearest.tolist() == distances.argmin(axis=1).tolist() and distance.tolist() == distances.min(axis=1).tolist()
        left += len(possible)
    assert left < 600
