"""Clusters held against plain k-means over Python's whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from deliverylens.llm.clustering import LARGEST, choose_pivots, cluster_vectors, nearest


def plain_clusters(rows, clusters, size, rounds, seed) -> list[tuple]:
    """``rows`` clustered by comparing every vector with every centroid."""
    kept = []
    for vec, embedding in rows:
        if embedding and len(embedding) == size and all(x is not None and math.isfinite(x) for x in embedding):
            kept.append((vec, [min(max(math.floor(256 * x), -LARGEST), LARGEST) for x in embedding]))
    order = sorted(kept, key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [point for _, point in order[:clusters]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centroids] for _, point in kept]
        return [(min(row), row.index(min(row))) for row in distances]

    for _ in range(rounds):
        near = assign()
        for cluster in range(len(centroids)):
            own = [point for (_, point), (_, of) in zip(kept, near, strict=True) if of == cluster]
            if own:
                centroids[cluster] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    near = assign()
    inertia = [sum(d for d, of in near if of == cluster) for cluster in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((vec, of, d, inertia[of], sum(inertia), digests[of]) for (vec, _), (d, of) in zip(kept, near, strict=True))


SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, point string"


def clusters_of(spark, rows, **how):
    table = spark.createDataFrame([(*row, 1, "x", "y") for row in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, cluster_vectors(table, **how).collect()))


def test_same_clusters_as_comparing_everything(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(at, (centres[at % 6] + random.normal(size=8) / 4).astype(np.float32).tolist()) for at in range(300)]
    rows += [(300, [0.5] * 8), (301, [0.5] * 8), (301, [0.5] * 8)]
    rows += [(400, None), (401, []), (402, [1.0] * 7), (403, [None] + [1.0] * 7), (404, [math.nan] * 8), (405, [math.inf] * 8)]
    how = {"clusters": 12, "size": 8, "rounds": 4, "seed": 2}
    assert clusters_of(spark, rows, **how) == plain_clusters(rows, **how)


def test_few_equal_or_huge_vectors(spark):
    how = {"clusters": 5, "size": 3, "rounds": 2, "seed": 2}
    for rows in ([], [(1, None)], [(1, [0.25] * 3)] * 4, [(1, [3e38] * 3), (2, [-3e38] * 3), (3, [0.1] * 3)]):
        assert clusters_of(spark, rows, **how) == plain_clusters(rows, **how)


def test_bounds_lose_no_nearest_centroid():
    random = np.random.default_rng(1)
    point, centroids = random.integers(-300, 300, (2000, 16)), random.integers(-300, 300, (50, 16))
    centroids[7] = centroids[3]
    pivots = choose_pivots(centroids, 6)
    to_pivots = np.sqrt(((point[:, None] - pivots) ** 2).sum(2))
    every = ((point[:, None] - centroids) ** 2).sum(2)
    best, distance = nearest(point, to_pivots, centroids, pivots)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
