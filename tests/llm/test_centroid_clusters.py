"""Clusters against comparing every vector with every centroid, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from shopbeat.llm.centroid_clusters import cluster_vectors

VECTORS = "label int, vec_id long, embedding array<float>"


def brute_force(rows, k, rounds, width, scale):
    kept = [(key, [math.floor(scale * x) for x in v]) for _, key, v in rows
            if key is not None and v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())
    points = np.array([v for _, v in kept], dtype=np.int64)
    centroids = points[:k].copy()
    for nth in range(rounds + 1):
        squared = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared.argmin(axis=1)
        if nth < rounds:
            for c in set(labels.tolist()):
                centroids[c] = points[labels == c].sum(axis=0) // (labels == c).sum()
    found = {key: (int(c), int(d[c])) for (key, _), c, d in zip(kept, labels, squared)}
    return found, centroids


@pytest.mark.parametrize("spread,rounds", [(0.3, 0), (0.3, 6), (3, 4), (200, 5)])
def test_equals_brute_force(spark, spread, rounds):
    rng = random.Random(f"{spread} {rounds}")
    # centres on a coarse grid, so that many distances tie
    rows = [(0, n, [float(np.float32(rng.choice([-1, 0, 1, 1]) * spread + rng.choice([0, 0.25]))) for _ in range(4)])
            for n in range(700)]
    rows += [(0, 1000 + n, [0.5] * 4) for n in range(300)]  # one very common vector
    rows += [(0, 1, None), (0, 2, []), (0, 3, [1.0] * 5), (0, 4, [1.0, None, 1.0, 1.0]),
             (0, 5, [math.nan] * 4), (0, 6, [math.inf, 0.0, 0.0, 0.0]), (0, None, [0.0] * 4)]
    members, centroids = cluster_vectors(spark.createDataFrame(rows, VECTORS), k=7, rounds=rounds, width=4, scale=8)
    assert members.columns == ["vec_id", "cluster", "distance"]
    expected, expected_centroids = brute_force(rows, 7, rounds, 4, 8)
    assert {r[0]: (r[1], r[2]) for r in members.collect()} == expected
    assert (centroids == expected_centroids).all()


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, 5, [0.5, -0.5])], VECTORS)
    assert [tuple(r) for r in cluster_vectors(one, width=2)[0].collect()] == [(5, 0, 0)]
    none, centroids = cluster_vectors(one.limit(0), width=2)
    assert (none.collect(), len(centroids)) == ([], 0)
