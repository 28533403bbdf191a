"""Clusters against a plain loop over all vectors and centroids, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tejido.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, place string"


def _plain(rows: list[tuple[int, list[float]]], count: int, rounds: int) -> dict[int, tuple]:
    ids = [i for i, _ in rows]
    points = np.floor(1024 * np.array([np.asarray(v, np.float32).astype(float) for _, v in rows])).astype(np.int64)
    drawn = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), points[i].tolist()))
    centres = points[drawn[:count]].copy()
    for step in range(rounds + 1):
        distances = np.stack([((points - c) ** 2).sum(1) for c in centres], 1)
        own, least = distances.argmin(1), distances.min(1)
        if step < rounds:
            for c in set(own):
                centres[c] = points[own == c].sum(0) // (own == c).sum()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), names[c]) for i, c, d in zip(ids, own, least))


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, list[float]]]:
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(6, 64))
    rows = [(i, (middles[i % 6] + 0.05 * draw.normal(size=64)).tolist()) for i in range(300)]
    # copies, a repeated id, points as far from one centroid as from another
    return rows + [(1000 + i, rows[0][1]) for i in range(40)] + [rows[3]] + [(2000, [0.0] * 64), (2001, [0.0] * 64)]


def test_equals_a_plain_loop(spark, vectors):
    odd = [(-1, None), (-2, [1.0] * 63), (-3, [None] + [1.0] * 63), (-4, [float("nan")] * 64), (-5, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, v, "other", None) for i, v in vectors + odd], SCHEMA)
    got = sorted(tuple(row) for row in centroids.clusters(table).collect())
    assert got == _plain(vectors, 8, 10)


def test_fewer_vectors_than_centroids_and_none(spark, vectors):
    few = spark.createDataFrame([(i, v, None, None) for i, v in vectors[:3]], SCHEMA)
    assert sorted(tuple(row) for row in centroids.clusters(few).collect()) == _plain(vectors[:3], 8, 10)
    none = centroids.clusters(spark.createDataFrame([], SCHEMA))
    assert none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and none.isEmpty()


def test_bounds_rule_out_most_centroids_and_never_the_nearest(vectors):
    points = np.floor(1024 * np.array([v for _, v in vectors])).astype(np.int64)
    simplex, centres = centroids.Simplex(points), points[:6]
    places = simplex.place(centroids._squared(points, simplex.pivots))
    cluster, distance, compared = centroids.nearest(points, places, centres, simplex)
    plain = np.stack([((points - c) ** 2).sum(1) for c in centres], 1)
    assert (cluster == plain.argmin(1)).all() and (distance == plain.min(1)).all()
    assert compared < 1.5 * len(points)


def test_pivots_that_all_coincide():
    simplex = centroids.Simplex(np.ones((5, 4), np.int64))
    assert len(simplex.pivots) == 1
    assert simplex.place(np.array([[9.0]])).tolist() == [[3.0]]
