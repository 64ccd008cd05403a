"""Clusters against a plain version over small made-up vectors."""

import hashlib
import math

import numpy as np

from playrank.llm.centroid_clusters import cluster_vectors, nearest_centroid, walsh_hadamard

SCHEMA = "vec_id long, embedding array<double>, cluster string, value int"


def plain_clusters(rows, clusters, rounds):
    """Every distance to every centroid, with Python's own integers."""
    kept = [(k, [math.floor(64 * x) for x in v]) for k, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((square(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        where = [nearest(v)[1] for _, v in kept]
        for i in set(where):
            mine = [v for (_, v), w in zip(kept, where) if w == i]
            centroids[i] = [sum(column) // len(mine) for column in zip(*mine)]
    return sorted((k, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for k, v in kept)


def test_transform_keeps_distances():
    x = np.random.default_rng(1).integers(-99, 99, (5, 64))
    c = walsh_hadamard(x)
    assert (walsh_hadamard(c) == 64 * x).all() and (c[:, 0] == x.sum(1)).all()
    assert ((c[0] - c[1]) ** 2).sum() == 64 * ((x[0] - x[1]) ** 2).sum()


def test_clusters_equal_plain_version(spark):
    rng = np.random.default_rng(2)
    rows = [(i, list(map(float, rng.normal(i % 5, 0.4, 64)))) for i in range(300)]
    rows += [(i % 7, rows[3][1]) for i in range(20)]  # repeated vectors and keys
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] * 64), (905, [math.inf] * 64)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for clusters in (6, 16):
        found = cluster_vectors(table.repartition(3), clusters=clusters).collect()
        assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == plain_clusters(rows, clusters, 3)
    few = cluster_vectors(table.limit(2)).collect()
    assert sorted(r.cluster for r in few) == [0, 1] and {r.distance for r in few} == {0}
    assert cluster_vectors(table.limit(0)).count() == 0


def test_ties_go_to_the_smaller_number_and_worse_centroids_are_dropped():
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.integers(-500, 500, (32, 8)), 8, axis=1)
    centroids[5] = centroids[2]
    x = centroids[rng.integers(0, 32, 1000)] + rng.integers(-3, 4, (1000, 64))
    number, distance, compared = nearest_centroid(walsh_hadamard(x), walsh_hadamard(centroids))
    every = ((x[:, None] - centroids[None]) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all() and 5 not in number
    assert compared < every.size * 64 / 3
