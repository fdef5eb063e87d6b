import math
import random
from hashlib import sha256

import numpy as np

from fareweek.llm.clustering import clustered, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def expected(rows, size, clusters, rounds):
    """Plain k-means in Python integers: sorted (key, cluster, distance, cluster inertia, inertia, centroid)."""
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v, _ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((sha256(f"2:{k}".encode()).hexdigest(), v) for k, v in kept if k is not None)
    centroids = [v for _, v in first[:clusters]]

    def closest(v):
        return min(range(len(centroids)), key=lambda i: (squared(v, centroids[i]), i))

    for _ in range(rounds):
        own = [(closest(v), v) for _, v in kept]
        groups = [[v for c, v in own if c == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else old for g, old in zip(groups, centroids, strict=True)]
    out = [(k, c := closest(v), squared(v, centroids[c])) for k, v in kept]
    inertia = [sum(d for _, c, d in out if c == i) for i in range(len(centroids))]
    return sorted(((k, c, d, inertia[c], sum(inertia), centroids[c]) for k, c, d in out), key=str)


def test_clusters_are_those_of_plain_k_means(spark):
    pick = random.Random(5)
    rows = [(i, [float(np.float32(pick.gauss(i % 7, 1))) for _ in range(8)], "x") for i in range(400)]
    rows += [(i, rows[3][1], "a copy") for i in range(400, 700)] + [rows[9], rows[9], (None, rows[5][1], None)]
    rows += [(900, None, ""), (901, [], ""), (902, [1.0] * 7, ""), (903, [1.0] * 7 + [None], ""), (904, [1.0] * 7 + [math.nan], "")]
    rows += [(905, [-math.inf] + [1.0] * 7, ""), (906, [-0.001] * 8, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for clusters, rounds in ((12, 4), (1, 2)):
        got = clustered(table, "vec_id", "embedding", 8, clusters, rounds).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows, 8, clusters, rounds)


def test_more_clusters_than_vectors_and_no_vectors(spark):
    rows = [(i, [float(i)] * 3, None) for i in range(4)]
    got = clustered(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 3, 9, 2).collect()
    assert len({row["cluster"] for row in got}) == 4 and {row["inertia"] for row in got} == {0}
    assert clustered(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", 3, 9, 2).count() == 0


def test_nearest_finds_what_comparing_all_finds_even_for_large_numbers():
    pick = np.random.default_rng(1)
    for spread in (3, 1 << 26):
        vectors, centroids = pick.integers(-spread, spread, (500, 16)), pick.integers(-spread, spread, (30, 16))
        centroids[7] = centroids[3]
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
