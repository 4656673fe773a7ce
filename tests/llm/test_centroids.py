from __future__ import annotations

import hashlib

import numpy as np

from keelson.llm.centroids import Rotation, cluster_report, cluster_vectors, nearest


def by_force(rows: list[tuple], clusters: int, rounds: int, seed: int) -> list[tuple]:
    """K-means in plain whole numbers, every distance computed."""
    kept = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:clusters]]

    def closest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, vector in kept:
            groups.setdefault(closest(vector)[1], []).append(vector)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    found = [(i, *closest(v)[::-1]) for i, v in kept]
    total = {n: sum(d for _, m, d in found if m == n) for n in range(clusters)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, total[n], sum(total.values()), digest[n]) for i, n, d in found)


def test_equals_plain_whole_number_clustering(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(6, 64))[random.integers(0, 6, 300)] * 0.2 + random.normal(size=(300, 64)) * 0.08
    points = points.astype("f4").tolist()
    rows = [(i, points[i]) for i in range(300)] + [(900 + i, points[7]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    for clusters, rounds in ((8, 10), (3, 1)):
        found = cluster_report(table, clusters=clusters, rounds=rounds)
        assert sorted(map(tuple, found.collect())) == by_force(rows, clusters, rounds, 3)


def test_ties_go_to_the_smaller_number():
    turned = Rotation(np.zeros(2), np.eye(2)[:1])
    vectors = np.array([[0, 0], [5, 5], [-4, 0]])
    cluster, distance = nearest(vectors, vectors[:, :1] * 1.0, np.abs(vectors[:, 1]) * 1.0, np.array([[3, 0], [-3, 0], [3, 0], [0, 3]]), turned)
    assert cluster.tolist() == [0, 0, 1] and distance.tolist() == [9, 29, 1]


def test_unusable_and_repeated_vectors(spark):
    good = [0.5] * 64
    rows = [
        (1, good), (1, good), (2, None), (3, []), (4, [0.5] * 63), (5, [None] + good[1:]), (6, [float("nan")] + good[1:]),
        (7, [float("-inf")] + good[1:]), (8, [3e38] + good[1:]), (None, [-0.0001] * 64),
    ]
    table = spark.createDataFrame([(*r, 9, "x") for r in rows], "vec_id long, embedding array<float>, cluster int, vector string")
    found = cluster_report(table).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 1, 1] and {r.inertia for r in found} == {0}
    nothing, centroids = cluster_vectors(table.where("vec_id = 2"))
    assert nothing.count() == 0 and len(centroids) == 0 and cluster_report(table.where("false")).count() == 0
