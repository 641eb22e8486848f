import hashlib
import math
import random

import numpy as np
import pytest

from layerflow.llm.centroids import bisectors, cluster, nearest


def plain_clusters(rows, k, rounds, dimensions):
    """Every distance to every centroid, one by one."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    ordered = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1]))
    centroids = [v for _, v in ordered[:k]]

    def assigned():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        places = assigned()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, places, strict=True) if c == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    places = assigned()
    inertia = {n: sum(d for d, c in places if c == n) for n in range(k)}
    for (i, _), (distance, n) in zip(kept, places, strict=True):
        yield i, n, distance, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()


@pytest.mark.parametrize("size", [0, 3, 300])
def test_equals_plain_distances(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.choice([-1.0, -0.51, 0.0, 0.25, 0.499]) for _ in range(4)]) for i in range(size)]
    rows += rows[:20]
    if size > 100:
        rows += [(None, [0.1] * 4), (7, None), (8, []), (9, [0.1] * 5), (10, [0.1, None, 0.1, 0.1]), (11, [float("nan")] * 4), (12, [float("inf"), 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*row, 5, "x") for row in rows], "vec_id long, embedding array<double>, cluster int, vector string").repartition(3)
    found = cluster(vectors, k=8, dimensions=4).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_clusters(rows, 8, 3, 4)))


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[4, 0], [0, 4], [0, -4], [4, 0]])
    winner, distance = nearest(np.array([[0, 0], [0, -1], [4, 0]]), centroids)
    assert winner.tolist() == [0, 2, 0] and distance.tolist() == [16, 9, 0]
    normals, thresholds = bisectors(centroids)
    assert (normals[0, 3] == 0).all() and thresholds[0, 3] == 0


def test_huge_components_keep_their_rows(spark):
    vectors = spark.createDataFrame([(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.0] * 64), (4, [1e300] * 64)], "vec_id long, embedding array<double>")
    assert cluster(vectors, k=1).count() == 4
