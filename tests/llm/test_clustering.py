"""Clusters against plain k-means on small rows."""

import math
import random
from hashlib import sha256

from strata.llm import clustering

COLUMNS = "vec_id long, embedding array<float>, cluster int, distance string"


def plain(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in named[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    within = [sum(d for _, j, d in found if j == c) for c in range(len(centroids))]
    return [(i, j, d, within[j], sum(within), sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, j, d in found]


def key(row):
    return tuple(str(v) for v in row)


def test_clusters_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_VECTORS", 50)
    rng = random.Random(4)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    # Multiples of 1/64 are floats without rounding, and few values make ties likely.
    rows = [(i, [round(64 * rng.gauss(m, 0.3)) / 64 for m in rng.choice(middles)]) for i in range(600)]
    rows += [(700 + i, [float(rng.randint(0, 1))] * 64) for i in range(40)] + [(800 + i, [0.5] * 64) for i in range(200)]
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 63 + [None]), (904, [1.0] * 63 + [math.nan]), (905, [math.inf] * 64),
             (None, [0.25] * 64), (3, rows[3][1]), (906, [4000.0] * 64)]
    embeddings = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)
    found = clustering.cluster(embeddings, clusters=16, rounds=3)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain(rows, 16, 3), key=key)
    few = clustering.cluster(embeddings.where("vec_id < 3"))
    assert sorted(map(tuple, few.collect()), key=key) == sorted(plain(rows[:3], 16, 3), key=key)
    assert clustering.cluster(embeddings.where("false")).collect() == []


def test_vectors_that_cannot_have_changed_are_not_looked_at():
    import numpy as np
    vectors = np.array([[0, 0], [1, 0], [100, 0], [52, 0]])
    heaps = [[], [], [(-np.inf, i) for i in range(4)]]
    clustering.settle(vectors, heaps, np.array([[0, 0], [100, 0]]), [0.0] * 3)
    before = [dict((i, gap) for gap, i in heap) for heap in heaps]
    change = clustering.settle(vectors, heaps, np.array([[5, 0], [106, 0]]), [11.0, 11.0, 0.0])
    after = [dict((i, gap) for gap, i in heap) for heap in heaps]
    assert 3 in before[1] and 3 in after[0] and change.tolist() == [[52, 0, 1], [-52, 0, -1]]
    assert {i: g for i, g in after[0].items() if i != 3} == before[0] and after[1] == {2: before[1][2]}
