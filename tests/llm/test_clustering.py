"""Clustering against a plain version that computes every distance."""

import hashlib
import random

import numpy as np

from pulcro.llm.clustering import cluster_vectors


def _plain(rows, clusters, rounds, components):
    def usable(v):
        return v is not None and len(v) == components and None not in v and np.isfinite(v).all()

    whole = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in rows if usable(v)}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in first]

    def nearest(v):
        far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        member = {i: nearest(v)[0] for i, v in whole.items()}
        for c in range(len(centroids)):
            own = [whole[i] for i in whole if member[i] == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: nearest(v) for i, v in whole.items()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = [sum(d for c, d in found.values() if c == k) for k in range(len(centroids))]
    return {i: (c, d, total[c], sum(total), digest[c]) for i, (c, d) in found.items()}


def _compare(spark, rows, clusters=5, rounds=3, components=6):
    table = spark.createDataFrame([(v, i, 3) for i, v in rows], "embedding array<float>, vec_id long, cluster int")
    found = cluster_vectors(table.repartition(4), clusters, rounds, components).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _plain(rows, clusters, rounds, components)
    assert len(found) == len({r[0] for r in found})


def test_same_as_all_distances(spark):
    rng = random.Random(4)
    rows = [(i * 7, [rng.gauss(i % 4, 0.6) for _ in range(6)]) for i in range(300)]
    odd = [(1, None), (2, []), (3, [1.0] * 5), (4, [None] * 6), (5, [float("nan")] * 6), (6, [float("inf")] * 6),
           (8, [0.0] * 6), (9, [0.0] * 6)]
    _compare(spark, rows + odd)
    _compare(spark, rows, rounds=12)  # hardly anything moves in the last rounds
    _compare(spark, [(i, [1.0] * 6) for i in range(40)])  # ties, and clusters that stay empty


def test_few_vectors_and_none(spark):
    _compare(spark, [(1, [0.5] * 6), (2, [-1.5] * 6)])
    _compare(spark, [(1, None)])
    _compare(spark, [])
