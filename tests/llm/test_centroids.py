"""Clusters of vectors against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from cairn.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, _id string, distance double"


def _rows():
    rng = random.Random(4)
    middles = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)]) for i in range(400)]
    rows += [(i, rows[i % 3][1]) for i in range(400, 440)] + [rows[7], (500, [0.0] * 5), (501, [1e300, *[0.0] * 4])]
    bad = [(502, None), (503, []), (504, [1.0] * 4), (505, [1.0, None, 1.0, 1.0, 1.0]), (506, [math.nan] * 5),
           (507, [math.inf] * 5), (508, [1.0] * 6)]
    return rows, [(*r, "x", None, 1.0) for r in rows + bad]


def test_clusters_equal_plain_arithmetic(spark):
    kept, rows = _rows()
    whole = [(i, [max(-centroids.LARGEST, min(centroids.LARGEST, math.floor(1024 * x))) for x in v])
             for i, v in kept]
    middle = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:4]]

    def find(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle))

    for _ in range(3):
        groups = [[] for _ in middle]
        for _, v in whole:
            groups[find(v)[1]].append(v)
        middle = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, middle)]
    near = [(i, *find(v)) for i, v in whole]
    inertia = [sum(d for _, d, c in near if c == m) for m in range(len(middle))]
    want = [(i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
            for i, d, c in near]
    got = centroids.cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), k=4, rounds=3, dims=5)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_nearest_takes_the_first_of_equals():
    rng = np.random.default_rng(2)
    middles = rng.integers(-3, 4, (30, 3))
    vectors = rng.integers(-4, 5, (2000, 3))
    apart = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
    number, distance = centroids.nearest(vectors, middles)
    assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [0.5, 0.25], "x", None, 1.0)], SCHEMA)
    assert [tuple(r)[:5] for r in centroids.cluster(one, dims=2).collect()] == [(None, 0, 0, 0, 0)]
    assert centroids.cluster(one, dims=3).count() == 0
