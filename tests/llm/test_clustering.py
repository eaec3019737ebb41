"""Clusters against recomputing every distance in each round.  All vectors are
made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from reelcat.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def made_vectors(length: int) -> list[tuple]:
    rng = random.Random(6)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(length)], "clash", None) for i in range(300)]
    rows += [(1000 + i, rows[7][1], None, None) for i in range(200)]  # one vector very often
    odd = [None, [], [1.0] * (length - 1), [math.nan] * length, [math.inf] + [0.0] * (length - 1), [None] + [1.0] * (length - 1)]
    return rows + [(2000 + i, v, None, None) for i, v in enumerate(odd)] + [rows[3], (None, rows[4][1], None, None), (3000, [3e38] * length, None, None)]


def plainly(vectors: list[tuple], clusters: int, rounds: int, length: int):
    kept = [(i, [max(-2**26, min(2**26, math.floor(1024 * float(np.float32(x))))) for x in v]) for i, v, *_ in vectors
            if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i or -1, *reversed(nearest(v))) for i, v in kept), centroids


def test_clusters_are_those_of_full_distances(spark):
    rows = made_vectors(6)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for rounds in (0, 1, 4):
        found, centroids = clustering.cluster_vectors(vectors, clusters=7, rounds=rounds, length=6)
        want, want_centroids = plainly(rows, 7, rounds, 6)
        assert centroids.tolist() == want_centroids
        assert sorted((r.vec_id or -1, r.cluster, r.distance) for r in found.collect()) == want


def test_rounds_stop_when_nothing_moves(spark):
    vectors = spark.createDataFrame([(i, [float(i // 3)] * 4, None, None) for i in range(6)], SCHEMA)
    short, long = (clustering.cluster_vectors(vectors, 2, rounds, length=4) for rounds in (10, 50))
    assert sorted(short[0].collect()) == sorted(long[0].collect()) and (short[1] == long[1]).all()


def test_fewer_vectors_than_clusters_and_none(spark):
    one = spark.createDataFrame([(5, [1.0] * 4, None, None)], SCHEMA)
    found, centroids = clustering.cluster_vectors(one, length=4)
    assert [tuple(r) for r in found.collect()] == [(5, 0, 0)] and len(centroids) == 1
    found, centroids = clustering.cluster_vectors(one.where("false"), length=4)
    assert found.count() == len(centroids) == 0
