"""Clusters equal those of a plain computation with whole numbers, also for odd vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from panelq.llm import centroids, queries

# `cluster`, `point` and `digest` clash with names that the operator uses on the way.
SCHEMA = "vec_id long, embedding array<double>, cluster string, point int, digest string"


def plain(rows, k, rounds, width):
    """Clusters of (id, vector) rows by full comparison."""
    rows = [(i, v) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    points = [(i, [math.floor(1024 * max(-131072.0, min(131072.0, x))) for x in v]) for i, v in rows]
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), p) for i, p in points if i is not None)
    middle = [p for _, p in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    place = lambda p: min((apart(p, c), number) for number, c in enumerate(middle))
    for _ in range(rounds):
        members = {}
        for _, p in points:
            members.setdefault(place(p)[1], []).append(p)
        for number, own in members.items():
            middle[number] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [(i, *reversed(place(p))) for i, p in points]
    total = {}
    for _, number, distance in found:
        total[number] = total.get(number, 0) + distance
    return sorted(((i, n, d, total[n], sum(total.values()), middle[n]) for i, n, d in found), key=str)


def as_table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, "y") for i, v in rows], SCHEMA)


def test_clusters_match_a_full_comparison(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 5)) + rng.integers(4, size=(300, 1)) * 3
    x[100:200] = x[100]  # a third of the rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1])]  # repeated and missing ids
    rows += [(-1, None), (-2, []), (-3, [1.0] * 4), (-4, [float("nan")] + [1.0] * 4), (-5, [None] + [1.0] * 4)]
    rows += [(-6, [float("inf")] + [1.0] * 4), (-7, [1e300] * 5), (-8, [0.0] * 5)]
    got = centroids.cluster(as_table(spark, rows), k=6, rounds=4, width=5, pivots=3)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, 6, 4, 5)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(4, [0.5, 1.0])], [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [2.0, -1.0])]])
def test_few_vectors(spark, rows):
    got = centroids.cluster(as_table(spark, rows), width=2)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, 8, 10, 2)


def test_ties_go_to_the_first_centroid():
    pair = centroids.Centroids(np.array([[4, 0], [0, 0], [4, 0]]), np.array([[9, 9]]))
    points = np.array([[2, 0], [4, 0], [0, 1]])
    nearest, squared = centroids.assign(points, centroids.distances_to(points, pair.pivots), pair)
    assert nearest.tolist() == [0, 0, 1] and squared.tolist() == [4, 0, 1]


def test_columns_of_the_query(spark, data_root):
    tables = f"{data_root}/sf0.001"
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    want = [(*row[:-1], digest(row[-1])) for row in plain(vectors, 8, 10, 64)]
    assert sorted(map(tuple, queries.embedding_clusters(spark, tables).collect()), key=str) == want
