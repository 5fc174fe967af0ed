"""Neighbours found through learned partitions are nearly those of a full comparison, with exact scores and ties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from panelq.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, part int"


def exact(ids, x, query, k):
    scores = (x * x[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(40, size=3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[500:900] = x[500]  # one vector held by many rows
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(-1, None, 0), (-20, [0.0] * 16, 0), (-40, [float("nan")] * 16, 0), (-60, [None] + [1.0] * 15, 0), (-80, [1.0], 0)]
    found = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == set(range(0, 3000, 20))
    hits, ids, wide = 0, np.arange(3000), x.astype(np.float64)
    for query, got in by_query.items():
        want = exact(ids, wide, query, 20)
        assert len(got) == 20 and got == sorted(got, key=lambda g: (-g[1], g[0]))
        hits += len({g[0] for g in got} & {w[0] for w in want})
        for i, score in got:
            assert abs(score - wide[i] @ wide[query]) < 1e-9
    assert hits / (20 * len(by_query)) >= 0.9
    want = [i for i, _ in exact(ids, wide, 600, 20)]
    assert [i for i, _ in by_query[600]] == want and {500, 501, 502} < set(want)


def test_large_partitions_are_split_again(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    x = (centres[rng.integers(60, size=6000)] + 0.4 * rng.normal(size=(6000, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, part_rows=150, k=10).collect()
    got = {(r.query_id, r.vec_id) for r in found}
    want = {(q, i) for q in range(0, 6000, 20) for i, _ in exact(np.arange(6000), x.astype(np.float64), q, 10)}
    assert len(found) == len(got) == 3000
    assert len(got & want) / len(want) >= 0.9


def test_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (2, [2.0, 0.0], 1)], SCHEMA)
    rows = neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 2, 2.0), (2, 1, 1.0)]
    assert neighbours.nearest(few.limit(0), F.lit(True)).count() == 0
