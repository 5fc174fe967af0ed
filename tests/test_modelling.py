"""Forecasts match a walk through the trees row by row, and errors match their definitions."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import pytest
from pyspark.sql import functions as F

from panelq.jobs import keys, modelling
from panelq.operators.forecast import with_forecast
from panelq.operators.training import train_trees


def walk(tree, values):
    node = 0
    while node >= 0:
        x = values[tree.split_feature[node]]
        left = tree.default_left[node] if x is None else x <= tree.threshold[node]
        node = (tree.left_child if left else tree.right_child)[node]
    return tree.leaf_value[-node - 1]


def test_backtest_matches_walking_the_trees(spark, data_root):
    tables = f"{data_root}/odd"
    trees = spark.read.parquet(f"{tables}/forecast_trees.parquet").collect()
    groups = {}
    for r in keys.dedup_latest(spark, tables).collect():
        t, y, lag = r.time_bucket, r.trip_count, r.lag_1week
        if t is None or y is None or not 0 <= y <= 5000 or lag is None or math.isnan(lag):
            continue
        values = {"hour": t.hour, "dow": t.isoweekday(), "is_holiday": r.is_holiday, "lag_1week": lag}
        period = "historical" if str(t) < "2026-01-16" else "new"
        groups.setdefault((r.PULocationID, period), []).append((y, sum(walk(tree, values) for tree in trees), lag))
    found = modelling.forecast_backtest(spark, tables).collect()
    assert {(r.PULocationID, r.period) for r in found} == set(groups) and groups
    for r in found:
        rows = groups[r.PULocationID, r.period]
        errors = [abs(f - y) for y, f, _ in rows]
        want = (sum(errors) / len(rows), math.sqrt(sum(e * e for e in errors) / len(rows)), sum(abs(g - y) for y, _, g in rows) / len(rows))
        assert r.n == len(rows) and all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip((r.mae, r.rmse, r.naive_mae), want))


def test_forecast_covers_the_next_day(spark, data_root):
    rows = modelling.demand_forecast(spark, f"{data_root}/sf0.01").collect()
    assert rows and len({(r.PULocationID, r.time_bucket) for r in rows}) == len(rows)
    assert {str(r.time_bucket.date()) for r in rows} == {"2026-03-01"} and all(r.forecast is not None for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_model_beats_last_week(spark, data_root, scratch, folder):
    rows = modelling.train_demand_model(spark, f"{data_root}/{folder}", scratch).collect()
    errors = spark.read.parquet(f"{scratch}/errors").first()
    assert 0 < errors.rows <= len(rows) and errors.forecast <= errors.lag_1week
    base = {(r.PULocationID, r.time_bucket): r for r in spark.read.parquet(f"{scratch}/base").collect()}
    assert len(rows) == sum(str(at) >= "2026-01-16" for _, at in base)
    model = spark.read.parquet(f"{scratch}/model").collect()
    for r in rows[::97]:
        b = base[r.PULocationID, r.time_bucket]
        values = {"hour": b.time_bucket.hour, "dow": b.time_bucket.isoweekday(), "is_holiday": b.is_holiday, "lag_1week": b.lag_1week}
        assert r.actual == b.trip_count and math.isclose(r.forecast, sum(walk(tree, values) for tree in model), abs_tol=1e-9)


def test_trees_learn_what_decides_the_count(spark):
    # Made-up counts: 10 in the morning, 40 later, 90 where last week's count is missing.
    row = lambda i: (1, i % 24, [10, 40][i % 24 >= 12] if i % 5 else 90, 0, float(i % 7) if i % 5 else None)
    table = spark.createDataFrame([row(i) for i in range(4000)] + [(1, 3, None, 0, 1.0)], "PULocationID long, h int, trip_count long, is_holiday int, lag_1week double")
    table = table.withColumn("time_bucket", F.expr("timestamp_ntz '2026-01-05 00:00:00' + make_dt_interval(0, h)"))
    model = train_trees(table, trees=60).collect()
    forecast = lambda hour, lag: sum(walk(t, {"hour": hour, "dow": 1, "is_holiday": 0, "lag_1week": lag}) for t in model)
    assert abs(forecast(2, 3.0) - 10) < 0.1 and abs(forecast(20, 3.0) - 40) < 0.1 and abs(forecast(2, None) - 90) < 0.1
    assert train_trees(table.limit(0)).count() == 0


def test_forecast_is_looked_up_for_every_kind_of_value(spark):
    # Made-up counts that depend on every feature, so that the trees ask for all of them.
    past = spark.range(20_000).selectExpr(
        "timestamp_ntz '2026-01-05 00:00:00' + make_dt_interval(id % 7, id % 24) as time_bucket", "cast(id % 11 = 0 as int) as is_holiday",
        "if(id % 13 = 0, null, cast(id % 97 as double)) as lag_1week", "(id % 97) * (1 + id % 24) + 50 * (id % 7) + 90 * int(id % 11 = 0) as trip_count",
    )
    trees = train_trees(past, trees=60).orderBy("tree_id").collect()
    edges = sorted({t for tree in trees for f, t in zip(tree.split_feature, tree.threshold) if f == "lag_1week"})
    lags = [None, math.nan, math.inf, -math.inf, *edges, *(math.nextafter(t, math.inf) for t in edges)]
    table = spark.createDataFrame([(i, i % 30, [0, 1, None][i % 3], lag) for i, lag in enumerate(lags * 7)], "i int, h int, is_holiday int, lag_1week double")
    table = table.withColumn("time_bucket", F.expr("if(h < 29, timestamp_ntz '2026-01-05 00:00:00' + make_dt_interval(i % 7, h), null)"))
    found = with_forecast(table, trees)
    # One expression per tree outgrows what Spark compiles, so the plan must not hold the trees.
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 5_000
    for r in found.collect():
        t, lag = r.time_bucket, r.lag_1week
        values = {
            "hour": t and t.hour, "dow": t and t.isoweekday(), "is_holiday": r.is_holiday,
            "lag_1week": None if lag is None or math.isnan(lag) else lag,
        }
        assert r.forecast == reduce(add, (walk(tree, values) for tree in trees), 0.0)
    assert {r.forecast for r in with_forecast(table, []).collect()} == {0.0}
