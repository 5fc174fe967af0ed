"""Estimates of missing counts beat last week's count on hidden ones and never see what is hidden."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelq.jobs import modelling
from panelq.operators.duplicates import dedup_latest
from panelq.operators.missing_counts import estimate_missing_counts
from tests.test_streaming import SCHEMA, T0

EPOCH, QUARTER = dt.datetime(1970, 1, 1), dt.timedelta(minutes=15)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_beat_last_week(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    latest = dedup_latest(spark.read.parquet(f"{tables}/demand_enriched.parquet")).filter("time_bucket is not null").collect()
    on_grid = {(r.PULocationID, r.time_bucket): r.trip_count for r in latest if not (r.time_bucket - EPOCH) % QUARTER}
    filled = {key: count for key, count in on_grid.items() if count is not None and 0 <= count <= 5000}
    hidden = {key for key in filled if ((key[1] - EPOCH) // QUARTER + key[0]) % 20 == 0}
    open_cells = set()
    times = {}
    for zone, at in on_grid:
        times.setdefault(zone, []).append(at)
    for zone, own in times.items():
        at, last = min(own), max(own)
        while at <= last:
            if (zone, at) not in filled:
                open_cells.add((zone, at))
            at += QUARTER
    found = modelling.missing_count_estimates(spark, tables).collect()
    assert len(found) == len(hidden) + len(open_cells)
    assert {(r.PULocationID, r.time_bucket) for r in found if r.hidden} == hidden
    assert {(r.PULocationID, r.time_bucket) for r in found if not r.hidden} == open_cells
    errors = []
    for r in found:
        assert r.estimate >= 0 and r.actual == (filled[r.PULocationID, r.time_bucket] if r.hidden else None)
        earlier = filled.get((r.PULocationID, r.time_bucket - dt.timedelta(days=7)))
        if r.hidden and earlier is not None:
            errors.append(((r.estimate - r.actual) ** 2, (earlier - r.actual) ** 2))
    own, last_week = map(sum, zip(*errors))
    assert own < 0.8 * last_week


def test_hidden_counts_and_lags_are_not_used(spark):
    rows = [(z, T0 + i * QUARTER, (z + i) % 50, 0, float(i), T0, "a") for z in (1, 2, 3) for i in range(1500) if i % 17]
    panel = spark.createDataFrame([*rows, (4, T0, 7, 0, None, T0, "a"), (5, T0 + dt.timedelta(minutes=1), 7, 0, None, T0, "a")], SCHEMA)
    number = F.floor(F.unix_seconds(F.col("time_bucket").cast("timestamp")) / 900) + F.col("PULocationID")
    changed = panel.withColumn("lag_1week", F.lit(0.0)).withColumn("trip_count", F.when(number % 20 == 0, 4000).otherwise(F.col("trip_count")))
    one, other = (
        {(r.PULocationID, r.time_bucket): r.estimate for r in estimate_missing_counts(df).collect()} for df in (panel, changed)
    )
    assert one == pytest.approx(other) and len(one) > 300
    assert estimate_missing_counts(panel.limit(0)).count() == 0
