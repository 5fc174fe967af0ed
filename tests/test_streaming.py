"""Streaming jobs on hand-made landing files: two arrivals with a restart between them,
an older version landing after a newer one, and a repeated batch."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from panelq.operators.duplicates import dedup_latest
from panelq.streaming import tables
from panelq.streaming.tables import replace_partitions

SCHEMA = (
    "PULocationID bigint, time_bucket timestamp_ntz, trip_count bigint, is_holiday int, lag_1week double, "
    "ingested_at timestamp_ntz, source_file string"
)
T0 = dt.datetime(2026, 1, 20)


def _rows():
    first, second = [], []
    for z in (1, 2):
        for i in range(8):
            t = T0 + dt.timedelta(minutes=15 * i)
            first.append((z, t, i, 0, float(i), t + dt.timedelta(minutes=20), "a"))
    # A correction landed in the first arrival; the original (older) version arrives later.
    first.append((1, T0, 99, 0, 0.0, T0 + dt.timedelta(days=2), "c"))
    second.append((1, T0, 7, 0, 0.0, T0 + dt.timedelta(days=1), "b"))
    # A late out-of-range row, a repeat of a key days later, and a row with no time.
    second.append((2, T0, 70000, 0, 0.0, T0 + dt.timedelta(days=5), "d"))
    second.append((3, None, 1, None, None, T0, "e"))
    return first, second


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_partition_replace_is_idempotent_and_skips_empty_batches(spark, scratch):
    target, staging = f"{scratch}/t", f"{scratch}/s"

    def keep_max(rows):
        return rows.groupBy("k", "_day").agg(F.max("v").alias("v"))

    empty = spark.createDataFrame([], "k int, _day date, v int")
    batch = spark.createDataFrame([(1, dt.date(2026, 1, 1), 5), (2, None, 6)], "k int, _day date, v int")
    replace_partitions(empty, target, "_day", 0, staging, keep_max)
    replace_partitions(batch, target, "_day", 1, staging, keep_max)
    replace_partitions(batch, target, "_day", 2, staging, keep_max)
    replace_partitions(empty, target, "_day", 3, staging, keep_max)
    assert sorted((r.k, r.v) for r in spark.read.parquet(target).collect()) == [(1, 5), (2, 6)]


def test_no_row_is_lost_by_a_stop_while_staged_files_are_removed(spark, scratch, monkeypatch):
    target, staging = f"{scratch}/t", f"{scratch}/s"
    day = dt.date(2026, 1, 1)
    keep_all = lambda rows: rows.distinct().repartition(4, "v")
    batches = [spark.createDataFrame([(v, day) for v in some], "v int, _day date") for some in (range(60), range(50, 120))]
    replace_partitions(batches[0], target, "_day", 0, staging, keep_all)
    remove, adaptive = tables.delete, spark.conf.get("spark.sql.adaptive.enabled")

    def stops_halfway(session, path):
        if path.endswith("batch=1"):
            staged = sorted(glob.glob(f"{path}/**/*.parquet", recursive=True))
            assert len(staged) > 1
            os.remove(staged[0])
            raise KeyboardInterrupt
        remove(session, path)

    monkeypatch.setattr(tables, "delete", stops_halfway)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps several staged files
    try:
        with pytest.raises(KeyboardInterrupt):
            replace_partitions(batches[1], target, "_day", 1, staging, keep_all)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    monkeypatch.undo()
    replace_partitions(batches[1], target, "_day", 1, staging, keep_all)
    assert sorted(r.v for r in spark.read.parquet(target).collect()) == list(range(120))


def test_only_replaced_partitions_are_copied_and_restored_after_a_stop(spark, scratch, monkeypatch):
    target, staging = f"{scratch}/t", f"{scratch}/s"
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    keep_max = lambda rows: rows.groupBy("k", "_day").agg(F.max("v").alias("v"))
    first = spark.createDataFrame([(1, days[0], 5), (2, days[1], 6), (3, None, None), (3, None, 1)], "k int, _day date, v int")
    second = spark.createDataFrame([(2, days[1], 7), (4, days[1], None), (3, None, 0), (5, days[2], 8)], "k int, _day date, v int")
    monkeypatch.setattr(tables, "delete", lambda session, path: None)
    replace_partitions(first, target, "_day", 0, staging, keep_max)
    assert not os.path.exists(f"{staging}/batch=0")
    replace_partitions(second, target, "_day", 1, staging, keep_max)
    copied = spark.read.parquet(f"{staging}/batch=1").select("k", "_day", "v")
    assert sorted(map(tuple, copied.collect())) == [(2, days[1], 6), (3, None, 1)]
    # As if the run had stopped after a replaced partition was deleted, before the new one was in its place.
    os.rename(f"{target}/_day=2026-01-02", f"{scratch}/gone")
    replace_partitions(second, target, "_day", 1, staging, keep_max)
    assert sorted((r.k, r.v) for r in spark.read.parquet(target).collect() if r.k != 4) == [(1, 5), (2, 7), (3, 1), (5, 8)]
    assert spark.read.parquet(target).filter("k = 4 and v is null").count() == 1


def test_a_first_merge_that_stopped_before_any_file_was_in_place_runs_again(spark, scratch):
    os.makedirs(f"{scratch}/t/.spark-staging-1")
    batch = spark.createDataFrame([(1, dt.date(2026, 1, 1))], "k int, _day date")
    replace_partitions(batch, f"{scratch}/t", "_day", 0, f"{scratch}/s", lambda rows: rows.distinct())
    assert [r.k for r in spark.read.parquet(f"{scratch}/t").collect()] == [1]


def test_rows_move_to_their_key_before_they_are_sorted(spark):
    plan = dedup_latest(spark.createDataFrame(_rows()[0], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("SortAggregate")
