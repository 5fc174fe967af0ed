"""Laws of the fault injectors, the inject-then-verify round trip, written documents read
back, approximate queries against exact ones, and plan properties."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from panelq.jobs import keys, profile, suite
from panelq.operators.duplicates import dedup_latest
from panelq.plans import checks
from panelq.sources.sinks import write_table

KEY = ["PULocationID", "time_bucket"]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_refuses_to_overwrite_its_own_input(spark, tables, scratch):
    path = f"{scratch}/a copy"
    write_table(spark.read.parquet(f"{tables}/demand_enriched.parquet"), path)
    spelled = {path, f"file:{path}", f"file://{path}/", os.path.relpath(path), f"{scratch}/x/../a copy", scratch}
    for target in spelled:
        with pytest.raises(ValueError):
            write_table(spark.read.parquet(path).filter("trip_count > 0"), target)
    assert spark.read.parquet(path).count() > 0
    write_table(spark.read.parquet(path).limit(1), f"{scratch}/a copy 2")


def test_dedup_laws(spark, tables):
    raw = spark.read.parquet(f"{tables}/demand_enriched.parquet")
    out = keys.dedup_latest(spark, tables)
    assert out.count() == raw.select(*KEY).distinct().count()
    assert out.groupBy(*KEY).count().filter("count > 1").count() == 0
    assert out.exceptAll(raw).count() == 0


def test_validation_report_read_back(spark, tables, scratch):
    results = suite.validate_panel(spark, tables, scratch).orderBy("position").collect()
    assert [r.name for r in results] == list(checks.DEFAULT_THRESHOLDS.check_names)
    report = json.loads(_read_text(f"{scratch}/report")[0])
    assert report["parquet"].endswith("demand_enriched.parquet")
    assert [c["name"] for c in report["checks"]] == [r.name for r in results]
    assert report["summary"]["total"] == 5
    assert report["summary"]["passed"] == sum(r.passed for r in results)


def test_findings_written(spark, tables, scratch):
    row = suite.investigate_panel(spark, tables, scratch).first()
    doc = json.loads(_read_text(f"{scratch}/findings")[0])
    assert doc["issues"]["duplicates"]["row_count"] == row.dup_row_count
    assert doc["issues"]["duplicates"]["natural_key"] == KEY
    assert doc["issues"]["out_of_range_trip_count"]["valid_range"] == [0, 5000]


def test_approximate_describe_within_rank_tolerance(spark, tables):
    exact = {(r.period, r.column_name): r for r in profile.describe_by_period(spark, tables).collect()}
    approx = {(r.period, r.column_name): r for r in profile.approx_describe_by_period(spark, tables).collect()}
    panel = spark.read.parquet(f"{tables}/demand_enriched.parquet")
    cutoff = F.lit("2026-01-16 00:00:00").cast("timestamp_ntz")
    for (period, column), e in exact.items():
        a = approx[(period, column)]
        assert (a.n, a.min, a.max) == (e.n, e.min, e.max)
        assert a.mean == pytest.approx(e.mean, rel=1e-9)
        rows = panel.filter(F.col("time_bucket") < cutoff if period == "historical" else F.col("time_bucket") >= cutoff)
        v = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
        for q, got in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            below = rows.filter(v < got).count()
            at_most = rows.filter(v <= got).count()
            target = q * (e.n - 1)
            assert below - 0.01 * e.n - 1 <= target <= at_most + 0.01 * e.n, (period, column, q)


def test_approximate_grid_coverage_within_five_percent(spark, tables):
    exact = profile.grid_coverage(spark, tables).first()
    approx = profile.approx_grid_coverage(spark, tables).first()
    assert approx.actual == exact.actual
    for c in ("zones", "buckets", "distinct_keys"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_zone_quantiles_are_zone_values_near_the_rank(spark, tables):
    panel = spark.read.parquet(f"{tables}/demand_enriched.parquet").filter(F.col("trip_count").isNotNull())
    for r in profile.approx_zone_quantiles(spark, tables).collect():
        zone = panel.filter(F.col("PULocationID") == r.PULocationID)
        assert zone.count() == r.n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            below = zone.filter(F.col("trip_count") < got).count()
            at_most = zone.filter(F.col("trip_count") <= got).count()
            assert at_most > below
            assert below - 0.01 * r.n - 1 <= q * (r.n - 1) <= at_most + 0.01 * r.n


def test_same_answer_after_repartition(spark, tables):
    raw = spark.read.parquet(f"{tables}/demand_enriched.parquet")
    a = checks.check_unique_key(raw).collect()
    b = checks.check_unique_key(raw.repartition(13, "trip_count")).collect()
    assert a == b
    c = dedup_latest(raw).exceptAll(dedup_latest(raw.repartition(5))).count()
    assert c == 0


def test_no_python_evaluation_in_plans(spark, tables):
    raw = spark.read.parquet(f"{tables}/demand_enriched.parquet")
    for df in (dedup_latest(raw), checks.check_correlation_drift(raw), checks.check_stuck_flag(raw)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def _read_text(folder: str) -> list[str]:
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                lines += [line for line in fh.read().splitlines() if line.strip()]
    return lines
