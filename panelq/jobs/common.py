"""Shared inputs of the jobs and SQL fragments of the statements that state their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.operators.duplicates import dedup_latest
from panelq.plans.inject import FaultPlan, read_fault_plans
from panelq.session import run_folder
from panelq.sources.tables import CONTRACT, PANEL, PLANS, ZONES, read_table


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PANEL)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ZONES)


def plans_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PLANS)


def contract_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CONTRACT)


def fault_plans(spark: SparkSession, tables_dir: str) -> list[FaultPlan]:
    return read_fault_plans(plans_table(spark, tables_dir))


def plan_by_id(spark: SparkSession, tables_dir: str, plan_id: int) -> FaultPlan:
    for plan in fault_plans(spark, tables_dir):
        if plan.plan_id == plan_id:
            return plan
    raise KeyError(f"no fault plan {plan_id}")


def deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered panel reduced to its latest version per key."""
    return dedup_latest(panel(spark, tables_dir))


def output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else run_folder(spark, job)


# SQL fragments (DuckDB) shared by the statements of expected results.
CUTOFF = "TIMESTAMP '2026-01-16 00:00:00'"
WINDOW = "TIMESTAMP '2026-01-07 00:00:00' AND TIMESTAMP '2026-01-21 23:45:00'"
VIOLATION = "(trip_count IS NOT NULL AND (trip_count < 0 OR trip_count > 5000))"
LAG_MISSING = "(lag_1week IS NULL OR isnan(lag_1week))"
PERIOD = f"CASE WHEN time_bucket < {CUTOFF} THEN 'historical' WHEN time_bucket >= {CUTOFF} THEN 'new' END"
KEY_MATCH = "a.PULocationID IS NOT DISTINCT FROM b.PULocationID AND a.time_bucket IS NOT DISTINCT FROM b.time_bucket"
DEDUP = """
dedup AS (
  SELECT PULocationID, time_bucket, trip_count, is_holiday, lag_1week, ingested_at, source_file FROM (
    SELECT *, row_number() OVER (
      PARTITION BY PULocationID, time_bucket
      ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, trip_count DESC NULLS LAST,
               is_holiday DESC NULLS LAST, lag_1week DESC NULLS LAST) AS rn
    FROM demand_enriched)
  WHERE rn = 1)"""
ZONE_CORR = f"""
zone_corr AS (
  SELECT PULocationID, period, count(*) AS pairs,
         CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS corr
  FROM (SELECT PULocationID, {PERIOD} AS period, trip_count::DOUBLE AS y, lag_1week AS x
        FROM demand_enriched
        WHERE trip_count IS NOT NULL AND NOT {LAG_MISSING} AND time_bucket IS NOT NULL)
  GROUP BY PULocationID, period)"""
CORR_SHIFT = """
corr_shift AS (
  SELECT PULocationID, historical, new, historical - new AS "drop",
         new < 0.5 AND historical - new >= 0.3 AS broken
  FROM (SELECT PULocationID,
               max(corr) FILTER (WHERE period = 'historical') AS historical,
               max(corr) FILTER (WHERE period = 'new') AS new
        FROM zone_corr GROUP BY PULocationID)
  WHERE historical IS NOT NULL AND new IS NOT NULL)"""
DAILY = """
daily AS (
  SELECT CAST(time_bucket AS DATE) AS day, count(*) AS n, sum(is_holiday) AS s, count(is_holiday) AS c,
         count(*) FILTER (WHERE is_holiday = 1) AS flagged
  FROM demand_enriched GROUP BY 1)"""
STUCK_RUNS = """
stuck AS (SELECT day, n FROM daily WHERE day IS NOT NULL AND c > 0 AND s = c),
runs AS (
  SELECT min(day) AS start, max(day) AS "end", CAST(count(*) AS INTEGER) AS n_days
  FROM (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM stuck)
  GROUP BY grp),
best AS (SELECT * FROM runs ORDER BY n_days DESC, start LIMIT 1)"""
