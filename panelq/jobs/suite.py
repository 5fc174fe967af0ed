"""The check suite as jobs: the column contract, the five-check validation with its report
and verdict, and the investigation's findings record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.jobs.common import DAILY, STUCK_RUNS, VIOLATION, ZONE_CORR, contract_table, output_folder, panel
from panelq.jobs.correlation import CHECK_CORRELATION_DRIFT_SQL
from panelq.jobs.flags import CHECK_STUCK_FLAG_SQL
from panelq.jobs.keys import CHECK_UNIQUE_KEY_SQL
from panelq.jobs.values import CHECK_VALUE_RANGE_SQL
from panelq.plans import checks, investigate, summaries
from panelq.sources.tables import PANEL, table_path

# Spark and DuckDB both read the Parquet types: BIGINT, INTEGER, DOUBLE, TIMESTAMP (zoneless) ...
CHECK_CONTRACT_SQL = """
WITH c AS (SELECT column_name, dtype_family, position FROM panel_contract),
s AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'demand_enriched'),
j AS (SELECT c.*, s.data_type,
             CASE c.dtype_family
               WHEN 'int' THEN s.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
               WHEN 'float' THEN s.data_type IN ('FLOAT', 'DOUBLE')
               WHEN 'datetime' THEN s.data_type IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE')
               ELSE false END AS ok
      FROM c LEFT JOIN s USING (column_name)),
m AS (SELECT coalesce(list(column_name ORDER BY position) FILTER (WHERE data_type IS NULL), []::VARCHAR[]) AS missing,
             coalesce(list(column_name ORDER BY position) FILTER (WHERE data_type IS NOT NULL AND NOT ok),
                      []::VARCHAR[]) AS bad FROM j)
SELECT len(missing) = 0 AND len(bad) = 0 AS passed, missing,
       CASE WHEN len(missing) = 0 THEN bad ELSE []::VARCHAR[] END AS bad_types
FROM m
"""


def _contract(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    return checks.read_contract(spark, contract_table(spark, tables_dir))


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every required column of the contract is present with a type of its family (schema only)."""
    return checks.check_contract(panel(spark, tables_dir), _contract(spark, tables_dir))


def validate_panel(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the five checks in order on the delivered panel, write the JSON report
    (source path, summary, verdict, checks) and return one row per check.

    The verdict rejects the panel on any failed error and, if `strict`, on any failed warning."""
    source = table_path(tables_dir, PANEL)
    results = summaries.run_checks_in_one_scan(spark.read.parquet(source), _contract(spark, tables_dir))
    out = output_folder(spark, "validate_panel", output_dir)
    checks.write_quality_report(results, source, f"{out}/report", strict=strict)
    return results


QUALITY_GATE_SQL = f"""
WITH r AS (
  SELECT 'error' AS severity, (SELECT passed FROM ({CHECK_CONTRACT_SQL})) AS passed
  UNION ALL SELECT 'error', (SELECT passed FROM ({CHECK_UNIQUE_KEY_SQL}))
  UNION ALL SELECT 'error', (SELECT passed FROM ({CHECK_VALUE_RANGE_SQL}))
  UNION ALL SELECT 'error', (SELECT passed FROM ({CHECK_STUCK_FLAG_SQL}))
  UNION ALL SELECT 'warning', (SELECT passed FROM ({CHECK_CORRELATION_DRIFT_SQL})))
SELECT count(*) AS total, count(*) FILTER (WHERE passed) AS passed,
       count(*) FILTER (WHERE NOT passed AND severity = 'error') AS errors,
       count(*) FILTER (WHERE NOT passed AND severity = 'warning') AS warnings,
       count(*) FILTER (WHERE NOT passed AND severity = 'error') = 0 AS accepted,
       count(*) FILTER (WHERE NOT passed) = 0 AS accepted_strict
FROM r
"""


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five check results summarised, with the normal and strict verdicts."""
    source = table_path(tables_dir, PANEL)
    results = summaries.run_checks_in_one_scan(spark.read.parquet(source), _contract(spark, tables_dir))
    return checks.quality_gate(results)


INVESTIGATE_PANEL_SQL = f"""
WITH {DAILY}, {STUCK_RUNS}, {ZONE_CORR},
rep AS (SELECT PULocationID, time_bucket, count(*) AS n FROM demand_enriched GROUP BY ALL HAVING count(*) > 1),
v AS (SELECT trip_count FROM demand_enriched WHERE {VIOLATION})
SELECT (SELECT CAST(min(time_bucket) AS DATE) FROM demand_enriched) AS baseline_start,
       DATE '2026-01-15' AS baseline_end, DATE '2026-01-16' AS new_start,
       (SELECT CAST(max(time_bucket) AS DATE) FROM demand_enriched) AS new_end,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM rep) AS dup_row_count,
       (SELECT coalesce(list(DISTINCT PULocationID ORDER BY PULocationID), []::BIGINT[]) FROM rep) AS dup_zones,
       (SELECT min(time_bucket) FROM rep) AS dup_start, (SELECT max(time_bucket) FROM rep) AS dup_end,
       (SELECT count(*) FROM v) AS oor_row_count,
       (SELECT coalesce(list(DISTINCT trip_count ORDER BY trip_count), []::BIGINT[]) FROM v) AS oor_values,
       (SELECT start FROM best) AS stuck_start, (SELECT "end" FROM best) AS stuck_end,
       (SELECT count(*) FROM demand_enriched WHERE is_holiday = 1
          AND time_bucket >= (SELECT CAST(start AS TIMESTAMP) FROM best)
          AND time_bucket < (SELECT CAST("end" + 1 AS TIMESTAMP) FROM best)) AS stuck_rows,
       (SELECT coalesce(list(PULocationID ORDER BY corr, PULocationID), []::BIGINT[]) FROM zone_corr
          WHERE period = 'historical' AND corr IS NOT NULL AND corr < 0.2) AS low_corr_zones
"""


def investigate_panel(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The investigation's findings record as one row; also written as a JSON document."""
    findings = investigate.investigate_from_summaries(spark, summaries.panel_summaries(panel(spark, tables_dir)))
    out = output_folder(spark, "investigate_panel", output_dir)
    investigate.write_findings(findings, f"{out}/findings")
    return findings
