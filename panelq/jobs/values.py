"""Value-range jobs: the range check and out-of-range summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.jobs.common import CUTOFF, VIOLATION, panel
from panelq.operators import ranges
from panelq.plans.checks import check_value_range as value_range_check

CHECK_VALUE_RANGE_SQL = f"""
WITH v AS (SELECT trip_count FROM demand_enriched WHERE {VIOLATION}),
d AS (SELECT DISTINCT trip_count FROM v ORDER BY trip_count LIMIT 20)
SELECT (SELECT count(*) FROM v) = 0 AS passed, (SELECT count(*) FROM v) AS row_count,
       (SELECT min(trip_count) FROM v) AS min_observed, (SELECT max(trip_count) FROM v) AS max_observed,
       (SELECT coalesce(list(trip_count ORDER BY trip_count), []::BIGINT[]) FROM d) AS bad_values
"""


def check_value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip count in 0..5000; else violations, extremes and the 20 smallest bad values."""
    return value_range_check(panel(spark, tables_dir))


VIOLATION_VALUE_COUNTS_SQL = f"""
SELECT trip_count, count(*) AS n FROM demand_enriched WHERE {VIOLATION} GROUP BY trip_count
"""


def violation_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each out-of-range trip count occurs."""
    return ranges.violation_value_counts(panel(spark, tables_dir))


VIOLATION_SUMMARY_SQL = f"""
WITH v AS (SELECT * FROM demand_enriched WHERE {VIOLATION})
SELECT (SELECT count(*) FROM v) AS bad_rows,
       (SELECT min(time_bucket) FROM v) AS first_time, (SELECT max(time_bucket) FROM v) AS last_time,
       (SELECT count(DISTINCT PULocationID) FROM v) AS zones,
       (SELECT coalesce(list(DISTINCT trip_count ORDER BY trip_count), []::BIGINT[]) FROM v) AS bad_values,
       (SELECT min(trip_count) FROM demand_enriched) AS min_all,
       (SELECT max(trip_count) FROM demand_enriched) AS max_all
"""


def violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range rows: count, time span, zones, all distinct values, and all rows' extremes."""
    return ranges.violation_summary(panel(spark, tables_dir))


NEW_PERIOD_VIOLATION_SIDES_SQL = f"""
SELECT count(*) FILTER (WHERE trip_count < 0) AS below, count(*) FILTER (WHERE trip_count > 5000) AS above,
       count(*) FILTER (WHERE trip_count < 0 OR trip_count > 5000) AS total,
       min(trip_count) AS min_new, max(trip_count) AS max_new
FROM demand_enriched WHERE time_bucket >= {CUTOFF} AND trip_count IS NOT NULL
"""


def new_period_violation_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-period trip counts below and above the range, and the new period's extremes."""
    return ranges.new_period_violation_sides(panel(spark, tables_dir))
