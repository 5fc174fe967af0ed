"""Row-selection jobs: periods, windows, complete rows, one zone's series, violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.jobs.common import LAG_MISSING, PERIOD, VIOLATION, WINDOW, panel, plan_by_id
from panelq.operators import selection
from panelq.spec import DEFAULT_THRESHOLDS

PERIOD_SPLIT_SQL = f"SELECT *, {PERIOD} AS period FROM demand_enriched"


def period_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with its period: historical before the cutoff, new at or after it."""
    return selection.period_split(panel(spark, tables_dir))


TIME_WINDOW_ROWS_SQL = f"SELECT * FROM demand_enriched WHERE time_bucket BETWEEN {WINDOW}"


def time_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inside the closed inspection window of the stuck-flag fault."""
    th = DEFAULT_THRESHOLDS
    return selection.time_window(panel(spark, tables_dir), th.window_start, th.window_end)


TRAILING_WINDOW_ROWS_SQL = """
SELECT d.* FROM demand_enriched d, (SELECT zones, days FROM fault_plans WHERE plan_id = 1) p
WHERE list_contains(p.zones, d.PULocationID)
  AND d.time_bucket >= (SELECT max(time_bucket) FROM demand_enriched) - p.days * INTERVAL 1 DAY
"""


def trailing_window_rows(spark: SparkSession, tables_dir: str, plan_id: int = 1) -> DataFrame:
    """Rows of the duplicate plan's zones in its trailing days before the table's latest time."""
    plan = plan_by_id(spark, tables_dir, plan_id)
    return selection.trailing_window(panel(spark, tables_dir), plan.zones, plan.days or 0)


COMPLETE_FEATURE_ROWS_SQL = f"SELECT * FROM demand_enriched WHERE trip_count IS NOT NULL AND NOT {LAG_MISSING}"


def complete_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with both a trip count and a usable week-ago lag."""
    return selection.complete_feature_rows(panel(spark, tables_dir))


ZONE_SERIES_SQL = """
SELECT time_bucket, trip_count, lag_1week FROM demand_enriched
WHERE PULocationID = (SELECT source_zone FROM fault_plans WHERE plan_id = 4)
"""


def zone_series(spark: SparkSession, tables_dir: str, zone: int | None = None, plan_id: int = 4) -> DataFrame:
    """One zone's trip-count series (default: the contamination plan's source zone)."""
    if zone is None:
        zone = plan_by_id(spark, tables_dir, plan_id).source_zone
    return selection.entity_series(panel(spark, tables_dir), int(zone))


RANGE_VIOLATIONS_SQL = f"SELECT * FROM demand_enriched WHERE {VIOLATION}"


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose trip count is outside 0..5000."""
    return selection.range_violations(panel(spark, tables_dir))

