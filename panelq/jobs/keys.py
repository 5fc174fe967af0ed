"""Natural-key jobs: repeated keys and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.jobs.common import DEDUP, KEY_MATCH, output_folder, panel
from panelq.operators import duplicates
from panelq.plans.checks import check_unique_key as unique_key_check
from panelq.sources.sinks import write_table

REPEATED = """
rep AS (SELECT PULocationID, time_bucket, count(*) AS n FROM demand_enriched GROUP BY ALL HAVING count(*) > 1)"""

CHECK_UNIQUE_KEY_SQL = f"""
WITH {REPEATED}
SELECT coalesce(sum(n), 0) = 0 AS passed, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       coalesce(list(DISTINCT PULocationID ORDER BY PULocationID), []::BIGINT[]) AS zones,
       min(time_bucket) AS period_start, max(time_bucket) AS period_end
FROM rep
"""


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No (zone, bucket) key repeats; else the rows involved, their zones and time range."""
    return unique_key_check(panel(spark, tables_dir))


DUPLICATE_ROWS_SQL = f"""
WITH {REPEATED}
SELECT a.*, b.n AS copies FROM demand_enriched a JOIN rep b ON {KEY_MATCH}
"""


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row whose key repeats, originals included, with the number of rows sharing its key."""
    return duplicates.duplicate_rows(panel(spark, tables_dir))


DUPLICATES_PER_ZONE_SQL = f"""
WITH {REPEATED}
SELECT PULocationID, CAST(sum(n) AS BIGINT) AS dup_rows, count(*) AS dup_keys,
       min(time_bucket) AS first_time, max(time_bucket) AS last_time
FROM rep GROUP BY PULocationID
"""


def duplicates_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone with a repeated key: rows involved, repeated keys and their time bounds."""
    return duplicates.duplicates_per_entity(panel(spark, tables_dir))


DUPLICATE_KEY_VERSIONS_SQL = f"""
WITH {REPEATED},
r AS (SELECT a.* FROM demand_enriched a JOIN rep b ON {KEY_MATCH}),
v AS (SELECT PULocationID, time_bucket, trip_count, is_holiday, lag_1week, count(*) AS n FROM r GROUP BY ALL),
k AS (SELECT PULocationID, time_bucket, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS versions,
             min(trip_count) AS min_count, max(trip_count) AS max_count FROM v GROUP BY ALL),
f AS (SELECT PULocationID, time_bucket, count(DISTINCT source_file) AS files FROM r GROUP BY ALL)
SELECT a.PULocationID, a.time_bucket, a."rows", a.versions, a.versions > 1 AS conflicting,
       a.min_count, a.max_count, b.files
FROM k a JOIN f b ON {KEY_MATCH}
"""


def duplicate_key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repeated key: whether its rows are harmless exact copies or disagree on values."""
    return duplicates.duplicate_key_versions(panel(spark, tables_dir))


DEDUP_LATEST_SQL = f"WITH {DEDUP} SELECT * FROM dedup"


def dedup_latest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reduce the panel to its most recently landed version per key, write it as a
    table, and return the written table."""
    out = output_folder(spark, "dedup_latest", output_dir)
    path = f"{out}/panel"
    write_table(duplicates.dedup_latest(panel(spark, tables_dir)), path)
    return spark.read.parquet(path)
