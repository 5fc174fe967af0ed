"""Where faults come from: slices with many bad rows, rules that the columns nearly keep, files that replace others, copied series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.jobs.common import DEDUP, KEY_MATCH, VIOLATION, deduplicated, panel, zones
from panelq.operators import supersession
from panelq.operators.failure_slices import failure_slices as slices_of
from panelq.operators.key_discovery import discover_keys
from panelq.operators.similar_series import similar_series

_SLICE = "PULocationID, borough, day, weekday, hour"
FAILURE_SLICES_SQL = f"""
WITH r AS (
  SELECT a.PULocationID, lower(trim(z.Borough)) AS borough, CAST(a.time_bucket AS DATE) AS day,
         CAST(isodow(a.time_bucket) AS INTEGER) AS weekday, CAST(hour(a.time_bucket) AS INTEGER) AS hour,
         b.n > 1 OR trip_count IS NULL OR is_holiday IS NULL OR a.time_bucket IS NULL OR {VIOLATION} AS bad
  FROM demand_enriched a
  JOIN (SELECT PULocationID, time_bucket, count(*) AS n FROM demand_enriched GROUP BY ALL) b ON {KEY_MATCH}
  LEFT JOIN zone_lookup z ON a.PULocationID = z.LocationID),
c AS (SELECT {_SLICE}, grouping({_SLICE}) AS free, count(*) AS "rows", count(*) FILTER (WHERE bad) AS bad_rows
      FROM r GROUP BY CUBE ({_SLICE})),
q AS (SELECT *, bad_rows / "rows" AS share FROM c
      WHERE free < 31 AND "rows" >= 100 AND bad_rows > 0
        AND bad_rows * (SELECT count(*) FROM r) >= 3 * "rows" * (SELECT count(*) FROM r WHERE bad)
        AND bit_count(free) = (PULocationID IS NULL)::INT + (borough IS NULL)::INT + (day IS NULL)::INT
                              + (weekday IS NULL)::INT + (hour IS NULL)::INT)
SELECT {_SLICE}, "rows", bad_rows, share FROM q a
WHERE NOT EXISTS (
  SELECT 1 FROM q b
  WHERE b.free <> a.free AND (b.free & a.free) = a.free
    AND (b.PULocationID IS NULL OR b.PULocationID = a.PULocationID) AND (b.borough IS NULL OR b.borough = a.borough)
    AND (b.day IS NULL OR b.day = a.day) AND (b.weekday IS NULL OR b.weekday = a.weekday)
    AND (b.hour IS NULL OR b.hour = a.hour))
"""


def failure_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest combinations of zone, borough, day, weekday and hour in which bad rows pile up."""
    return slices_of(panel(spark, tables_dir), zones(spark, tables_dir))


def discovered_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column sets that nearly identify a delivered row or nearly determine another column."""
    return discover_keys(panel(spark, tables_dir))


CATCH_ALL_ZONE = 264  # every feed reports its own row for it

FILE_SUPERSESSION_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT old_file, new_file
  FROM (SELECT source_file AS old_file, lead(source_file) OVER (
          PARTITION BY PULocationID, time_bucket
          ORDER BY ingested_at, source_file, trip_count NULLS FIRST, is_holiday NULLS FIRST, lag_1week NULLS FIRST) AS new_file
        FROM demand_enriched WHERE time_bucket IS NOT NULL AND PULocationID <> {CATCH_ALL_ZONE})
  WHERE old_file <> new_file),
p AS (SELECT old_file, new_file, 1 AS hops FROM e
      UNION
      SELECT p.old_file, e.new_file, p.hops + 1 FROM p JOIN e ON p.new_file = e.old_file WHERE p.hops < 12)
SELECT old_file, new_file, min(hops) AS hops FROM p WHERE old_file <> new_file GROUP BY ALL
"""


def file_supersession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landing files replace rows of which others, directly or through further files."""
    return supersession.file_supersession(panel(spark, tables_dir), (CATCH_ALL_ZONE,))


SIMILAR_ZONE_SERIES_SQL = f"""
WITH {DEDUP},
v AS (SELECT 'trip_count' AS column_name, PULocationID AS zone, time_bucket, trip_count::DOUBLE AS x FROM dedup
      UNION ALL SELECT 'lag_1week', PULocationID, time_bucket, lag_1week FROM dedup),
u AS (SELECT * FROM v WHERE time_bucket IS NOT NULL AND x IS NOT NULL AND NOT isnan(x)),
m AS (SELECT column_name, a.zone AS zone_a, b.zone AS zone_b, time_bucket, x,
             time_bucket - INTERVAL 15 MINUTE * row_number() OVER (
               PARTITION BY column_name, a.zone, b.zone,
                            epoch_us(time_bucket) % 900000000 ORDER BY time_bucket) AS stretch
      FROM u a JOIN u b USING (column_name, time_bucket, x) WHERE a.zone < b.zone)
SELECT column_name, zone_a, zone_b, min(time_bucket) AS start_time, max(time_bucket) AS end_time, count(*) AS buckets
FROM m GROUP BY column_name, zone_a, zone_b, stretch HAVING count(*) >= 96 AND min(x) < max(x)
"""


def similar_zone_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of a day or more in which two zones report identical counts or lags."""
    return similar_series(deduplicated(spark, tables_dir))
