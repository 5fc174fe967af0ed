"""Profiling jobs: table sizes, descriptive statistics, missing values, grid coverage, first and last rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.jobs.common import CUTOFF, LAG_MISSING, PERIOD, panel
from panelq.operators import profile

TABLE_PROFILE_SQL = f"""
WITH n AS (SELECT CAST(count(*) AS INTEGER) AS c FROM information_schema.columns
           WHERE table_name = 'demand_enriched'),
p AS (SELECT {PERIOD} AS period, time_bucket FROM demand_enriched)
SELECT 'all' AS scope, count(*) AS "rows", (SELECT c FROM n) AS columns,
       min(time_bucket) AS first_time, max(time_bucket) AS last_time FROM p
UNION ALL
SELECT 'historical', count(*) FILTER (WHERE period = 'historical'), (SELECT c FROM n),
       min(time_bucket) FILTER (WHERE period = 'historical'), max(time_bucket) FILTER (WHERE period = 'historical') FROM p
UNION ALL
SELECT 'new', count(*) FILTER (WHERE period = 'new'), (SELECT c FROM n),
       min(time_bucket) FILTER (WHERE period = 'new'), max(time_bucket) FILTER (WHERE period = 'new') FROM p
"""


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, column count and time range of the panel overall and per period."""
    return profile.table_profile(panel(spark, tables_dir))


_DESCRIBED = """
v AS (
  SELECT {period} AS period, 'PULocationID' AS column_name, CAST(PULocationID AS DOUBLE) AS x FROM demand_enriched
  UNION ALL SELECT {period}, 'trip_count', CAST(trip_count AS DOUBLE) FROM demand_enriched
  UNION ALL SELECT {period}, 'is_holiday', CAST(is_holiday AS DOUBLE) FROM demand_enriched
  UNION ALL SELECT {period}, 'lag_1week', CASE WHEN isnan(lag_1week) THEN NULL ELSE lag_1week END FROM demand_enriched),
grid AS (SELECT p.period, c.column_name FROM (VALUES ('historical'), ('new')) p(period),
         (VALUES ('PULocationID'), ('trip_count'), ('is_holiday'), ('lag_1week')) c(column_name))""".format(
    period=PERIOD
)

DESCRIBE_BY_PERIOD_SQL = f"""
WITH {_DESCRIBED},
s AS (SELECT period, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
             quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
             max(x) AS max
      FROM v WHERE period IS NOT NULL GROUP BY ALL)
SELECT g.period, g.column_name, coalesce(s.n, 0) AS n, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM grid g LEFT JOIN s USING (period, column_name)
"""


def describe_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of each numeric column per period."""
    return profile.describe_by_period(panel(spark, tables_dir))


def approx_describe_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As `describe_by_period`, with quartiles from fixed-memory summaries (rank error at most 1%)."""
    return profile.describe_by_period(panel(spark, tables_dir), approximate=True, accuracy=1_000)


def _null_row(column: str, missing: str) -> str:
    return f"""
SELECT '{column}' AS column_name,
       count(*) FILTER (WHERE period = 'historical' AND {missing}) AS hist_missing,
       round_even(100.0 * count(*) FILTER (WHERE period = 'historical' AND {missing})
                  / nullif(count(*) FILTER (WHERE period = 'historical'), 0), 3) AS hist_pct,
       count(*) FILTER (WHERE period = 'new' AND {missing}) AS new_missing,
       round_even(100.0 * count(*) FILTER (WHERE period = 'new' AND {missing})
                  / nullif(count(*) FILTER (WHERE period = 'new'), 0), 3) AS new_pct
FROM p"""


NULL_PROFILE_SQL = f"WITH p AS (SELECT *, {PERIOD} AS period FROM demand_enriched)" + " UNION ALL ".join(
    _null_row(c, m)
    for c, m in (
        ("PULocationID", "PULocationID IS NULL"),
        ("time_bucket", "time_bucket IS NULL"),
        ("trip_count", "trip_count IS NULL"),
        ("is_holiday", "is_holiday IS NULL"),
        ("lag_1week", LAG_MISSING),
        ("ingested_at", "ingested_at IS NULL"),
        ("source_file", "source_file IS NULL"),
    )
)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floats) per column and period, with their percentage."""
    return profile.null_profile(panel(spark, tables_dir))


GRID_COVERAGE_SQL = f"""
WITH n AS (SELECT * FROM demand_enriched WHERE time_bucket >= {CUTOFF}),
a AS (SELECT count(DISTINCT PULocationID) AS zones, count(DISTINCT time_bucket) AS buckets, count(*) AS actual,
             (SELECT count(*) FROM (SELECT DISTINCT PULocationID, time_bucket FROM n)) AS distinct_keys FROM n)
SELECT zones, buckets, zones * buckets AS expected, actual, distinct_keys,
       distinct_keys / nullif(zones * buckets, 0)::DOUBLE AS coverage
FROM a
"""


def grid_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-period rows against the full zone-by-bucket grid its zones and buckets span."""
    return profile.grid_coverage(panel(spark, tables_dir))


def approx_grid_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`grid_coverage` from HyperLogLog sketches: one scan, no shuffle of keys."""
    return profile.approx_grid_coverage(panel(spark, tables_dir))


def approx_zone_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's approximate median and 95th percentile trip count."""
    return profile.zone_quantiles(panel(spark, tables_dir), accuracy=1_000)


HEAD_TAIL_ROWS_SQL = f"""
WITH n AS (SELECT * FROM demand_enriched WHERE time_bucket >= {CUTOFF}),
h AS (SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY time_bucket, PULocationID, ingested_at, source_file)
                                   AS INTEGER) AS "rank", * FROM n),
t AS (SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY time_bucket DESC, PULocationID DESC, ingested_at DESC,
                                   source_file DESC) AS INTEGER) AS "rank", * FROM n)
SELECT * FROM h WHERE "rank" <= 5 UNION ALL SELECT * FROM t WHERE "rank" <= 5
"""


def head_tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first and last five new-period rows by time and zone."""
    return profile.head_tail_rows(panel(spark, tables_dir))
