"""Lag-correlation jobs: per-zone correlations, their medians, shifts, extremes and the drift check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.jobs.common import CORR_SHIFT, ZONE_CORR, panel
from panelq.operators import correlation
from panelq.plans.checks import check_correlation_drift as drift_check

ZONE_CORRELATION_SQL = f"WITH {ZONE_CORR} SELECT * FROM zone_corr"


def zone_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of week-ago lag and trip count per zone and period."""
    return correlation.entity_correlation(panel(spark, tables_dir))


MEDIAN_CORRELATION_SQL = f"""
WITH {ZONE_CORR}
SELECT period, count(*) AS zones, median(corr) AS median FROM zone_corr WHERE corr IS NOT NULL GROUP BY period
"""


def median_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median zone correlation in each period."""
    return correlation.median_correlation(correlation.entity_correlation(panel(spark, tables_dir)))


CORRELATION_SHIFT_SQL = f"WITH {ZONE_CORR}, {CORR_SHIFT} SELECT * FROM corr_shift"


def correlation_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical against new correlation per zone, the drop, and whether it collapsed."""
    return correlation.correlation_shift(correlation.entity_correlation(panel(spark, tables_dir)))


LOW_CORRELATION_ZONES_SQL = f"""
WITH {ZONE_CORR}
SELECT CAST(row_number() OVER (ORDER BY corr, PULocationID) AS INTEGER) AS "rank", PULocationID, corr
FROM zone_corr WHERE period = 'historical' AND corr IS NOT NULL AND corr < 0.2
"""


def low_correlation_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones whose historical lag correlation is already weak (below 0.20)."""
    return correlation.low_correlation_entities(correlation.entity_correlation(panel(spark, tables_dir)))


CORRELATION_EXTREMES_SQL = f"""
WITH {ZONE_CORR},
h AS (SELECT PULocationID, corr FROM zone_corr WHERE period = 'historical' AND corr IS NOT NULL)
SELECT * FROM (
  SELECT 'bottom' AS "end", CAST(row_number() OVER (ORDER BY corr, PULocationID) AS INTEGER) AS "rank",
         PULocationID, corr FROM h) WHERE "rank" <= 10
UNION ALL
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY corr DESC, PULocationID) AS INTEGER) AS "rank",
         PULocationID, corr FROM h) WHERE "rank" <= 5
"""


def correlation_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 least and 5 most correlated zones in history."""
    return correlation.correlation_extremes(correlation.entity_correlation(panel(spark, tables_dir)))


FLOORS = [0.3, 0.4, 0.5, 0.6, 0.7]
MIN_DROPS = [0.1, 0.2, 0.3, 0.4]

DRIFT_THRESHOLD_SWEEP_SQL = f"""
WITH {ZONE_CORR}, {CORR_SHIFT},
grid AS (SELECT f AS floor, d AS min_drop FROM unnest([0.3, 0.4, 0.5, 0.6, 0.7]::DOUBLE[]) t(f),
                unnest([0.1, 0.2, 0.3, 0.4]::DOUBLE[]) u(d))
SELECT g.floor, g.min_drop, (SELECT count(*) FROM corr_shift) AS compared,
       (SELECT count(*) FROM corr_shift s WHERE s.new < g.floor AND s.historical - s.new >= g.min_drop) AS broken
FROM grid g
"""


def drift_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones the drift check would flag for each floor and minimum drop of a grid."""
    shift = correlation.correlation_shift(correlation.entity_correlation(panel(spark, tables_dir)))
    return correlation.drift_threshold_sweep(shift, FLOORS, MIN_DROPS)


CHECK_CORRELATION_DRIFT_SQL = f"""
WITH {ZONE_CORR}, {CORR_SHIFT},
n AS (SELECT count(*) FILTER (WHERE period = 'historical') AS h, count(*) FILTER (WHERE period = 'new') AS w FROM zone_corr),
ins AS (SELECT h = 0 OR w = 0 AS insufficient FROM n)
SELECT CASE WHEN (SELECT insufficient FROM ins) THEN true
            ELSE (SELECT count(*) FROM corr_shift WHERE broken) = 0 END AS passed,
       (SELECT insufficient FROM ins) AS insufficient,
       CASE WHEN (SELECT insufficient FROM ins) THEN []::BIGINT[]
            ELSE coalesce((SELECT list(PULocationID ORDER BY PULocationID) FROM corr_shift WHERE broken), []::BIGINT[]) END
         AS broken_zones,
       CASE WHEN NOT (SELECT insufficient FROM ins) THEN
         (SELECT median(corr) FROM zone_corr WHERE period = 'historical' AND corr IS NOT NULL) END AS median_hist,
       CASE WHEN NOT (SELECT insufficient FROM ins) THEN
         (SELECT median(corr) FROM zone_corr WHERE period = 'new' AND corr IS NOT NULL) END AS median_new
"""


def check_correlation_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warn when zones' lag correlation collapses in the new period."""
    return drift_check(panel(spark, tables_dir))
