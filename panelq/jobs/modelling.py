"""The panel as a model sees it: forecasts, their errors, drift of the inputs, and a repaired copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelq.jobs.common import CUTOFF, DEDUP, STUCK_RUNS, DAILY, VIOLATION, contract_table, deduplicated, output_folder, panel
from panelq.operators import forecast, repair, training
from panelq.operators.flags import flag_runs
from panelq.operators.missing_counts import estimate_missing_counts
from panelq.plans import checks, summaries
from panelq.sources.sinks import write_table
from panelq.sources.tables import read_config_rows, read_table
from panelq.spec import DEFAULT_THRESHOLDS


def _trees(spark: SparkSession, tables_dir: str) -> list:
    return read_config_rows(read_table(spark, tables_dir, "forecast_trees"), "tree_id")


def demand_forecast(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Forecast every zone's trip counts for the first days after the panel's last bucket."""
    inputs = forecast.next_week(deduplicated(spark, tables_dir), days)
    return forecast.with_forecast(inputs, _trees(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's error per zone and period next to that of last week's count."""
    return forecast.backtest(deduplicated(spark, tables_dir), _trees(spark, tables_dir))


_VALUES = " UNION ALL ".join(
    f"SELECT PULocationID, '{c}' AS column_name, time_bucket < {CUTOFF} AS hist, {c}::DOUBLE AS x FROM demand_enriched"
    f" WHERE time_bucket IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)"
    for c in ("trip_count", "is_holiday", "lag_1week")
)
FEATURE_DRIFT_SQL = f"""
WITH v AS ({_VALUES}),
c AS (SELECT PULocationID, column_name, x, count(*) FILTER (WHERE hist) AS h, count(*) FILTER (WHERE NOT hist) AS w
      FROM v GROUP BY ALL),
r AS (SELECT *, sum(h) OVER (PARTITION BY PULocationID, column_name ORDER BY x) AS hu,
             sum(w) OVER (PARTITION BY PULocationID, column_name ORDER BY x) AS wu,
             sum(h) OVER (PARTITION BY PULocationID, column_name) AS ha,
             sum(w) OVER (PARTITION BY PULocationID, column_name) AS wa FROM c)
SELECT PULocationID, column_name, max(ha)::BIGINT AS n_hist, max(wa)::BIGINT AS n_new, max(abs(hu / ha - wu / wa)) AS ks
FROM r WHERE ha > 0 AND wa > 0 GROUP BY ALL
"""


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each zone's counts, flags and lags moved between history and the new period."""
    return repair.feature_drift(panel(spark, tables_dir))


REPAIR_PANEL_SQL = f"""
WITH {DEDUP}, {DAILY}, {STUCK_RUNS},
r AS (SELECT d.*, CASE WHEN NOT {VIOLATION} THEN trip_count END AS good,
             EXISTS (SELECT 1 FROM runs WHERE n_days > 3 AND CAST(time_bucket AS DATE) BETWEEN start AND "end") AS stuck
      FROM dedup d WHERE time_bucket IS NOT NULL),
j AS (SELECT r.*, p.good::DOUBLE AS past, CASE WHEN r.stuck THEN NULL ELSE r.is_holiday END AS flag
      FROM r LEFT JOIN r p ON p.PULocationID IS NOT DISTINCT FROM r.PULocationID
                          AND p.time_bucket = r.time_bucket - INTERVAL 7 DAY)
SELECT PULocationID, time_bucket, good AS trip_count, flag AS is_holiday, past AS lag_1week,
       list_filter([CASE WHEN flag IS DISTINCT FROM is_holiday THEN 'is_holiday' END,
                    CASE WHEN past IS DISTINCT FROM (CASE WHEN NOT isnan(lag_1week) THEN lag_1week END) THEN 'lag_1week' END,
                    CASE WHEN good IS DISTINCT FROM trip_count THEN 'trip_count' END], lambda x: x IS NOT NULL) AS changed
FROM j
"""


def repair_panel(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the repaired panel, the delivered rows without a time, and the check results of the repaired panel."""
    out = output_folder(spark, "repair_panel", output_dir)
    delivered = panel(spark, tables_dir)
    repaired = repair.repair(deduplicated(spark, tables_dir), flag_runs(delivered))
    write_table(repaired, f"{out}/repaired")
    write_table(delivered.filter(F.col("time_bucket").isNull()), f"{out}/without_time")
    stored = spark.read.schema(repaired.schema).parquet(f"{out}/repaired")
    results = summaries.run_checks_in_one_scan(stored, checks.read_contract(spark, contract_table(spark, tables_dir)))
    write_table(results, f"{out}/checks")
    return stored


def missing_count_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for the counts that zones lack, and for every twentieth known one as a test."""
    return estimate_missing_counts(deduplicated(spark, tables_dir))


def train_demand_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, cutoff: str = DEFAULT_THRESHOLDS.cutoff
) -> DataFrame:
    """Train a new model on the repaired rows before `cutoff` and forecast the later ones with it.

    Writes the model, the forecasts and, for the later rows with a lag, the errors of the new model, the stored one and last week's count.
    """
    out = output_folder(spark, "train_demand_model", output_dir)
    repaired = repair.repair(deduplicated(spark, tables_dir), flag_runs(panel(spark, tables_dir)))
    write_table(repaired.filter(F.col("trip_count").isNotNull()).drop("changed"), f"{out}/base")
    base = spark.read.parquet(f"{out}/base")
    later = F.col("time_bucket") >= F.lit(cutoff).cast("timestamp_ntz")
    write_table(training.train_trees(base.filter(~later)), f"{out}/model")
    model = read_config_rows(spark.read.schema(training.TREES_SCHEMA).parquet(f"{out}/model"), "tree_id")
    write_table(forecast.with_forecast(base.filter(later), model), f"{out}/forecasts")
    scored = spark.read.parquet(f"{out}/forecasts")
    known = forecast.with_forecast(scored.filter(F.col("lag_1week").isNotNull()), _trees(spark, tables_dir), name="stored")
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("trip_count"), 2))).alias(c)
    write_table(known.agg(F.count(F.lit(1)).alias("rows"), *map(error, ("forecast", "stored", "lag_1week"))), f"{out}/errors")
    return scored.select("PULocationID", "time_bucket", F.col("trip_count").cast("long").alias("actual"), "forecast")
