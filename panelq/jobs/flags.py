"""Holiday-flag jobs: rates, stuck days, runs, the rows behind them and the stuck-flag check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.jobs.common import CUTOFF, DAILY, STUCK_RUNS, WINDOW, panel
from panelq.operators import flags
from panelq.plans.checks import check_stuck_flag as stuck_flag_check

FLAG_RATE_SQL = f"""
SELECT avg(is_holiday) AS overall,
       avg(is_holiday) FILTER (WHERE time_bucket BETWEEN {WINDOW}) AS in_window,
       avg(is_holiday) FILTER (WHERE time_bucket >= {CUTOFF}) AS new_period
FROM demand_enriched
"""


def flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday-flag rate overall, in the inspection window and in the new period."""
    return flags.flag_rate(panel(spark, tables_dir))


DAILY_FLAG_RATE_SQL = """
SELECT CAST(time_bucket AS DATE) AS day, avg(is_holiday) AS rate, count(*) AS "rows",
       count(*) FILTER (WHERE is_holiday = 1) AS flagged
FROM demand_enriched WHERE time_bucket IS NOT NULL GROUP BY 1
"""


def daily_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday-flag rate of each calendar day over all zones."""
    return flags.daily_flag_rate(panel(spark, tables_dir))


STUCK_DAYS_SQL = f"WITH {DAILY}, {STUCK_RUNS} SELECT day, n AS \"rows\" FROM stuck"


def stuck_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which every row carries the holiday flag."""
    return flags.stuck_days(panel(spark, tables_dir))


FLAG_RUNS_SQL = f"WITH {DAILY}, {STUCK_RUNS} SELECT start, \"end\", n_days FROM runs"


def flag_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stuck days grouped into runs of consecutive dates."""
    return flags.flag_runs(panel(spark, tables_dir))


LONGEST_FLAG_RUNS_SQL = f"""
WITH {DAILY}, {STUCK_RUNS}
SELECT CAST(row_number() OVER (ORDER BY n_days DESC, start) AS INTEGER) AS "rank", start, "end", n_days
FROM runs ORDER BY n_days DESC, start LIMIT 10
"""


def longest_flag_runs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k longest stuck-flag runs, earlier start first on ties."""
    return flags.longest_flag_runs(panel(spark, tables_dir), k)


ROWS_ON_STUCK_DAYS_SQL = f"""
WITH {DAILY}, {STUCK_RUNS}
SELECT * FROM demand_enriched WHERE is_holiday = 1 AND CAST(time_bucket AS DATE) IN (SELECT day FROM stuck)
"""


def rows_on_stuck_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged rows falling on fully flagged days."""
    return flags.rows_on_stuck_days(panel(spark, tables_dir))


ROWS_IN_LONGEST_RUN_SQL = f"""
WITH {DAILY}, {STUCK_RUNS}
SELECT * FROM demand_enriched
WHERE is_holiday = 1
  AND time_bucket >= (SELECT CAST(start AS TIMESTAMP) FROM best)
  AND time_bucket < (SELECT CAST("end" + 1 AS TIMESTAMP) FROM best)
"""


def rows_in_longest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged rows inside the longest stuck-flag run."""
    return flags.rows_in_longest_run(panel(spark, tables_dir))


CHECK_STUCK_FLAG_SQL = f"""
WITH {DAILY}, {STUCK_RUNS},
overall AS (SELECT sum(s)::DOUBLE / nullif(sum(c), 0) AS rate FROM daily)
SELECT CASE WHEN (SELECT count(*) FROM runs) = 0 THEN true
            ELSE NOT ((SELECT n_days FROM best) > 3 OR coalesce((SELECT rate FROM overall) > 0.10, false)) END AS passed,
       (SELECT rate FROM overall) AS overall_rate,
       (SELECT n_days FROM best) AS longest_run_days,
       (SELECT start FROM best) AS longest_run_start,
       (SELECT "end" FROM best) AS longest_run_end
"""


def check_stuck_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holiday flag is not stuck: longest run of fully flagged days and overall rate."""
    return stuck_flag_check(panel(spark, tables_dir))
