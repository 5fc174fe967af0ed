"""Holiday-flag rates, stuck days and runs of stuck days.

Everything is computed from one small per-day aggregate (sums and counts of
the flag), so the table is scanned once and only one row per calendar day is
shuffled.  The runs window has no partition key; that is safe because its
input has one row per day, bounded by the time span rather than the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelq.functions.columns import time_literal, time_type
from panelq.operators.selection import cutoff_literal
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def day_flag_totals(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per calendar day of the time (null time gives a null day): rows, flag sum,
    non-null flag count and flagged rows."""
    flag = F.col(spec.flag)
    return df.groupBy(F.to_date(spec.time).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(flag).alias("flag_sum"),
        F.count(flag).alias("flag_n"),
        F.count(F.when(flag == 1, F.lit(1))).alias("flagged"),
    )


def _rate(sum_col: str = "flag_sum", n_col: str = "flag_n"):
    return F.try_divide(F.col(sum_col).cast("double"), F.col(n_col).cast("double"))


def daily_flag_rate(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per calendar day with rows: mean of non-null flags, rows and flagged rows."""
    totals = day_flag_totals(df, spec).filter(F.col("day").isNotNull())
    return totals.select("day", _rate().alias("rate"), "rows", "flagged")


def stuck_days_from_totals(totals: DataFrame) -> DataFrame:
    """Days whose flag rate is exactly 1 (every non-null flag set)."""
    return totals.filter(
        F.col("day").isNotNull() & (F.col("flag_n") > 0) & (F.col("flag_sum") == F.col("flag_n"))
    ).select("day", "rows")


def stuck_days(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Days on which every row carries the flag; real holidays qualify too."""
    return stuck_days_from_totals(day_flag_totals(df, spec))


def runs_of_days(days: DataFrame) -> DataFrame:
    """Gaps and islands: maximal runs of consecutive dates, as (start, end, n_days).

    A date minus its position in date order is constant within a run.
    """
    order = Window.orderBy("day")
    islands = days.select("day", F.date_sub(F.col("day"), F.row_number().over(order)).alias("_island"))
    return islands.groupBy("_island").agg(F.min("day").alias("start"), F.max("day").alias("end")).select(
        "start", "end", (F.datediff("end", "start") + 1).cast("int").alias("n_days")
    )


def flag_runs(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return runs_of_days(stuck_days(df, spec).select("day"))


def longest_runs(runs: DataFrame, k: int) -> DataFrame:
    """The k longest runs, earlier start first on ties, ranked from 1."""
    top = runs.orderBy(F.col("n_days").desc(), F.col("start").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_days").desc(), F.col("start").asc())).cast("int").alias("rank"),
        "start",
        "end",
        "n_days",
    )


def longest_flag_runs(df: DataFrame, k: int = 10, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return longest_runs(flag_runs(df, spec), k)


def longest_run(runs: DataFrame) -> DataFrame:
    """Zero or one row: the longest run, earliest start on ties."""
    return longest_runs(runs, 1).drop("rank")


def rows_on_stuck_days(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Flagged rows whose date is a stuck day.

    The stuck days are one row per calendar day at most, a bound set by the
    time span, so they are broadcast.
    """
    days = stuck_days(df, spec).select(F.col("day").alias("_stuck_day"))
    flagged = df.filter(F.col(spec.flag) == 1)
    return flagged.join(F.broadcast(days), F.to_date(F.col(spec.time)) == F.col("_stuck_day"), "left_semi")


def rows_in_run(df: DataFrame, run: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Flagged rows with start <= time < end + 1 day of a one-row run frame (no row: no rows)."""
    dtype = time_type(df, spec.time)
    start = run.agg(F.min("start")).scalar().cast(dtype)
    end = F.date_add(run.agg(F.min("end")).scalar(), 1).cast(dtype)
    t = F.col(spec.time)
    return df.filter((F.col(spec.flag) == 1) & (t >= start) & (t < end))


def rows_in_longest_run(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return rows_in_run(df, longest_run(flag_runs(df, spec)), spec)


def flag_rate(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Row-weighted flag rate overall, in the inspection window and in the new period."""
    dtype = time_type(df, spec.time)
    t, flag = F.col(spec.time), F.col(spec.flag)
    in_window = (t >= time_literal(th.window_start, dtype)) & (t <= time_literal(th.window_end, dtype))
    is_new = t >= cutoff_literal(df, spec, th)
    return df.agg(
        F.avg(flag).alias("overall"),
        F.avg(F.when(in_window, flag)).alias("in_window"),
        F.avg(F.when(is_new, flag)).alias("new_period"),
    )


def stuck_flag_figures_from_totals(totals: DataFrame) -> DataFrame:
    """One row from per-day totals (day, rows, flag_sum, flag_n): overall flag rate (null day
    included), longest run and its bounds (null if none)."""
    overall = totals.agg(
        F.try_divide(F.sum("flag_sum").cast("double"), F.sum("flag_n").cast("double"))
    ).scalar()
    runs = runs_of_days(stuck_days_from_totals(totals).select("day"))
    best = runs.agg(
        F.max_by(F.struct("n_days", "start", "end"), F.struct(F.col("n_days"), F.datediff(F.lit("9999-12-31").cast("date"), F.col("start")))).alias("_best"),
        F.count(F.lit(1)).alias("runs"),
    )
    return best.select(
        overall.alias("overall_rate"),
        F.col("_best.n_days").alias("longest_run_days"),
        F.col("_best.start").alias("longest_run_start"),
        F.col("_best.end").alias("longest_run_end"),
        F.col("runs"),
    )
