"""Mending a panel for modelling, and measuring how far its columns drifted between periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelq.functions.columns import HISTORICAL, NEW
from panelq.functions.frames import join_on_key
from panelq.operators.selection import period_column, violation_condition
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def repair(
    latest: DataFrame, stuck_runs: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS,
    longest_true_run: int = 3,
) -> DataFrame:
    """Rows with a time, without bad counts, stuck flags or delivered lags, and the names of what was changed.

    Expects one row per key. Flags are unknown on the days of a run of fully flagged days that is longer than
    `longest_true_run`; the lag is the repaired count of the same zone a week earlier.
    """
    rows = latest.filter(F.col(spec.time).isNotNull())
    # One row per run of days: bounded by the time span.
    runs = F.broadcast(stuck_runs.filter(F.col("n_days") > longest_true_run).select("start", "end"))
    day = F.to_date(spec.time)
    days = runs.select(F.explode(F.sequence("start", "end")).alias("_stuck_day"))
    count = F.when(~violation_condition(spec, th), F.col(spec.value))
    marked = rows.join(F.broadcast(days), day == F.col("_stuck_day"), "left").withColumn("_count", count)
    earlier = marked.select(
        spec.entity, (F.col(spec.time) + F.make_dt_interval(F.lit(7))).alias(spec.time), F.col("_count").cast("double").alias("_past")
    ).filter("_past is not null")
    joined = join_on_key(marked, earlier, spec.key, "left")
    old_lag = F.when(~F.isnan(spec.feature), F.col(spec.feature))
    flag = F.when(F.col("_stuck_day").isNull(), F.col(spec.flag))
    changes = {
        spec.flag: ~flag.eqNullSafe(F.col(spec.flag)),
        spec.feature: ~F.col("_past").eqNullSafe(old_lag),
        spec.value: ~F.col("_count").eqNullSafe(F.col(spec.value)),
    }
    changed = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in changes.items()])))
    return joined.select(
        *spec.key, F.col("_count").alias(spec.value), flag.alias(spec.flag), F.col("_past").alias(spec.feature),
        changed.alias("changed"),
    )


def feature_drift(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per zone and column, the greatest distance between the shares of historical and new values up to any value.

    Values are counted first, so a zone's window holds its distinct values, not its rows.
    """
    columns = [spec.value, spec.flag, spec.feature]
    views = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    seen = df.filter(F.col(spec.time).isNotNull()).select(
        spec.entity, period_column(df, spec, th).alias("_period"), F.inline(views)
    ).filter("x is not null and not isnan(x)")
    group = [spec.entity, "column_name"]
    counts = seen.groupBy(*group, "x").agg(
        F.count(F.when(F.col("_period") == HISTORICAL, 1)).alias("hist"), F.count(F.when(F.col("_period") == NEW, 1)).alias("new")
    )
    upto = Window.partitionBy(*group).orderBy("x")
    whole = Window.partitionBy(*group)
    sums = {f"{n}_{part}": F.sum(n).over(w) for n in ("hist", "new") for part, w in (("upto", upto), ("all", whole))}
    running = counts.withColumns(sums).filter("hist_all > 0 and new_all > 0")
    distance = F.abs(F.col("hist_upto") / F.col("hist_all") - F.col("new_upto") / F.col("new_all"))
    return running.groupBy(*group).agg(
        F.max("hist_all").alias("n_hist"), F.max("new_all").alias("n_new"), F.max(distance).alias("ks")
    )
