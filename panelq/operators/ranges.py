"""Out-of-range values: frequencies, summaries and the new period's sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.operators.selection import distinct_sorted, new_period, range_violations
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def violation_value_counts(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """How often each out-of-range value occurs."""
    return range_violations(df, spec, th).groupBy(spec.value).agg(F.count(F.lit(1)).alias("n"))


def range_check_figures(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row: violating rows, least and greatest bad value, and the smallest distinct bad values.

    Distinct bad values are aggregated first, so only one row per bad value
    reaches the final single-row aggregate.
    """
    return range_figures_from_counts(violation_value_counts(df, spec, th), spec, th)


def range_figures_from_counts(counts: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """`range_check_figures` from a table of violating values and their counts (`n`).

    The listed values are a top-k (`TakeOrderedAndProject`) before they are
    gathered, so only `listed_bad_values` of them ever reach one task.
    """
    smallest = distinct_sorted(counts, spec.value, th.listed_bad_values)
    listed = smallest.agg(F.array_sort(F.collect_list(spec.value))).scalar()
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.min(spec.value).alias("min_observed"),
        F.max(spec.value).alias("max_observed"),
    ).select("*", F.coalesce(listed, F.array().cast(f"array<{counts.schema[spec.value].dataType.simpleString()}>")).alias("bad_values"))


def violation_summary(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row: violations, their time span, zones and all distinct values, with the
    extremes of every non-null value in the table."""
    from panelq.operators.selection import violation_condition

    bad = violation_condition(spec, th)
    per_value = df.groupBy(spec.value).agg(
        F.count(F.when(bad, F.lit(1))).alias("_bad"),
        F.min(F.when(bad, F.col(spec.time))).alias("_first"),
        F.max(F.when(bad, F.col(spec.time))).alias("_last"),
    )
    zones = range_violations(df, spec, th).select(spec.entity).distinct().agg(F.count(spec.entity).alias("zones"))
    summary = per_value.agg(
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.array_sort(F.collect_list(F.when(F.col("_bad") > 0, F.col(spec.value)))).alias("bad_values"),
        F.min(spec.value).alias("min_all"),
        F.max(spec.value).alias("max_all"),
    )
    return summary.select(
        "bad_rows", "first_time", "last_time", zones.scalar().alias("zones"), "bad_values", "min_all", "max_all"
    )


def new_period_violation_sides(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """New-period counts below and above the valid range, and the new period's extremes."""
    v = F.col(spec.value)
    rows = new_period(df, spec, th).filter(v.isNotNull())
    return rows.agg(
        F.count(F.when(v < F.lit(th.value_min), F.lit(1))).alias("below"),
        F.count(F.when(v > F.lit(th.value_max), F.lit(1))).alias("above"),
        F.min(v).alias("min_new"),
        F.max(v).alias("max_new"),
    ).select("below", "above", (F.col("below") + F.col("above")).alias("total"), "min_new", "max_new")
