"""Row selections: periods, time windows, trailing windows, violations, series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelq.functions.columns import is_missing, period_label, time_literal, time_type
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def cutoff_literal(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return time_literal(th.cutoff, time_type(df, spec.time))


def period_column(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return period_label(F.col(spec.time), cutoff_literal(df, spec, th))


def period_split(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS, name: str = "period"
) -> DataFrame:
    """Every row once, labelled 'historical' (before the cutoff) or 'new'; null time gives null."""
    return df.withColumn(name, period_column(df, spec, th))


def new_period(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return df.filter(F.col(spec.time) >= cutoff_literal(df, spec, th))


def time_window(
    df: DataFrame,
    start: str,
    end: str,
    spec: PanelSpec = DEFAULT_SPEC,
    closed: bool = True,
) -> DataFrame:
    """Rows with start <= time <= end (closed) or start <= time < end (half-open)."""
    dtype = time_type(df, spec.time)
    t = F.col(spec.time)
    lo, hi = time_literal(start, dtype), time_literal(end, dtype)
    return df.filter((t >= lo) & ((t <= hi) if closed else (t < hi)))


def trailing_window(
    df: DataFrame, entities: Sequence[int], days: int, spec: PanelSpec = DEFAULT_SPEC, anchor: DataFrame | None = None
) -> DataFrame:
    """Listed entities' rows at or after the latest time of `anchor` (default: `df`) minus `days`.

    The latest time is a scalar subquery, so the whole selection stays one
    plan and the entity list is pushed into the Parquet scan.
    """
    base = anchor if anchor is not None else df
    latest = base.agg(F.max(spec.time)).scalar()
    start = latest - F.make_dt_interval(F.lit(days))
    return df.filter(F.col(spec.entity).isin(list(entities)) & (F.col(spec.time) >= start))


def violation_condition(spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """A non-null value strictly outside [value_min, value_max]; nulls are not violations."""
    v = F.col(spec.value)
    return v.isNotNull() & ((v < F.lit(th.value_min)) | (v > F.lit(th.value_max)))


def range_violations(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rows whose value is outside the valid range, once per occurrence."""
    return df.filter(violation_condition(spec, th))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of `columns` is null, or NaN in a floating column."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~is_missing(df, c)
    return df.filter(keep)


def complete_feature_rows(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with a value and a usable feature (neither null nor NaN)."""
    return drop_missing(df, [spec.value, spec.feature])


def distinct_sorted(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Distinct non-null values of `column` in ascending order; with `limit`, only the
    smallest few (a top-k, so each task keeps at most `limit` values)."""
    values = df.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column)
    return values.limit(limit) if limit is not None else values


def entity_series(df: DataFrame, entity: int, columns: Sequence[str] | None = None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One entity's rows, projected to time and the requested columns."""
    cols = [spec.time, *(columns or [spec.value, spec.feature])]
    return df.filter(F.col(spec.entity) == F.lit(entity)).select(*cols)
