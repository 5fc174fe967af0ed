"""Profiles of the panel: sizes, descriptive statistics, missing values, grid coverage.

Per-period figures are conditional aggregates in a single pass (one scan, a
one-row result) that is then unpivoted with `inline`, instead of one job per
period or per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelq.functions.columns import HISTORICAL, NEW, is_missing, valid_float, is_float_type
from panelq.functions.quantiles import exact_quantiles
from panelq.operators.selection import new_period, period_column
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds

PERIODS = (HISTORICAL, NEW)


def table_profile(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rows, column count and time range for the whole table and each period."""
    period = period_column(df, spec, th)
    t = F.col(spec.time)
    aggs = [F.count(F.lit(1)).alias("all_rows"), F.min(t).alias("all_first"), F.max(t).alias("all_last")]
    for p in PERIODS:
        inside = period == F.lit(p)
        aggs += [
            F.count(F.when(inside, F.lit(1))).alias(f"{p}_rows"),
            F.min(F.when(inside, t)).alias(f"{p}_first"),
            F.max(F.when(inside, t)).alias(f"{p}_last"),
        ]
    wide = df.agg(*aggs)
    ncols = len(df.columns)
    scopes = F.array(
        *[
            F.struct(
                F.lit(s).alias("scope"),
                F.col(f"{s}_rows").alias("rows"),
                F.lit(ncols).cast("int").alias("columns"),
                F.col(f"{s}_first").alias("first_time"),
                F.col(f"{s}_last").alias("last_time"),
            )
            for s in ("all", *PERIODS)
        ]
    )
    return wide.select(F.inline(scopes))


def _numeric_value(df: DataFrame, column: str) -> Column:
    """Column as double with NaN treated as missing."""
    if is_float_type(df.schema[column].dataType):
        return valid_float(column).cast("double")
    return F.col(column).cast("double")


def describe_by_period(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    th: Thresholds = DEFAULT_THRESHOLDS,
    approximate: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per period and column: n, mean, sample std, min, quartiles and max of non-null values.

    Exact quartiles (linear interpolation at q*(n-1)) come from
    `exact_quantiles`, which never gathers a period's values into one task.
    `approximate=True` switches to `percentile_approx` inside the single
    scan, whose memory is fixed by `accuracy` (rank error at most
    n / accuracy).
    """
    cols = list(columns or [spec.entity, spec.value, spec.flag, spec.feature])
    period = period_column(df, spec, th)
    qs = [0.25, 0.5, 0.75]
    aggs = []
    for p in PERIODS:
        for i, c in enumerate(cols):
            v = F.when(period == F.lit(p), _numeric_value(df, c))
            tag = f"_{p}_{i}"
            aggs += [
                F.count(v).alias(f"{tag}_n"),
                F.avg(v).alias(f"{tag}_mean"),
                F.stddev_samp(v).alias(f"{tag}_std"),
                F.min(v).alias(f"{tag}_min"),
                F.max(v).alias(f"{tag}_max"),
            ]
            if approximate:
                aggs.append(F.percentile_approx(v, qs, accuracy).alias(f"{tag}_q"))
    wide = df.agg(*aggs)
    rows = []
    for p in PERIODS:
        for i, c in enumerate(cols):
            tag = f"_{p}_{i}"
            rows.append(
                F.struct(
                    F.lit(p).alias("period"),
                    F.lit(c).alias("column_name"),
                    F.col(f"{tag}_n").alias("n"),
                    F.col(f"{tag}_mean").alias("mean"),
                    F.col(f"{tag}_std").alias("std"),
                    F.col(f"{tag}_min").alias("min"),
                    *(
                        [F.col(f"{tag}_q")[i].cast("double").alias(f"p{n}") for i, n in enumerate((25, 50, 75))]
                        if approximate
                        else []
                    ),
                    F.col(f"{tag}_max").alias("max"),
                )
            )
    described = wide.select(F.inline(F.array(*rows)))
    if approximate:
        return described
    long = df.select(
        period.alias("period"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _numeric_value(df, c).alias("x")) for c in cols])),
    ).filter(F.col("period").isNotNull())
    quartiles = exact_quantiles(long, ["period", "column_name"], "x", qs, ["p25", "p50", "p75"]).drop("n")
    out = described.join(quartiles, ["period", "column_name"], "left")
    return out.select("period", "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def null_profile(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per column: missing values (null, or NaN in floats) in each period, and their
    percentage of the period's rows, rounded half-even to 3 decimals."""
    period = period_column(df, spec, th)
    aggs = [F.count(F.when(period == F.lit(p), F.lit(1))).alias(f"_{p}_rows") for p in PERIODS]
    for i, c in enumerate(df.columns):
        miss = is_missing(df, c)
        aggs += [F.count(F.when((period == F.lit(p)) & miss, F.lit(1))).alias(f"_{p}_{i}") for p in PERIODS]
    wide = df.agg(*aggs)

    def pct(p: str, i: int) -> Column:
        return F.bround(F.try_divide(F.col(f"_{p}_{i}") * F.lit(100.0), F.col(f"_{p}_rows").cast("double")), 3)

    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_{HISTORICAL}_{i}").alias("hist_missing"),
            pct(HISTORICAL, i).alias("hist_pct"),
            F.col(f"_{NEW}_{i}").alias("new_missing"),
            pct(NEW, i).alias("new_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def grid_coverage(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """New period: distinct zones and buckets, the grid they span, rows, distinct keys, coverage.

    Keys are aggregated first (map-side combine), so the distinct counts of
    zones and buckets run over one row per key instead of one per row.
    """
    keys = new_period(df, spec, th).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
    agg = keys.agg(
        F.countDistinct(spec.entity).alias("zones"),
        F.countDistinct(spec.time).alias("buckets"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("actual"),
        F.count(F.when(F.col(spec.entity).isNotNull() & F.col(spec.time).isNotNull(), F.lit(1))).alias("distinct_keys"),
    )
    return _coverage_columns(agg)


def _coverage_columns(agg: DataFrame) -> DataFrame:
    expected = (F.col("zones") * F.col("buckets")).cast("bigint")
    return agg.select(
        F.col("zones").cast("bigint").alias("zones"),
        F.col("buckets").cast("bigint").alias("buckets"),
        expected.alias("expected"),
        F.col("actual").cast("bigint").alias("actual"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.try_divide(F.col("distinct_keys").cast("double"), expected.cast("double")).alias("coverage"),
    )


def approx_grid_coverage(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS, rsd: float = 0.01
) -> DataFrame:
    """As `grid_coverage`, with HyperLogLog++ estimates of the distinct counts.

    One scan and a fixed-size sketch per partition: no shuffle of keys at
    all.  The row count stays exact.
    """
    rows = new_period(df, spec, th)
    key_hash = F.xxhash64(F.col(spec.entity), F.col(spec.time))
    agg = rows.agg(
        F.approx_count_distinct(spec.entity, rsd).alias("zones"),
        F.approx_count_distinct(spec.time, rsd).alias("buckets"),
        F.count(F.lit(1)).alias("actual"),
        F.approx_count_distinct(key_hash, rsd).alias("distinct_keys"),
    )
    return _coverage_columns(agg)


def zone_quantiles(
    df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, qs: Sequence[float] = (0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Per zone with a value: n and approximate quantiles (values of the zone, rank error <= n/accuracy).

    `percentile_approx` merges fixed-size summaries per partition, so a zone
    holding a third of the table is still summarised in parallel.
    """
    v = F.col(spec.value)
    agg = df.filter(v.isNotNull()).groupBy(spec.entity).agg(
        F.count(v).alias("n"), F.percentile_approx(v, list(qs), accuracy).alias("_q")
    )
    return agg.select(
        spec.entity,
        "n",
        *[F.col("_q")[i].cast("double").alias(f"p{round(q * 100)}") for i, q in enumerate(qs)],
    )


def head_tail_rows(
    df: DataFrame, n: int = 5, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """First and last `n` new-period rows by time, zone, landing time and file.

    Each end is a top-n (`TakeOrderedAndProject`): every partition keeps n
    rows and only those are merged.
    """
    rows = new_period(df, spec, th)
    order = [spec.time, spec.entity, spec.ingested, spec.source]
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    head = rows.orderBy(*asc).limit(n)
    tail = rows.orderBy(*desc).limit(n)
    cols = df.columns
    return head.select(
        F.lit("head").alias("end"), F.row_number().over(Window.orderBy(*asc)).cast("int").alias("rank"), *cols
    ).unionByName(
        tail.select(
            F.lit("tail").alias("end"), F.row_number().over(Window.orderBy(*desc)).cast("int").alias("rank"), *cols
        )
    )
