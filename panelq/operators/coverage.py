"""Holes, lateness and skew: how complete, timely and balanced the panel is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.functions.columns import bucket_micros, epoch_micros, floor_seconds, time_type
from panelq.functions.quantiles import exact_quantiles
from panelq.functions.ranking import global_rank
from panelq.operators.selection import new_period
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def missing_buckets(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per zone with new rows: grid points between its first and last new bucket,
    how many are present, how many are missing, and off-grid times.

    Distinct times per zone are taken by grouping (zone, time) first, which
    shrinks repeated rows before the per-zone aggregate.
    """
    dtype = time_type(df, spec.time)
    step = bucket_micros(th.bucket_minutes)
    times = new_period(df, spec, th).select(spec.entity, spec.time).distinct()
    micros = epoch_micros(F.col(spec.time), dtype)
    on_grid = F.pmod(micros, F.lit(step)) == 0
    per_zone = times.groupBy(spec.entity).agg(
        F.min(spec.time).alias("first_time"),
        F.max(spec.time).alias("last_time"),
        F.min(micros).alias("_lo"),
        F.max(micros).alias("_hi"),
        F.count(F.when(on_grid, F.lit(1))).alias("present"),
        F.count(F.when(~on_grid, F.lit(1))).alias("off_grid"),
    )
    # Grid points in [lo, hi]: from ceil(lo / step) to floor(hi / step).
    first_point = F.ceil(F.col("_lo") / F.lit(step))
    last_point = F.floor(F.col("_hi") / F.lit(step))
    expected = F.greatest(last_point - first_point + 1, F.lit(0)).cast("bigint")
    return per_zone.select(
        spec.entity,
        "first_time",
        "last_time",
        expected.alias("expected"),
        F.col("present").cast("bigint").alias("present"),
        (expected - F.col("present")).cast("bigint").alias("missing"),
        F.col("off_grid").cast("bigint").alias("off_grid"),
    )


def arrival_lateness(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per calendar day of the bucket: rows, rows landing more than a day after the
    bucket ends, the greatest delay and the exact median delay, in seconds.

    The median is exact and distributed (`exact_quantiles`): a day's delays
    are never gathered into one task.
    """
    dtype = time_type(df, spec.time)
    bucket_end = F.col(spec.time) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(th.bucket_minutes))
    delay = floor_seconds(F.timestamp_diff("MICROSECOND", bucket_end.cast(dtype), F.col(spec.ingested)))
    rows = df.filter(F.col(spec.time).isNotNull()).select(F.to_date(spec.time).alias("day"), delay.alias("_delay"))
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > F.lit(th.late_after_s), F.lit(1))).alias("late_rows"),
        F.max("_delay").alias("max_delay_s"),
    )
    medians = exact_quantiles(rows, ["day"], "_delay", [0.5], ["median_delay_s"]).drop("n")
    return per_day.join(medians, "day", "left")


def zone_row_skew(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per zone: rows, share of all rows, distinct buckets, rows per bucket and rank by rows.

    Rows per key are combined map-side first; the rank is distributed
    (`global_rank`) because the zone table grows with the panel.
    """
    keys = df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
    zones = keys.groupBy(spec.entity).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(spec.time).alias("keys")
    )
    total = keys.agg(F.sum("_n")).scalar()
    stats = zones.select(
        spec.entity,
        "rows",
        F.try_divide(F.col("rows").cast("double"), total.cast("double")).alias("share"),
        F.col("keys").cast("bigint").alias("keys"),
        F.try_divide(F.col("rows").cast("double"), F.col("keys").cast("double")).alias("rows_per_key"),
    )
    ranked = global_rank(stats, [F.col("rows").desc(), F.col(spec.entity).asc()])
    return ranked.select(spec.entity, "rows", "share", "keys", "rows_per_key", "rank")


def orphan_zones(df: DataFrame, lookup: DataFrame, spec: PanelSpec = DEFAULT_SPEC, lookup_key: str = "LocationID") -> DataFrame:
    """Zone ids on exactly one side: panel zones missing from the lookup, lookup zones without rows."""
    panel = df.groupBy(spec.entity).agg(F.count(F.lit(1)).alias("_rows")).withColumnRenamed(spec.entity, "_pz")
    known = lookup.select(F.col(lookup_key).alias("_lz")).distinct()
    both = panel.join(known, F.col("_pz") == F.col("_lz"), "full_outer")
    return both.filter(F.col("_pz").isNull() | F.col("_lz").isNull()).select(
        F.coalesce("_pz", "_lz").alias("zone"),
        F.when(F.col("_lz").isNull(), F.lit("panel_only")).otherwise(F.lit("lookup_only")).alias("side"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
