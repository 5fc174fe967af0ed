"""Fault verification: assertions that planted faults are present, as rows of metrics.

Each assertion is a one-row DataFrame (assertion, passed, metric); the four
are united, so verification is one lazy plan over the faulty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.functions.columns import time_literal, time_type
from panelq.operators.duplicates import duplicates_per_entity
from panelq.operators.lags import align_series, first_landed
from panelq.operators.sets import entity_sets_equal
from panelq.operators.selection import violation_condition
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def verify_duplicates(faulty: DataFrame, expected: Sequence[int], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Passes when the zones with a repeated key are exactly `expected`; metric = zones found."""
    zones = duplicates_per_entity(faulty, spec).select(spec.entity)
    # The expected ids are a plan's list of zones.
    want = faulty.sparkSession.createDataFrame(
        [(int(z),) for z in sorted(set(expected))], f"{spec.entity} {faulty.schema[spec.entity].dataType.simpleString()}"
    )
    same = entity_sets_equal(zones, want, spec.entity)
    return same.select(
        F.lit("duplicates").alias("assertion"),
        F.col("equal").alias("passed"),
        F.col("actual").cast("double").alias("metric"),
    )


def verify_out_of_range(
    faulty: DataFrame, band: tuple[int, int], spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Passes when the new-period violation count lies in the inclusive band."""
    dtype = time_type(faulty, spec.time)
    rows = faulty.filter((F.col(spec.time) >= time_literal(th.cutoff, dtype)) & violation_condition(spec, th))
    agg = rows.agg(F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.lit("out_of_range").alias("assertion"),
        F.col("n").between(band[0], band[1]).alias("passed"),
        F.col("n").cast("double").alias("metric"),
    )


def verify_stuck_flag(faulty: DataFrame, start, end, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Passes when the mean non-null flag over the inclusive window is exactly 1."""
    dtype = time_type(faulty, spec.time)
    t = F.col(spec.time)
    rows = faulty.filter((t >= time_literal(start, dtype)) & (t <= time_literal(end, dtype)))
    agg = rows.agg(F.avg(spec.flag).alias("rate"))
    return agg.select(
        F.lit("stuck_flag").alias("assertion"),
        F.coalesce(F.col("rate") == 1.0, F.lit(False)).alias("passed"),
        F.col("rate").cast("double").alias("metric"),
    )


def series_match_rates(faulty: DataFrame, zones: Sequence[int], source: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per listed zone: share of times at which it and the source both have a usable
    feature and the two are equal (one row per zone and time, earliest landed)."""
    first = first_landed(faulty.filter(F.col(spec.entity).isin([*zones, source])), spec)
    f = F.col(spec.feature)
    src = first.filter(F.col(spec.entity) == F.lit(source)).select(spec.time, f.alias("_src"))
    others = first.filter(F.col(spec.entity).isin(list(zones)))
    aligned = align_series(others, src, spec.time, spec.feature, "_src")
    return aligned.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("aligned"), F.avg((f == F.col("_src")).cast("double")).alias("rate")
    )


def control_entity(faulty: DataFrame, excluded: Sequence[int], spec: PanelSpec = DEFAULT_SPEC) -> int | None:
    """The smallest zone id that is neither a target nor the source."""
    return faulty.filter(~F.col(spec.entity).isin(list(excluded))).agg(F.min(spec.entity)).first()[0]


def verify_contamination(
    faulty: DataFrame,
    targets: Sequence[int],
    source: int,
    spec: PanelSpec = DEFAULT_SPEC,
    target_min: float = 0.95,
    control_max: float = 0.20,
) -> DataFrame:
    """Passes when every target matches the source at `target_min` or more and the
    control below `control_max`; a zone with no aligned time fails.  Metric: the
    lowest target rate."""
    spark = faulty.sparkSession
    control = control_entity(faulty, [*targets, source], spec)
    listed = [(int(z), "target") for z in targets] + ([(int(control), "control")] if control is not None else [])
    roles = spark.createDataFrame(listed, f"{spec.entity} bigint, role string")
    rates = series_match_rates(faulty, [z for z, _ in listed], source, spec)
    # `roles` holds at most the plan's targets and one control.
    joined = F.broadcast(roles).join(rates, spec.entity, "left")
    ok = F.when(F.col("role") == "target", F.col("rate") >= target_min).otherwise(F.col("rate") < control_max)
    agg = joined.agg(
        F.min(F.when(F.col("role") == "target", F.col("rate"))).alias("lowest"),
        F.bool_and(F.coalesce(ok, F.lit(False))).alias("all_ok"),
        F.count(F.when(F.col("role") == "control", F.lit(1))).alias("controls"),
    )
    passed = F.coalesce(F.col("all_ok"), F.lit(False)) & (F.col("controls") == 1) & F.lit(bool(targets))
    return agg.select(F.lit("contamination").alias("assertion"), passed.alias("passed"), F.col("lowest").cast("double").alias("metric"))


def verify_all(
    faulty: DataFrame,
    dup_zones: Sequence[int],
    window: tuple,
    targets: Sequence[int],
    source: int,
    band: tuple[int, int] = (800, 900),
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The four assertions (duplicates, out_of_range, stuck_flag, contamination), one row each."""
    return (
        verify_duplicates(faulty, dup_zones, spec)
        .unionByName(verify_out_of_range(faulty, band, spec))
        .unionByName(verify_stuck_flag(faulty, window[0], window[1], spec))
        .unionByName(verify_contamination(faulty, targets, source, spec))
    )
