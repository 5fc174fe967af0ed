"""Estimates for the counts that a panel lacks, from each entity's usual week and what all entities did at that time.

The table of counts by entity and time is taken as a product of two factors: an entity's level at a quarter-hour of the
week, and how busy a moment was compared with the same one in other weeks. Each factor is the least-squares fit given
the other, found by turns with plain aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelq.functions.columns import bucket_micros, epoch_micros, time_type
from panelq.operators.selection import violation_condition
from panelq.session import cut_lineage
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds


def grid_cells(latest: DataFrame, spec: PanelSpec, th: Thresholds, hide_every: int) -> DataFrame:
    """Every bucket of each entity from its first to its last one, with its valid count and whether that is hidden."""
    micros, width = epoch_micros(F.col(spec.time), time_type(latest, spec.time)), bucket_micros(th.bucket_minutes)
    valid = F.when(~violation_condition(spec, th), F.col(spec.value))
    rows = latest.filter(F.pmod(micros, F.lit(width)) == 0).select(
        F.col(spec.entity).alias("entity"), F.floor(micros / width).alias("at"), valid.alias("count")
    )
    # The time span bounds an entity's buckets.
    grid = rows.groupBy("entity").agg(F.min("at").alias("first"), F.max("at").alias("last")).select(
        "entity", F.explode(F.sequence("first", "last")).alias("at")
    )
    hidden = F.col("count").isNotNull() & ((F.col("at") + F.col("entity")) % hide_every == 0)
    return grid.join(rows, ["entity", "at"], "left").withColumn("hidden", hidden)


def estimate_missing_counts(
    latest: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS, hide_every: int = 20, rounds: int = 2
) -> DataFrame:
    """One row per bucket without a valid count, and per hidden one as a test: hidden, actual and estimate.

    Expects one row per key. Counts are hidden where the number of the bucket plus the entity's id is divisible by
    `hide_every`; no estimate uses them, nor any lag. Estimates are never null or below 0; an entity without any other count
    gets 0. Rows off the grid of buckets and rows without a time are left out.
    """
    cells = cut_lineage(grid_cells(latest, spec, th, hide_every))
    week = 7 * 24 * 60 // th.bucket_minutes
    cells = cells.withColumn("slot", F.pmod("at", F.lit(week)))
    known = cells.filter("count is not null and not hidden").select("entity", "at", "slot", "count")
    weighted = known.withColumn("busy", F.lit(1.0))
    for turn in range(rounds + 1):
        level = cut_lineage(weighted.groupBy("entity", "slot").agg(
            F.try_divide(F.sum(F.col("count") * F.col("busy")), F.sum(F.col("busy") ** 2)).alias("level")
        ))
        if turn == rounds:
            break
        busy = known.join(level, ["entity", "slot"]).groupBy("at").agg(
            F.coalesce(F.try_divide(F.sum(F.col("count") * F.col("level")), F.sum(F.col("level") ** 2)), F.lit(1.0)).alias("busy")
        )
        # One row per bucket of the time span.
        busy = F.broadcast(cut_lineage(busy))
        weighted = known.join(busy, "at")
    usual = level.groupBy("entity").agg(F.avg("level").alias("usual"))
    wanted = cells.filter("count is null or hidden").join(level, ["entity", "slot"], "left").join(usual, "entity", "left")
    wanted = wanted.join(busy, "at", "left")
    estimate = F.coalesce("level", "usual", F.lit(0.0)) * F.coalesce("busy", F.lit(1.0))
    start = F.lit("1970-01-01 00:00:00").cast(time_type(latest, spec.time))
    minutes = (F.col("at") * th.bucket_minutes).cast("int")
    return wanted.select(
        F.col("entity").alias(spec.entity), (start + F.make_dt_interval(mins=minutes)).alias(spec.time), "hidden",
        F.col("count").alias("actual"), F.greatest(estimate, F.lit(0.0)).alias("estimate"),
    )
