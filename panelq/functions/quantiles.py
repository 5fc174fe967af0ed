"""Exact quantiles without holding a whole group in one task.

`percentile` merges a map of every distinct value of a group into one task,
which does not hold when a group (say, all zones of a period) grows with the
data.  Here the distinct values are counted first (map-side combine), range
partitioned by (group, value), and given running counts inside each
partition; the counts of earlier partitions are added from a small table
with one row per (partition, group).  The rows at the two positions around
q * (n - 1) are then found by a filter, and interpolated linearly, which is
what `percentile` computes.

The counted table is written to the checkpoint folder before the running
counts are combined, so both sides see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelq.session import cut_lineage


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group with a non-null value: n and the exact interpolated quantile of each q
    (position q * (n - 1) in the sorted values, zero-based), as `names`."""
    v = F.col(value).cast("double")
    keys = [F.col(g) for g in groups]
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, v.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    order = [*keys, F.col("_v")]
    ranged = counts.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    running = Window.partitionBy("_pid", *groups).orderBy(F.col("_v")).rowsBetween(Window.unboundedPreceding, 0)
    local = cut_lineage(ranged.withColumn("_run", F.sum("_w").over(running)))

    # One row per (partition, group): bounded by the partitions plus the groups.
    per_part = local.groupBy("_pid", *groups).agg(F.sum("_w").alias("_pt"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        *groups,
        F.coalesce(F.sum("_pt").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pt").over(Window.partitionBy(*groups)).alias("_n"),
    )
    cum = local.join(offsets, ["_pid", *groups]).withColumn("_cum", F.col("_off") + F.col("_run"))

    def position(q: float) -> tuple[Column, Column, Column]:
        pos = F.lit(q) * (F.col("_n") - 1)
        return pos, F.floor(pos), F.ceil(pos)

    def covers(p: Column) -> Column:
        return (F.col("_cum") - F.col("_w") <= p) & (p < F.col("_cum"))

    hit = F.lit(False)
    for q in qs:
        _, lo, hi = position(q)
        hit = hit | covers(lo) | covers(hi)
    picked = cum.filter(hit)
    aggs = [F.max("_n").alias("n")]
    for i, q in enumerate(qs):
        _, lo, hi = position(q)
        aggs += [F.max(F.when(covers(lo), F.col("_v"))).alias(f"_lo{i}"), F.max(F.when(covers(hi), F.col("_v"))).alias(f"_hi{i}")]
    found = picked.groupBy(*groups).agg(*aggs)
    out = [*groups, "n"]
    for i, (q, name) in enumerate(zip(qs, names)):
        frac = F.lit(q) * (F.col("n") - 1) - F.floor(F.lit(q) * (F.col("n") - 1))
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return found.select(*out)


def kth_row(df: DataFrame, order: Sequence[str], k: int):
    """The k-th row (1-based) of `df` in ascending `order`, which must be a total order,
    as a Row of the order columns; None when `df` has fewer than k rows.

    Rows are range partitioned by the order, numbered inside each partition,
    and the partition sizes (one row per partition) turn local numbers into
    global positions, so no task ever holds more than its own partition.
    """
    cols = [F.col(c) for c in order]
    ranged = df.select(*order).repartitionByRange(*cols).withColumn("_pid", F.spark_partition_id())
    local = cut_lineage(ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols))))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so the running total needs no partition key.
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    hit = local.join(F.broadcast(offsets), "_pid").filter(F.col("_off") + F.col("_pos") == F.lit(k))
    return hit.select(*order).first()
