"""The smallest combinations of attributes in which bad rows pile up."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelq.operators.quality import quarantine_bad_rows
from panelq.session import cut_lineage
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds

# A zone lies in one borough and a date falls on one weekday: a slice that fixes both is never the smallest.
CHOICES = (("entity", "borough"), ("day", "weekday"), ("hour",))
ATTRIBUTES = ("entity", "borough", "day", "weekday", "hour")
CELL = ("entity", "day", "hour")
ROWS_PER_TASK = 1_000_000


def failure_slices(
    df: DataFrame, zones: DataFrame, spec: PanelSpec = DEFAULT_SPEC, th: Thresholds = DEFAULT_THRESHOLDS,
    least_rows: int = 100, times_overall: int = 3,
) -> DataFrame:
    """Slices of at least `least_rows` rows whose share of bad rows is `times_overall` times that of the whole table.

    A slice fixes a value of one or more of entity, borough, day, weekday and hour; those that it leaves open are null, and
    a row without a value is in no slice that fixes it. Bad rows are those that `quarantine_bad_rows` does not accept.
    A slice is left out if a part of its own values qualifies already. A table without bad rows gives none.

    Rows are counted once per entity, day and hour; all slices are then counted from these cells. Every task brings
    together about `ROWS_PER_TASK` rows, so its memory does not grow with the table.
    """
    time = F.col(spec.time)
    boroughs = zones.groupBy(F.col("LocationID").alias("entity")).agg(
        F.max(F.lower(F.regexp_replace("Borough", r"^\s+|\s+$", ""))).alias("borough")
    )
    parts = 1 + df.count() // ROWS_PER_TASK
    marked = quarantine_bad_rows(df.repartition(parts, *spec.key), spec, th).select(
        F.col(spec.entity).alias("entity"), F.to_date(time).alias("day"), F.hour(time).alias("hour"), "accepted"
    )
    counted = marked.repartition(parts, "entity", "day").groupBy("entity", "day", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("accepted")).alias("bad_rows")
    )
    cells = cut_lineage(counted.join(boroughs, "entity", "left").withColumn("weekday", F.weekday("day") + 1))
    total = cells.agg(F.sum("rows"), F.sum("bad_rows")).first()
    rows, bad_rows = total[0] or 0, total[1] or 0
    exact = lambda count, factor: F.col(count).cast("decimal(38,0)") * F.lit(factor)
    qualifies = (F.col("bad_rows") > 0) & (exact("bad_rows", rows) >= exact("rows", times_overall * bad_rows))

    slices = []
    for size in range(1, len(CHOICES) + 1):
        for chosen in [s for groups in combinations(CHOICES, size) for s in product(*groups)]:
            counts = cells.dropna(subset=list(chosen)).select(*chosen, "rows", "bad_rows")
            if chosen != CELL:
                counts = counts.groupBy(*chosen).agg(F.sum("rows").alias("rows"), F.sum("bad_rows").alias("bad_rows"))
            slices.append(counts.filter((F.col("rows") >= least_rows) & qualifies))
    found = cut_lineage(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), slices))
    named = lambda attributes: F.to_json(F.struct(*attributes))  # fields without a value are left out
    parts = [
        F.when(reduce(Column.__or__, [F.col(a).isNotNull() for a in ATTRIBUTES if a not in kept]), named(kept))
        for size in range(1, len(CHOICES)) for groups in combinations(CHOICES, size) for kept in product(*groups)
    ]
    smaller = found.select(named(ATTRIBUTES).alias("slice"), F.explode(F.array_distinct(F.array(*parts))).alias("part"))
    known = found.select(named(ATTRIBUTES).alias("part"))
    larger = smaller.join(known, "part", "left_semi").select("slice").distinct()
    return found.withColumn("slice", named(ATTRIBUTES)).join(larger, "slice", "left_anti").select(
        F.col("entity").alias(spec.entity), "borough", "day", "weekday", "hour", "rows", "bad_rows",
        (F.col("bad_rows") / F.col("rows")).alias("share"),
    )
