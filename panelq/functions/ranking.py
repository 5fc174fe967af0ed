"""Distributed ranking and exact medians.

A `row_number()` window without `partitionBy` pulls every row into one task.
`global_rank` instead range-partitions the rows by the sort order, numbers
them inside each partition, and adds the row count of all earlier partitions,
so the work stays spread over the cluster whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelq.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank by `order`, which must be a total order of the rows."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_rank_id", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_rank_part", F.shiftright("_rank_id", _LOCAL_BITS)).withColumn(
        "_rank_pos", F.col("_rank_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # One row per partition: a proven size bound, so the offsets are broadcast.
    sizes = tagged.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = sizes.select(
        "_rank_part",
        F.coalesce(
            F.sum("_rank_n").over(Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rank_off"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_rank_part").withColumn(
        rank_col, (F.col("_rank_off") + F.col("_rank_pos") + 1).cast("int")
    )
    return ranked.drop("_rank_id", "_rank_part", "_rank_pos", "_rank_off")
