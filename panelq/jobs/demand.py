"""Serving views of demand: the zone heatmap and nearby pickup recommendations.

Defaults follow the documented example requests: 17:00 on a Thursday (ISO
weekday 4), regular days, as of 2026-01-15, three recommendations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelq.jobs.common import panel, zones
from panelq.operators import demand

HOUR, DOW, AS_OF, HOLIDAY, TOP_N = 17, 4, "2026-01-15", "regular", 3


def zone_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand per zone for the hour, weekday, date and holiday type, with zone metadata."""
    return demand.zone_heatmap(panel(spark, tables_dir), zones(spark, tables_dir), HOUR, DOW, HOLIDAY, AS_OF)


def busiest_zone(spark: SparkSession, tables_dir: str) -> int | None:
    """The zone with the highest mean demand at the default hour and weekday, among zones
    with a centroid (smallest id on ties): the default origin of recommendations."""
    located = demand.clean_lookup(zones(spark, tables_dir)).filter(F.col("centroid_lat").isNotNull())
    busy = demand.zone_demand(panel(spark, tables_dir), HOUR, DOW, HOLIDAY, AS_OF).join(
        located, F.col("PULocationID") == F.col("_zone"), "left_semi"
    )
    row = busy.orderBy(F.col("mean_trips").desc(), F.col("PULocationID")).select("PULocationID").first()
    return None if row is None else int(row[0])


def zone_recommendations(spark: SparkSession, tables_dir: str, origin: int | None = None) -> DataFrame:
    """The best nearby pickup zones for a zone at the hour and weekday."""
    if origin is None:
        origin = busiest_zone(spark, tables_dir)
    if origin is None:
        origin = -1
    return demand.zone_recommendations(
        panel(spark, tables_dir), zones(spark, tables_dir), origin, HOUR, DOW, TOP_N, AS_OF, HOLIDAY
    )
