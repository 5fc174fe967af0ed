"""Demand views for serving: a zone heatmap for an hour, weekday and holiday type, and
nearby pickup zones ranked by demand.

Demand is measured on clean history: one row per (zone, bucket) (the latest
landed version), valid trip counts only, and buckets before the requested
date.  Everything is one aggregate per zone; the zone lookup is joined by
key and left to adaptive execution (it grows with the panel).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelq.functions.columns import time_literal, time_type
from panelq.operators.duplicates import dedup_latest
from panelq.operators.selection import violation_condition
from panelq.spec import DEFAULT_SPEC, DEFAULT_THRESHOLDS, PanelSpec, Thresholds

HOLIDAY_TYPES = {"regular": 0, "holiday": 1}
EARTH_RADIUS_KM = 6371.0088


def iso_weekday(time: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.pmod(F.dayofweek(time) + F.lit(5), F.lit(7)) + F.lit(1)


def clean_lookup(lookup: DataFrame, key: str = "LocationID") -> DataFrame:
    """Zone metadata with borough and names trimmed, inner spaces collapsed, boroughs title-cased."""

    def tidy(c: str) -> Column:
        return F.regexp_replace(F.trim(F.col(c)), r"\s+", " ")

    return lookup.select(
        F.col(key).alias("_zone"),
        F.initcap(tidy("Borough")).alias("borough"),
        tidy("Zone").alias("zone_name"),
        F.col("centroid_lat"),
        F.col("centroid_lon"),
    )


def zone_demand(
    df: DataFrame,
    hour: int,
    dow: int,
    holiday: str,
    as_of: str | dt.date,
    spec: PanelSpec = DEFAULT_SPEC,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Per zone: buckets of that hour on that ISO weekday and holiday type before `as_of`,
    and their mean, peak and total trip count."""
    if holiday not in HOLIDAY_TYPES:
        raise ValueError(f"holiday must be one of {sorted(HOLIDAY_TYPES)}")
    t = F.col(spec.time)
    before = t < time_literal(str(as_of), time_type(df, spec.time))
    picked = df.filter(
        before
        & (F.hour(t) == F.lit(hour))
        & (iso_weekday(t) == F.lit(dow))
    )
    # A corrected row may carry another flag, so the latest version is chosen before the flag is looked at.
    latest = dedup_latest(picked, spec).filter(F.col(spec.flag) == F.lit(HOLIDAY_TYPES[holiday]))
    clean = latest.filter(F.col(spec.value).isNotNull() & ~violation_condition(spec, th))
    return clean.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("buckets"),
        F.avg(spec.value).alias("mean_trips"),
        F.max(spec.value).alias("peak_trips"),
        F.sum(spec.value).alias("total_trips"),
    )


def zone_heatmap(
    df: DataFrame,
    lookup: DataFrame,
    hour: int,
    dow: int,
    holiday: str,
    as_of: str | dt.date,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per zone: demand at that hour, weekday and holiday type, its intensity relative to the
    busiest zone (0 to 1), and the zone's metadata (null when the lookup lacks the zone)."""
    demand = zone_demand(df, hour, dow, holiday, as_of, spec)
    top = demand.agg(F.max("mean_trips")).scalar()
    joined = demand.join(clean_lookup(lookup), F.col(spec.entity) == F.col("_zone"), "left")
    return joined.select(
        spec.entity,
        "borough",
        "zone_name",
        "centroid_lat",
        "centroid_lon",
        F.lit(hour).alias("hour"),
        F.lit(dow).alias("dow"),
        F.lit(holiday).alias("holiday"),
        "buckets",
        "mean_trips",
        "peak_trips",
        F.coalesce(F.try_divide(F.col("mean_trips"), top), F.lit(0.0)).alias("intensity"),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def zone_recommendations(
    df: DataFrame,
    lookup: DataFrame,
    origin: int,
    hour: int,
    dow: int,
    n: int,
    as_of: str | dt.date,
    holiday: str = "regular",
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The `n` best pickup zones near `origin`: demand at that hour and weekday discounted
    by distance, score = mean_trips / (1 + km).  The origin itself is not recommended;
    zones without a centroid cannot be placed and are left out."""
    zones = clean_lookup(lookup).filter(F.col("centroid_lat").isNotNull() & F.col("centroid_lon").isNotNull())
    here = zones.filter(F.col("_zone") == F.lit(origin))
    # The origin's coordinates as scalar subqueries (the lookup's key is unique).
    lat0 = here.agg(F.first("centroid_lat")).scalar()
    lon0 = here.agg(F.first("centroid_lon")).scalar()
    candidates = zone_demand(df, hour, dow, holiday, as_of, spec).join(
        zones, F.col(spec.entity) == F.col("_zone")
    ).filter(F.col(spec.entity) != F.lit(origin))
    km = haversine_km(lat0, lon0, F.col("centroid_lat"), F.col("centroid_lon"))
    scored = candidates.select(
        F.lit(origin).cast("bigint").alias("origin_zone"),
        spec.entity,
        "borough",
        "zone_name",
        km.alias("distance_km"),
        "mean_trips",
        (F.col("mean_trips") / (F.lit(1.0) + km)).alias("score"),
    )
    order = [F.col("score").desc(), F.col(spec.entity).asc()]
    top = scored.filter(F.col("distance_km").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *scored.columns)
