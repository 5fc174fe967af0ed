"""Heatmap and recommendations against a brute-force computation on a hand-made panel."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from panelq.operators import demand

SCHEMA = (
    "PULocationID bigint, time_bucket timestamp_ntz, trip_count bigint, is_holiday int, lag_1week double, "
    "ingested_at timestamp_ntz, source_file string"
)
LOOKUP = (
    "LocationID bigint, Borough string, Zone string, service_zone string, centroid_lat double, "
    "centroid_lon double, avg_fare double"
)
THURSDAY = dt.datetime(2026, 1, 8, 17, 0)


def _rows():
    rows = []
    for week in range(2):
        base = THURSDAY - dt.timedelta(days=7 * week)
        for zone, count in ((1, 10), (2, 20), (3, 30), (4, 40)):
            for q in range(4):
                t = base + dt.timedelta(minutes=15 * q)
                rows.append((zone, t, count + q, 0, None, t, "f"))
        # A re-sent correction (landed later) replaces the first version of this key.
        rows.append((2, base, 200, 0, None, base + dt.timedelta(hours=1), "g"))
        # Wrong hour, wrong weekday, a holiday, a bad value and a null count never count.
        rows.append((1, base + dt.timedelta(hours=1), 999, 0, None, base, "f"))
        rows.append((1, base + dt.timedelta(days=1), 999, 0, None, base, "f"))
        rows.append((3, base + dt.timedelta(minutes=5), 999, 1, None, base, "f"))
        rows.append((4, base + dt.timedelta(minutes=10), 99999, 0, None, base, "f"))
        rows.append((4, base + dt.timedelta(minutes=20), None, 0, None, base, "f"))
    return rows


def test_heatmap_means(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    lookup = spark.createDataFrame(
        [(1, " northgate ", "A  Zone", "x", 40.0, -74.0, 1.0), (2, "Westholm", "B", "x", 40.1, -74.0, 1.0)], LOOKUP
    )
    got = {r.PULocationID: r for r in demand.zone_heatmap(df, lookup, 17, 4, "regular", "2026-01-09").collect()}
    assert got[1].mean_trips == pytest.approx(11.5) and got[1].buckets == 8
    assert got[2].mean_trips == pytest.approx((200 + 21 + 22 + 23) * 2 / 8)
    assert got[4].mean_trips == pytest.approx(41.5)
    assert got[1].borough == "Northgate" and got[1].zone_name == "A Zone" and got[3].borough is None
    assert max(r.intensity for r in got.values()) == 1.0


def test_recommendations_rank_by_demand_over_distance(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    coords = {1: (40.0, -74.0), 2: (40.5, -74.0), 3: (40.01, -74.0), 4: (None, None)}
    lookup = spark.createDataFrame([(z, "B", "Z", "x", lat, lon, 1.0) for z, (lat, lon) in coords.items()], LOOKUP)
    got = demand.zone_recommendations(df, lookup, 1, 17, 4, 5, "2026-01-09").collect()
    mean = {2: (200 + 21 + 22 + 23) / 4, 3: 31.5}

    def km(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * demand.EARTH_RADIUS_KM * math.asin(math.sqrt(h))

    expected = sorted(((mean[z] / (1 + km(coords[1], coords[z])), z) for z in (2, 3)), reverse=True)
    assert [r.PULocationID for r in got] == [z for _, z in expected]
    assert [r.rank for r in got] == [1, 2]
    assert got[0].score == pytest.approx(expected[0][0])


def test_a_newer_version_with_another_flag_replaces_the_old_one(spark):
    later = THURSDAY + dt.timedelta(days=1)
    rows = [(1, THURSDAY, 100, 0, None, THURSDAY, "f"), (1, THURSDAY, 100, 1, None, later, "g")]
    rows.append((1, THURSDAY + dt.timedelta(minutes=15), 10, 0, None, THURSDAY, "f"))
    found = demand.zone_demand(spark.createDataFrame(rows, SCHEMA), 17, 4, "regular", "2026-02-01").collect()
    assert [(r.buckets, r.mean_trips) for r in found] == [(1, 10.0)]
