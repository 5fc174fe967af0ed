"""Faults planted in a small made-up panel: what each plan reports, which check finds it, and its verification."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from panelq.plans.summaries import panel_summaries
from tests.test_streaming import SCHEMA

START = dt.datetime(2026, 1, 6)
DAYS = 20
CONTRACT = [("PULocationID", "int"), ("time_bucket", "datetime"), ("trip_count", "int"), ("is_holiday", "int"), ("lag_1week", "float")]


@pytest.fixture(scope="module")
def clean(spark):
    rng = random.Random(7)
    rows = []
    for zone in range(1, 6):
        for hour in range(24 * DAYS):
            at, count = START + dt.timedelta(hours=hour), rng.randint(0, 400)
            rows.append((zone, at, count, 0, None if zone == 4 and hour == 5 else float(count + rng.randint(0, 9)), at, "a"))
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_only_summaries_that_read_a_changed_column_are_renewed(spark, data_root):
    clean = spark.read.parquet(f"{data_root}/sf0.001/demand_enriched.parquet")
    known = panel_summaries(clean)
    for column in ("trip_count", "is_holiday", "lag_1week"):
        faulty = clean.withColumn(column, (F.col(column) * 0 + 9999).cast(clean.schema[column].dataType))
        renewed, whole = panel_summaries(faulty, known=known, changed=[column]), panel_summaries(faulty)
        assert renewed.keys is known.keys
        for name in ("values", "daily"):
            assert Counter(getattr(renewed, name).collect()) == Counter(getattr(whole, name).collect())
        figures = [{(r.PULocationID, r.period): (r.pairs, r.corr) for r in s.corrs.collect()} for s in (renewed, whole)]
        assert figures[0].keys() == figures[1].keys()
        assert all(figures[0][k] == pytest.approx(figures[1][k]) for k in figures[0])
