"""Versions give back the panel as known at any time; level shifts are those of an exhaustive search."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelq.operators.duplicates import dedup_latest
from panelq.operators.level_shifts import cheapest_segments, level_shifts
from panelq.operators.sketches import daily_sketches, merge_sketches
from tests.test_streaming import SCHEMA, T0


def exhaustive(values, least):
    """The cheapest division by trying all."""
    n, mean = len(values), sum(values) / len(values)
    variance = sum((v - mean) ** 2 for v in values) / n
    tried = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            bounds = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(bounds, bounds[1:])):
                parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
                cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts)
                tried.append((cost + k * math.log(n) * variance, k, list(cuts)))
    best = min(t[0] for t in tried)
    return min(t[1:] for t in tried if t[0] <= best * (1 + 1e-9) + 1e-12)[1]


@pytest.mark.parametrize("least", [1, 2, 3])
def test_segments_match_an_exhaustive_search(least):
    rng = random.Random(least)
    for _ in range(150):
        levels = rng.choices(range(4), k=3)
        values = [float(rng.choice(levels)) * 3 + rng.choice([0, 0, 1]) for _ in range(rng.randint(2, 11))]
        values = sorted(values) if rng.random() < 0.5 else values
        assert cheapest_segments(np.array(values), least) == (exhaustive(values, least) if len(values) >= least else []), values


def test_long_series_cannot_be_improved_by_one_shift():
    rng = np.random.default_rng(1)
    values = np.repeat(rng.integers(0, 9, 40), 25) * 5 + rng.normal(size=1000)
    found = cheapest_segments(values, 7)
    assert len(found) > 20 and all(b - a >= 7 for a, b in zip([0, *found], [*found, 1000]))
    # No single start can be moved, added or left out at less cost.
    centred = values - values.mean()

    def cost(cuts):
        return sum(((p - p.mean()) ** 2).sum() for p in np.split(centred, cuts)) + len(cuts) * np.log(1000) * (centred**2).mean()

    for at in range(len(found)):
        rest = found[:at] + found[at + 1:]
        low, high = ([0, *found][at] + 7, [*found, 1000][at + 1] - 7)
        assert cost(found) <= min([cost(rest), *(cost(sorted([*rest, c])) for c in range(low, high + 1))]) + 1e-6


def test_shifts_of_a_panel(spark):
    rows = []
    for day in range(30):
        at = T0 + dt.timedelta(days=day * (1 if day < 15 else 2))  # dates without rows are skipped
        for hour, off in ((0, -1), (5, 1)):
            moment = at + dt.timedelta(hours=hour)
            rows += [(1, moment, (10 if day < 12 else 50) + off, 0, None, moment, "a"), (2, moment, 5, 0, None, moment, "a")]
        rows.append((1, at + dt.timedelta(hours=9), 99999, 0, None, at, "a"))
        rows.append((1, at + dt.timedelta(hours=10), None, 0, None, at, "a"))
    rows.append((3, None, 5, 0, None, T0, "a"))
    found = level_shifts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, (T0 + dt.timedelta(days=12)).date(), 10.0, 50.0)]


def test_merged_sketches_cover_any_period(spark):
    panel = spark.createDataFrame([(i % 3, T0 + dt.timedelta(hours=i), i, 0, None, T0, "a") for i in range(90)], SCHEMA)
    merged = merge_sketches(daily_sketches(panel), ["PULocationID"])
    found = merged.select("PULocationID", F.kll_sketch_get_n_bigint("sketch"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(1.0)))
    assert sorted(map(tuple, found.collect())) == [(0, 30, 87), (1, 30, 88), (2, 30, 89)]
