"""The distributed exact quantile against a sorted-list computation, across many partitions."""

from __future__ import annotations

import random

import pytest

from panelq.functions.quantiles import exact_quantiles


def _brute(values, q):
    s = sorted(values)
    pos = q * (len(s) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


def test_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        size = [1, 2, 3, 50, 400, 1500][g]
        # Group 5 is a hot group with many repeated values; nulls never count.
        rows += [(g, float(rng.randint(-30, 30)) if g == 5 else rng.uniform(-1e3, 1e3)) for _ in range(size)]
        rows.append((g, None))
    df = spark.createDataFrame(rows, "g int, x double").repartition(11)
    qs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", qs, ["a", "b", "c", "d", "e"]).collect()}
    for g in range(6):
        values = [x for gg, x in rows if gg == g and x is not None]
        assert got[g].n == len(values)
        for name, q in zip("abcde", qs):
            assert got[g][name] == pytest.approx(_brute(values, q), rel=1e-12, abs=1e-9)


def test_kth_row_matches_sorted_order(spark):
    from panelq.functions.quantiles import kth_row

    rng = random.Random(3)
    rows = [(rng.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    ordered = sorted(rows)
    for k in (1, 2, 250, 499, 500):
        got = kth_row(df, ["a", "b"], k)
        assert (got.a, got.b) == ordered[k - 1]
    assert kth_row(df, ["a", "b"], 501) is None
