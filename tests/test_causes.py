"""Discovered keys equal a test of every column set; failure slices equal a count of all combinations (in the SQL tests)."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from panelq.jobs import causes
from panelq.operators import key_discovery, supersession
from panelq.operators import similar_series as similar_series_module
from panelq.operators.failure_slices import failure_slices
from panelq.operators.key_discovery import discover_keys, in_repeated_groups
from panelq.operators.similar_series import signatures, similar_series
from tests.test_streaming import SCHEMA, T0


def every_rule(rows, columns, most_error):
    """Accepted cases by counting every column set."""
    accepted, found = defaultdict(list), {}
    for size in range(len(columns) + 1):
        for chosen in itertools.combinations(range(len(columns)), size):
            groups = defaultdict(list)
            for row in rows:
                groups[tuple(row[i] for i in chosen)].append(row)
            for dependent in (None, *range(len(columns))):
                if dependent in chosen or any(set(a) <= set(chosen) for a in accepted[dependent]):
                    continue
                kept = sum(1 if dependent is None else max(Counter(r[dependent] for r in g).values()) for g in groups.values())
                if (len(rows) - kept) / len(rows) <= most_error:
                    accepted[dependent].append(chosen)
                    name = None if dependent is None else columns[dependent]
                    found[tuple(sorted(columns[i] for i in chosen)), name] = (len(rows) - kept) / len(rows)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_rules_match_a_test_of_every_set(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        a, b = rng.randint(0, 40), rng.choice([None, 1, 2, 3])
        rows.append((a, b, float("nan") if a % 5 == 0 else float(a % 7), i // 2 if seed % 2 else i, rng.choice("xX") if i == 7 else "x"))
    found = discover_keys(spark.createDataFrame(rows, "a int, B int, c double, d long, `e f` string"), 0.02).collect()
    exact = every_rule([tuple("NaN" if v != v else v for v in r) for r in rows], ["a", "B", "c", "d", "e f"], 0.02)
    assert {(tuple(r.determinant), r.dependent): r.error for r in found} == pytest.approx(exact)
    assert ((), "e f") in exact


def test_rules_of_the_panel(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/demand_enriched.parquet")
    exact = every_rule([tuple("NaN" if v != v else v for v in r) for r in rows.collect()], rows.columns, 0.01)
    found = causes.discovered_keys(spark, f"{data_root}/sf0.001").collect()
    assert {(tuple(r.determinant), r.dependent): r.error for r in found} == pytest.approx(exact)


def test_only_rows_of_repeated_groups_are_counted(spark):
    rows = spark.createDataFrame([(i, None if i > 97 else i) for i in range(100)], "a int, b int")
    assert in_repeated_groups(rows, ("a",)).count() == 0
    assert sorted(r.a for r in in_repeated_groups(rows, ("b",)).collect()) == [98, 99]
    assert in_repeated_groups(rows, ()).count() == 100


def test_versions_are_shuffled_once_to_find_replacements(spark):
    links = supersession.direct_replacements(spark.createDataFrame([(1, T0, 1, 0, 0.0, T0, "a")], SCHEMA))
    # One exchange for the rows, one for the pairs of files.
    assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_chains_have_the_least_number_of_links(spark):
    rng = random.Random(9)
    links = {(rng.randint(0, 25), rng.randint(0, 25)) for _ in range(30)} | {(i, i + 1) for i in range(30, 50)}
    links = {(a, b) for a, b in links if a != b}
    want = {}
    for start in range(51):
        reached, hops = {start}, 0
        while ends := {b for a, b in links if a in reached} - reached:
            hops += 1
            reached |= ends
            want |= {(start, end): hops for end in ends}
    found = supersession.chains(spark.createDataFrame(sorted(links), "old long, new long")).collect()
    assert {(r.old, r.new): r.hops for r in found} == want and len(found) == len(want)


def test_equal_stretches_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(12)
    series = {zone: [rng.choice([0, 0, 0, 1]) if 20 < i < 60 else 0 for i in range(200)] for zone in range(20)}
    for zone in range(1, 20):  # copied stretches of all lengths, most with few changes
        start, length = rng.randint(0, 150), rng.randint(10, 120)
        series[zone][start:start + length] = series[rng.randint(0, zone - 1)][start:start + length]
    for zone, values in series.items():
        series[zone] = [None if rng.random() < 0.003 else v for v in values[:200]]
    rows = [(z, T0 + i * dt.timedelta(minutes=15), v, 0, None, T0, "a") for z, own in series.items() for i, v in enumerate(own)]
    want = set()
    for a, b in itertools.combinations(series, 2):
        start = 0
        for i in range(201):
            if i == 200 or series[a][i] is None or series[a][i] != series[b][i]:
                if i - start >= 16 and len(set(series[a][start:i])) > 1:
                    want.add((a, b, T0 + start * dt.timedelta(minutes=15), i - start))
                start = i + 1
    found = similar_series(spark.createDataFrame(rows, SCHEMA), least=16).collect()
    assert {(r.zone_a, r.zone_b, r.start_time, r.buckets) for r in found} == want and len(found) == len(want) > 20


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    zones = spark.createDataFrame([], "LocationID long, Borough string")
    assert discover_keys(empty).count() == 0
    assert failure_slices(empty, zones).count() == 0
    good = spark.createDataFrame([(1, T0, i, 0, None, T0, "a") for i in range(1)], SCHEMA)
    assert failure_slices(good, zones, least_rows=1).count() == 0


def test_every_series_is_brought_together_once(spark):
    rows = spark.range(400).selectExpr("string(id % 2) as column_name", "id % 2 as phase", "id % 3 as entity", "id div 3 as at", "cast(id div 9 as double) as value")
    plan = signatures(rows, 24)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_a_series_is_sorted_once_in_a_task_of_bounded_size(spark, monkeypatch):
    rows = spark.range(400).selectExpr("'a' as column_name", "0L as phase", "id % 3 as entity", "id div 3 as at", "cast(id div 9 as double) as value")
    plan = signatures(rows, 24, parts=5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2 and plan.count(", 5), REPARTITION_BY_NUM") == 2  # the series, and its few blocks
    given = []
    monkeypatch.setattr(similar_series_module, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(similar_series_module, "signatures", lambda *a: given.append(a[2]) or signatures(*a))
    series = [(z, T0 + i * dt.timedelta(minutes=15), i // 9, 0, float("nan"), T0, "a") for z in (1, 2, None) for i in range(90)]
    found = similar_series(spark.createDataFrame(series, SCHEMA), least=16).collect()
    assert given == [3] and [(r.zone_a, r.zone_b, r.buckets) for r in found] == [(1, 2, 90)]


def test_long_runs_are_marked_where_the_value_changes(spark):
    values = [1] * 7 + [2] * 3 + [3] * 6 + [None] + [4] * 8 + [5]
    rows = [("a", 0, 1, at, float(v)) for at, v in enumerate(values) if v]
    found = signatures(spark.createDataFrame(rows, "column_name string, phase long, entity long, at long, value double"), 2).collect()
    assert sorted((r.kind, r.place) for r in found if r.kind != "window") == [("run after", 10), ("run before", 7), ("run before", 25)]


def test_failure_slices_do_not_depend_on_how_rows_are_dealt_out(spark, monkeypatch):
    bad = [(z, T0 + dt.timedelta(hours=h, minutes=15 * q), None if z == 2 and h < 3 else 1, 0, 1.0, T0, "a") for z in (1, 2, 3) for h in range(9) for q in range(4)]
    rows, zones = spark.createDataFrame(bad, SCHEMA), spark.createDataFrame([(1, "A"), (2, "B")], "LocationID long, Borough string")
    whole = failure_slices(rows, zones, least_rows=4).collect()
    monkeypatch.setattr("panelq.operators.failure_slices.ROWS_PER_TASK", 10)
    dealt = failure_slices(rows, zones, least_rows=4).collect()
    assert sorted(map(str, dealt)) == sorted(map(str, whole)) and len(whole) > 0
