"""Hand-made panels for thresholds, nulls and corner cases of the checks and injectors."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelq.operators.flags import flag_runs
from panelq.operators.selection import period_split
from panelq.plans import checks, verify

SCHEMA = (
    "PULocationID bigint, time_bucket timestamp_ntz, trip_count bigint, is_holiday int, lag_1week double, "
    "ingested_at timestamp_ntz, source_file string"
)
T0 = dt.datetime(2026, 1, 1)


def row(zone, time, count=1, flag=0, lag=1.0, landed=None, source="f"):
    return (zone, time, count, flag, lag, landed or time, source)


def panel(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_contract_reports_only_missing_when_one_is_missing_and_another_mistyped(spark):
    df = panel(spark, [row(1, T0)]).drop("lag_1week").withColumn("trip_count", F.col("trip_count").cast("string"))
    r = one(checks.check_contract(df))
    assert r.passed is False and r.missing == ["lag_1week"] and r.bad_types == []


def test_contract_fails_on_boolean_flag_or_integer_lag(spark):
    df = panel(spark, [row(1, T0)])
    assert one(checks.check_contract(df.withColumn("is_holiday", F.col("is_holiday") == 1))).bad_types == ["is_holiday"]
    assert one(checks.check_contract(df.withColumn("lag_1week", F.col("lag_1week").cast("int")))).bad_types == ["lag_1week"]


def test_missing_lag_column_makes_drift_an_error_and_others_still_run(spark):
    df = panel(spark, [row(1, T0), row(1, T0)]).drop("lag_1week")
    results = {r.name: r for r in checks.run_checks(df).collect()}
    assert results["schema"].passed is False
    assert results["lag1week_correlation"].passed is False and results["lag1week_correlation"].severity == "error"
    assert results["duplicates"].passed is False
    assert results["trip_count_range"].passed is True


def test_empty_table_passes_all_five(spark):
    df = panel(spark, [])
    assert all(r.passed for r in checks.run_checks(df).collect())


def test_one_key_three_times_reports_three_rows(spark):
    df = panel(spark, [row(7, T0, 1), row(7, T0, 2), row(7, T0, 3), row(8, T0)])
    r = one(checks.check_unique_key(df))
    assert (r.passed, r.row_count, r.zones) == (False, 3, [7])


def test_null_key_parts_equal_each_other(spark):
    df = panel(spark, [row(7, None), row(7, None), row(8, T0)])
    r = one(checks.check_unique_key(df))
    assert r.row_count == 2 and r.period_start is None


def test_range_bounds_are_inclusive_and_nulls_are_not_violations(spark):
    df = panel(spark, [row(1, T0 + dt.timedelta(minutes=15 * i), c) for i, c in enumerate([-1, 0, 5000, 5001, None])])
    r = one(checks.check_value_range(df))
    assert (r.row_count, r.min_observed, r.max_observed, r.bad_values) == (2, -1, 5001, [-1, 5001])


def test_range_lists_twenty_smallest_of_twenty_five_bad_values(spark):
    bad = [-(i + 1) for i in range(24)] + [9999]
    df = panel(spark, [row(1, T0 + dt.timedelta(minutes=15 * i), c) for i, c in enumerate(bad)])
    r = one(checks.check_value_range(df))
    assert r.bad_values == sorted(bad)[:20] and r.max_observed == 9999 and r.row_count == 25


def _days(spark, flagged_days, n_days=100, holes=()):
    rows = []
    for d in range(n_days):
        if d in holes:
            continue
        day = T0 + dt.timedelta(days=d)
        rows.append(row(1, day, flag=1 if d in flagged_days else 0))
    return panel(spark, rows)


def test_three_day_run_passes_four_day_run_fails(spark):
    assert one(checks.check_stuck_flag(_days(spark, {10, 11, 12}))).passed is True
    r = one(checks.check_stuck_flag(_days(spark, {10, 11, 12, 13})))
    assert r.passed is False and r.longest_run_days == 4 and r.longest_run_start == dt.date(2026, 1, 11)


def test_rate_ceiling(spark):
    assert one(checks.check_stuck_flag(_days(spark, {3}, n_days=10))).passed is True
    assert one(checks.check_stuck_flag(_days(spark, {3}, n_days=9))).passed is False


def test_ninety_percent_flagged_days_pass_without_a_stuck_day(spark):
    rows = [row(z, T0 + dt.timedelta(days=d), flag=0 if z == 0 else 1) for d in range(5) for z in range(10)]
    r = one(checks.check_stuck_flag(panel(spark, rows)))
    assert r.passed is True and r.longest_run_days is None and r.overall_rate == pytest.approx(0.9)


def test_day_without_rows_ends_a_run(spark):
    runs = flag_runs(_days(spark, {4, 6}, n_days=10, holes={5})).collect()
    assert sorted((r.start.day, r.n_days) for r in runs) == [(5, 1), (7, 1)]


def test_row_at_cutoff_is_new_and_null_time_has_no_period(spark):
    df = panel(spark, [row(1, dt.datetime(2026, 1, 16)), row(1, dt.datetime(2026, 1, 15, 23, 45)), row(1, None)])
    got = sorted((str(r.time_bucket), r.period) for r in period_split(df).collect())
    assert got == [("2026-01-15 23:45:00", "historical"), ("2026-01-16 00:00:00", "new"), ("None", None)]


def _series(zone, start, n, count_fn, lag_fn):
    return [row(zone, start + dt.timedelta(minutes=15 * i), count_fn(i), lag=lag_fn(i)) for i in range(n)]


def test_all_rows_before_cutoff_is_insufficient(spark):
    df = panel(spark, _series(1, T0, 50, lambda i: i, lambda i: float(i)))
    r = one(checks.check_correlation_drift(df))
    assert r.passed is True and r.insufficient is True and r.broken_zones == []


def test_constant_single_row_and_one_period_zones_are_never_flagged(spark):
    cut = dt.datetime(2026, 1, 16)
    hist = T0
    rows = (
        _series(1, hist, 40, lambda i: i, lambda i: float(i))
        + _series(1, cut, 40, lambda i: i, lambda i: float((i * 7919) % 40))  # zone 1 breaks
        + _series(2, hist, 40, lambda i: 5, lambda i: float(i))  # constant count
        + _series(2, cut, 40, lambda i: 5, lambda i: float(i))
        + _series(3, hist, 1, lambda i: i, lambda i: float(i))  # one pair
        + _series(3, cut, 40, lambda i: i, lambda i: float(-i))
        + _series(4, hist, 40, lambda i: i, lambda i: float(i))  # history only
    )
    r = one(checks.check_correlation_drift(panel(spark, rows)))
    assert r.passed is False and r.broken_zones == [1]


def test_gate_accepts_a_failed_warning_unless_strict(spark):
    results = spark.createDataFrame(
        [(1, "a", "error", True, "", "{}"), (2, "b", "warning", False, "", "{}")], checks.RESULT_SCHEMA
    )
    g = one(checks.quality_gate(results))
    assert (g.total, g.passed, g.errors, g.warnings, g.accepted, g.accepted_strict) == (2, 1, 0, 1, True, False)


@pytest.mark.parametrize("violations,passed", [(799, False), (800, True), (900, True), (901, False)])
def test_out_of_range_band(spark, violations, passed):
    rows = [row(1, dt.datetime(2026, 1, 16) + dt.timedelta(minutes=15 * i), -1) for i in range(violations)]
    assert one(verify.verify_out_of_range(panel(spark, rows), (800, 900))).passed is passed


def _passed(results):
    return [(r.position, r.name, r.severity, r.passed) for r in results.orderBy("position").collect()]


@pytest.mark.parametrize("case", ["empty", "repeats", "stuck", "no_lag", "drift"])
def test_one_scan_suite_agrees_with_check_by_check(spark, case):
    from panelq.plans.summaries import run_checks_in_one_scan

    cut = dt.datetime(2026, 1, 16)
    frames = {
        "empty": lambda: panel(spark, []),
        "repeats": lambda: panel(spark, [row(7, T0, 1), row(7, T0, 9999), row(7, None), row(7, None, None)]),
        "stuck": lambda: _days(spark, {10, 11, 12, 13}),
        "no_lag": lambda: panel(spark, [row(1, T0), row(1, T0)]).drop("lag_1week"),
        "drift": lambda: panel(
            spark,
            _series(1, T0, 40, lambda i: i, lambda i: float(i))
            + _series(1, cut, 40, lambda i: i, lambda i: float((i * 7919) % 40)),
        ),
    }
    df = frames[case]()
    assert _passed(run_one := run_checks_in_one_scan(df)) == _passed(checks.run_checks(df))
    assert run_one.count() == 5


def test_hot_keys_are_split_without_changing_results(spark):
    from panelq.operators.duplicates import duplicate_rows
    from panelq.operators.quality import quarantine_bad_rows

    # One key holds a third of the rows, most of them exact copies; one more key repeats
    # with a null time; the rest are unique.
    hot = [row(264, T0, 3, landed=T0, source="same") for _ in range(300)] + [row(264, T0, 4) for _ in range(40)]
    rows = hot + [row(5, None), row(5, None)] + [row(1, T0 + dt.timedelta(minutes=15 * i)) for i in range(680)]
    df = panel(spark, rows).repartition(6)
    plain, marked = duplicate_rows(df).collect(), quarantine_bad_rows(df).collect()
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        split = duplicate_rows(df)
        assert Counter(split.collect()) == Counter(plain) and len(plain) == 342
        assert "skew=true" in split._jdf.queryExecution().executedPlan().toString()
        again = quarantine_bad_rows(df).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted(map(str, again)) == sorted(map(str, marked)) and len(marked) == len(rows)
    assert sum("duplicate_key" in r.reasons for r in marked) == 342


def test_report_has_a_verdict_and_drift_figures(spark, scratch):
    import json

    from panelq.plans.summaries import run_checks_in_one_scan

    # Made up for the test: the lag follows the count in history and not in the new period.
    rows = []
    for i in range(40):
        rows.append(row(1, T0 + dt.timedelta(minutes=15 * i), i, 0, float(i)))
        rows.append(row(1, T0 + dt.timedelta(days=20, minutes=15 * i), i, 0, float(i * 7 % 11)))
    good = [r if r[1] < T0 + dt.timedelta(days=20) else (*r[:4], float(r[2]), *r[5:]) for r in rows]
    for data, verdicts in ((rows, ("pass", "reject")), (good, ("pass", "pass"))):
        results = run_checks_in_one_scan(panel(spark, data))
        for strict, verdict in zip((False, True), verdicts):
            report = json.loads(one(checks.quality_report(results, "p", strict)).value)
            assert (report["strict"], report["verdict"]) == (strict, verdict)
        assert json.loads(results.orderBy("position").collect()[4].details)["median_hist"] == pytest.approx(1.0)


def test_a_check_that_raises_without_text_is_isolated(spark):
    def broken(df):
        raise AssertionError

    suite = [checks.Check("broken", checks.WARNING, broken, str), *checks.default_checks()]
    results = checks.run_checks(panel(spark, [row(1, T0)]), suite).orderBy("position").collect()
    assert len(results) == 6 and not results[0].passed and "AssertionError" in results[0].message
    assert results[1].passed
